"""Structured Streaming jobs and the stages they are built from."""
