"""Batch jobs that take DataFrames and write several outputs."""
