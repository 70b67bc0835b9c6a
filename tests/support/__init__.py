"""Synthetic test data, row-by-row reference implementations of the jobs, and result comparison helpers."""
