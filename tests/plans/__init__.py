"""Test every built-in job against SQL or a row-by-row reference model on sample, synthetic and empty tables."""
