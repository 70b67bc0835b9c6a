"""Scoring, segmentation and profiling models, fitted and applied on the cluster."""
