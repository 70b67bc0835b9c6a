"""Detect suspicious card activity in batch and streaming payment events with Spark."""

from swipewatch.settings import Limits, Thresholds, Topics

__all__ = ["Limits", "Thresholds", "Topics"]
