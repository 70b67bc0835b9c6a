"""Tests for the swipewatch library."""
