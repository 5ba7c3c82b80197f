"""Batch jobs that load, merge and refresh stored tables."""
