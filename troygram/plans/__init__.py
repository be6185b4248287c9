"""Batch jobs that update stored tables."""
