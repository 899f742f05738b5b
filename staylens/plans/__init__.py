"""Batch jobs that compose operators and persist the results as tables."""
