"""Batch jobs: each combines operators and commits its results to the warehouse."""
