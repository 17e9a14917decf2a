"""Batch jobs that orchestrate sources, operators and the store."""
