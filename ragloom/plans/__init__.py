"""Batch jobs that chain operators and persist intermediate tables, so that an interrupted job can be rerun."""
