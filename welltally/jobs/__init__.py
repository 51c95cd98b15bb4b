"""Batch jobs that maintain tables, and the entry points that orchestrate them."""
