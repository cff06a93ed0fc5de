"""Batch jobs that maintain a warehouse. Each is safe to rerun, even after a partial failure."""
