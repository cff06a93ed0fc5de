"""Structured Streaming jobs that resume from checkpoints and replay batches idempotently."""
