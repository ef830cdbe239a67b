"""Structured Streaming jobs. Each ``start_*`` function returns a running query."""
