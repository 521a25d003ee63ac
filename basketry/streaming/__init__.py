"""Structured Streaming jobs and the append-only log tables they maintain."""
