"""Structured Streaming jobs. Each reads one source, has its own checkpoint and can restart independently."""
