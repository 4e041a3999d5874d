"""Structured Streaming jobs that process correction feed files as they arrive."""
