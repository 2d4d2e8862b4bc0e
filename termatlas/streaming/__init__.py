"""Structured Streaming jobs that incrementally update tables as observations arrive."""
