"""Structured Streaming jobs that incrementally update stored tables as message files arrive."""
