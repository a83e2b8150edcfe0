"""Streaming jobs that incrementally refresh tables as files arrive."""
