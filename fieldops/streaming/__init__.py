"""Structured Streaming jobs that incrementally update live tables as visits and files arrive."""
