"""Structured Streaming jobs that incrementally update tables as source rows and files arrive."""
