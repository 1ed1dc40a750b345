"""Structured Streaming jobs that incrementally update tables as files arrive in an inbox."""
