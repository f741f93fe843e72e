"""Structured Streaming jobs that process raw trips incrementally as files arrive."""
