"""Structured Streaming entry points that update results incrementally as files arrive."""
