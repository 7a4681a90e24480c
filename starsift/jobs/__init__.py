"""Batch entry points: each reads its input paths, writes its output paths and returns its result."""
