"""Structured Streaming jobs over flight drop files."""
