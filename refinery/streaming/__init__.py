"""Structured Streaming jobs over rating change messages and landing export files."""
