"""Structured Streaming jobs over reviews that arrive as files."""
