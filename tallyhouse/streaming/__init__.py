"""Structured Streaming jobs over arriving transaction files and increment loads."""
