"""Structured Streaming jobs over arriving yellow trip files."""
