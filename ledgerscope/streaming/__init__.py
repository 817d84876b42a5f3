"""Structured Streaming jobs over landed live feeds."""
