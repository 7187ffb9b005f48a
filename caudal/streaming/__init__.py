"""Structured Streaming jobs over landed movement files."""
