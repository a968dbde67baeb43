"""Structured Streaming jobs over delivered files as they arrive."""
