"""Structured Streaming jobs. Each takes streams and tables and returns the started query."""
