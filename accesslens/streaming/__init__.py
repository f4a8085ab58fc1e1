"""Structured Streaming jobs over a query log that arrives as files."""
