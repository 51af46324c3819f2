"""Structured Streaming jobs over a change feed arriving as files."""
