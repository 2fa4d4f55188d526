"""Structured Streaming jobs over the change feed, landed files and import log."""
