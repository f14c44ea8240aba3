"""Structured Streaming jobs over the source and fact tables."""
