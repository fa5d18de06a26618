"""Structured Streaming jobs over the sample feed, read in arrival order."""
