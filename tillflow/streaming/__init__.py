"""Structured Streaming jobs over the feed and captured responses."""
