"""Structured Streaming jobs for landed pages and the feed of new and changed records."""
