"""Incrementally update stored records and metrics from the change feed, without a full rebuild."""
