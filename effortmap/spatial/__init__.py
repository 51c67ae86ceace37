"""Spatial analyses: land coverage, distance to settlements, and clustering of records."""
