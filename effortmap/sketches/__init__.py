"""Approximate queries with known error bounds, for when exact results are too expensive."""
