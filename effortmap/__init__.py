"""Measure spatial, temporal and taxonomic sampling bias in species occurrence records."""

__version__ = "0.1.0"
