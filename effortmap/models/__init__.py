"""Warehouse models, from bronze to metrics, implemented as DataFrame transformations."""
