"""Sampling bias reports on clean rows, either read from the silver table or computed on the fly."""
