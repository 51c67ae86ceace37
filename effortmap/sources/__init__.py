"""Data sources and storage: input tables, landed API pages and output tables."""
