"""Data quality checks for the warehouse, and quality reports on the raw records."""
