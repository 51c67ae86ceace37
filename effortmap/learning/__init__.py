"""Models trained on the clean rows and evaluated on held-out data."""
