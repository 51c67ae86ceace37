"""Load harvested pages into the raw store, and audit what was loaded and lost."""
