"""Jobs that build, rebuild and repair the warehouse."""
