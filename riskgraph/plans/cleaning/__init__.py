"""Jobs that normalize raw cells and statement values and report invalid data."""
