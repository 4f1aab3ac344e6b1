"""File-based streaming jobs. State is stored in tables, so late data is never dropped."""
