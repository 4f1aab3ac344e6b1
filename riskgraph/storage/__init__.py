"""Storage layer: scratch tables that truncate lineage, and versioned output tables."""
