"""Ingest raw sources as statements."""
