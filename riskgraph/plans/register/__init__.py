"""Ingest company registers published as a series of full dumps and incremental updates."""
