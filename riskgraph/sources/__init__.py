"""Readers for input tables, configuration and source file formats."""
