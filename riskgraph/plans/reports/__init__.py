"""Analytical reports and entity search."""
