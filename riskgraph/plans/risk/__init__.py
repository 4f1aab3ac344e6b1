"""Derive risk data: sanction links, relatives, and public offices."""
