"""Validate, publish and compare releases."""
