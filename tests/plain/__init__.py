"""Brute-force reference implementations of each job in plain Python, independent of the library.

Each function is named after its job, takes a `Tables` instance and yields the expected rows.
"""
