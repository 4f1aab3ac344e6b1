"""Prepare a text corpus for training language models: filter, deduplicate, redact, mix, encode.

Each module implements one DataFrame operator, and `jobs` applies them to the input tables.
Operators read the `doc_id` and `text` columns. Their output columns overwrite input columns of the
same name, and all other columns pass through unchanged regardless of name.
"""
