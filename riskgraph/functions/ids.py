"""Deterministic ids derived only from record content, so they are stable across runs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName
from riskgraph.functions.text import join_words, slugify


def slug_id(key: ColumnOrName, dataset: ColumnOrName = "dataset") -> Column:
    """Build a readable id from a source's natural key, or null if the key has no words."""
    return F.concat(join_words(dataset, "-"), F.lit("-"), slugify(key))


def hash_id(*parts: ColumnOrName, dataset: ColumnOrName = "dataset") -> Column:
    """Build an id by hashing the non-null values that identify a record within its dataset."""
    return F.concat(
        join_words(dataset, "-"), F.lit("-"), F.sha1(F.concat_ws("", dataset, *parts))
    )


def prefixed_id(prefix: str, key: ColumnOrName) -> Column:
    """Build an id from a key shared across all datasets, or null if the key is null."""
    return F.concat(F.lit(prefix), key)


def statement_id() -> Column:
    """Compute the statement id for the current row."""
    return F.sha1(F.concat_ws("\x1f", "dataset", "entity_id", "prop", "prop_value"))


def run_version(run_at: ColumnOrName = "run_at") -> Column:
    """Format a run timestamp as a path-safe version that sorts by time, e.g. 20250630T001500."""
    return F.translate(run_at, " -:", "T")
