"""Helpers for lists: arrays that are sorted, distinct, null-free, and empty rather than null."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, as_column, nested_literal, let


def or_empty(values: ColumnOrName) -> Column:
    return F.coalesce(values, F.array())


def sorted_union(*arrays: ColumnOrName) -> Column:
    """Return the sorted, distinct, non-null elements of one or more arrays."""
    elements = F.concat(*map(or_empty, arrays))
    return F.sort_array(F.array_except(elements, F.array(F.lit(None))))


def collect_sorted(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate a group's distinct values into a sorted array, optionally filtered by `where`."""
    if where is not None:
        value = F.when(where, as_column(value))
    return F.sort_array(F.collect_set(value))


def texts(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return nested_literal(list(values), "array<string>")


def contains_any(values: ColumnOrName, candidates: Iterable[str]) -> Column:
    """Check whether an array contains any of the given strings. Never returns null."""
    return F.coalesce(F.arrays_overlap(values, texts(candidates)), F.lit(False))


def first_per_key(entries: ColumnOrName) -> Column:
    """Sort an array of structs whose first field is `key`, and keep the first for each key."""

    def deduplicate(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (i == 0)
            | (entry["key"] != F.get(sorted_entries, i - 1)["key"]),
        )

    return let(
        F.sort_array(F.filter(entries, lambda entry: entry["key"].isNotNull())),
        deduplicate,
    )


def distinct_by(values: ColumnOrName, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array by `key`, keeping the smallest value for each key."""
    keyed = F.transform(
        values, lambda x: F.struct(key(x).alias("key"), x.alias("value"))
    )
    return F.sort_array(first_per_key(keyed)["value"])
