"""Building blocks for the other column functions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MAX_LINEAR_SCAN_ENTRIES = 100


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal in one call regardless of size. The optimizer constant-folds it."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up a string key in a constant mapping, returning null if it is missing.

    Spark scans maps linearly, so large mappings are split into buckets by a hash of the key.
    """
    if len(mapping) <= MAX_LINEAR_SCAN_ENTRIES:
        return F.try_element_at(
            nested_literal(dict(mapping), f"map<string, {value_type}>"), key
        )
    buckets = [{} for _ in range(len(mapping) // 2)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key) % len(buckets)).cast("int")
    bucket = F.get(
        nested_literal(buckets, f"array<map<string, {value_type}>>"), bucket_index
    )
    return F.try_element_at(bucket, key)


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, however often `body` references it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)
