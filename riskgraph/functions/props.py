"""Accessors for the `props` column of DataFrames with one row per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.lists import sorted_union, contains_any, texts
from riskgraph.ontology import FILE_PROP_TYPES, RISK_TOPICS, PropTypes


def prop_values_from_array(props: Column) -> Column:
    """Return the sorted, distinct values of the named properties, merging repeated entries."""
    entries = F.filter("props", lambda entry: F.array_contains(props, entry["prop"]))
    return sorted_union(F.flatten(F.array_compact(entries["vals"])))


def prop_values(*props: str) -> Column:
    return prop_values_from_array(texts(props))


def typed_values(type_name: str, types: PropTypes = FILE_PROP_TYPES) -> Column:
    return prop_values(*types[type_name])


def has_topic(*topics: str) -> Column:
    return contains_any(prop_values("topics"), topics)


def is_target() -> Column:
    return has_topic(*RISK_TOPICS)


def tidy_props(ignore: Sequence[str] = ()) -> Column:
    """Normalize `props` to one entry per non-empty property, with entries and values sorted."""
    names = F.array_except(sorted_union("props.prop"), texts(ignore))
    entries = F.transform(
        names,
        lambda name: F.struct(
            name.alias("prop"), prop_values_from_array(F.array(name)).alias("vals")
        ),
    )
    return F.filter(entries, lambda entry: F.size(entry["vals"]) > 0)
