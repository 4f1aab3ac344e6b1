"""Loaders for the two manually maintained config tables: the dataset catalog and lookup rules.

Both are collected to the driver, subject to a row limit. Jobs embed them as literals, so filtering
by a collection's scope can prune the statements scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, nested_literal, map_lookup
from riskgraph.functions.dates import format_fault, parse_dates, read_formats
from riskgraph.functions.lookups import Lookups, LookupRule
from riskgraph.operators.issues import ERROR, build_issues

MAX_CONFIG_ROWS = 100_000


def config_rows(df: DataFrame) -> list[Row]:
    """Collect a config table to the driver, raising ValueError if it exceeds MAX_CONFIG_ROWS."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"Over {MAX_CONFIG_ROWS} rows of {df.columns} are no configuration."
        )
    return rows


def load_lookups(rules_df: DataFrame) -> Lookups:
    """Load the lookup rules, skipping those with an invalid regex."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "match_text"
    )
    is_regex = (F.col("match_kind") == "regex") & F.col("match_text").isNotNull()
    valid_df = rules_df.where(~is_regex | compiled.isNotNull()).select(
        *LookupRule._fields
    )
    return Lookups(LookupRule(*row) for row in config_rows(valid_df))


class Catalog:
    """In-memory catalog of datasets and the collections that group them."""

    def __init__(self, entries: Iterable[Row]):
        self.entries = {entry["dataset"]: entry for entry in entries}

    def is_collection(self, name: str) -> bool:
        return name in self.entries and self.entries[name]["kind"] == "collection"

    def leaves(self, name: str) -> list[str]:
        """Recursively expand a collection to its leaf datasets. A non-collection returns itself."""
        visited, stack = {name}, [name]
        while stack:
            parent = stack.pop()
            if self.is_collection(parent):
                children = set(self.entries[parent]["children"] or ()) & set(
                    self.entries
                )
                stack.extend(children - visited)
                visited |= children
        return sorted(dataset for dataset in visited if not self.is_collection(dataset))

    def setting(self, field: str, dataset: ColumnOrName = "dataset") -> Column:
        """Look up a string field for each row's dataset, or null if it is not in the catalog."""
        return map_lookup(
            dataset, {name: entry[field] for name, entry in self.entries.items()}
        )

    def date_formats(self) -> dict[str, list[str]]:
        """Return the custom date formats of each dataset that defines any."""
        by_dataset = {
            name: entry["date_formats"] for name, entry in self.entries.items()
        }
        return {name: formats for name, formats in by_dataset.items() if formats}

    def scopes(self, dataset: ColumnOrName = "dataset") -> Column:
        """Return each row's scopes: its dataset and every collection that contains it."""
        scopes_by_dataset: dict[str, list[str]] = {}
        for name in self.entries:
            for leaf in self.leaves(name):
                scopes_by_dataset.setdefault(leaf, []).append(name)
        return map_lookup(dataset, scopes_by_dataset, "array<string>")


def dataset_dates(text: ColumnOrName, lookups: Lookups, catalog: Catalog) -> Column:
    """Parse whitespace-normalized text into ISO dates, trying the dataset's `date_formats` first.

    Month names are resolved through the `month` lookup.
    """
    month_lookup = partial(lookups.first, "month")
    datasets_by_formats = defaultdict(list)
    for name, formats in catalog.date_formats().items():
        datasets_by_formats[tuple(formats)].append(name)
    custom_dates = [
        F.when(F.col("dataset").isin(names), read_formats(text, formats, month_lookup))
        for formats, names in datasets_by_formats.items()
    ]
    return parse_dates(text, month_lookup, custom_dates)


def date_format_issues(
    spark: SparkSession, formats: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return an error for each dataset's invalid date formats. Other datasets are unaffected."""
    errors = [
        {"dataset": dataset, "fault": error}
        for dataset, dataset_formats in formats.items()
        for error in filter(None, map(format_fault, filter(None, dataset_formats)))
    ]
    errors_array = nested_literal(
        errors, "array<struct<dataset: string, fault: string>>"
    )
    errors_df = spark.range(1).select(F.inline(errors_array)).limit(len(errors))
    return build_issues(errors_df, ERROR, "bad_date_format", value="fault")
