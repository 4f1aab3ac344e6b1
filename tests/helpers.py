"""Test helpers for writing small input tables and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskgraph.sources.tables import SCHEMAS

JUNE = {day: datetime(2025, 6, day) for day in range(1, 31)}


def write_table(folder, name, rows, part=0):
    """Write dict rows as one part file of an input table. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"part-{part:04}.parquet"
    )


def write_tables(folder, **tables):
    """Write all input tables. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, ()))
    return str(folder)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 5) if isinstance(value, float) else value


def to_multiset(rows):
    """Convert rows to a multiset of plain tuples."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual, expected):
    actual, expected = to_multiset(actual), to_multiset(expected)
    unexpected, missing = (
        sorted(rows, key=repr)[:4] for rows in (actual - expected, expected - actual)
    )
    assert not (unexpected or missing), f"surplus: {unexpected}\nmissing: {missing}"


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_shuffle_columns(df):
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


def record_shuffles(monkeypatch):
    """Return a list that accumulates `get_shuffle_columns` for each DataFrame written from now on."""
    shuffles = []
    original_init = DataFrameWriter.__init__

    def patched_init(writer, df):
        shuffles.extend(get_shuffle_columns(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return shuffles


def stated(
    entity_id, schema, dataset="xa_sanctions", day=30, is_external=False, **props
):
    """Build the statement rows for one entity in one run."""
    prop_types = {
        "name": "name",
        "country": "country",
        "phone": "phone",
        "birthDate": "date",
    }
    prop_types |= dict.fromkeys(
        ["owner", "asset", "entity", "holder", "post"], "entity"
    )
    prop_types |= {"id": "id", "uniqueEntityId": "identifier", "isin": "identifier"}
    return [
        {
            "statement_id": f"{dataset} {entity_id} {prop} {value}",
            "entity_id": entity_id,
            "schema_name": schema,
            "prop": prop,
            "prop_type": prop_types.get(prop, "string"),
            "prop_value": value,
            "is_external": is_external,
            "dataset": dataset,
            "run_at": JUNE[day],
        }
        for prop, value in {"id": entity_id, **props}.items()
    ]


def make_judgement_rows(*decisions):
    """Build judgement rows from (left_id, right_id, verdict[, score]) tuples."""
    columns = ("left_id", "right_id", "verdict", "score")
    return [
        {
            "judgement_id": judgement_id,
            "decided_by": "analyst",
            **dict(zip(columns, decision)),
        }
        for judgement_id, decision in enumerate(decisions, 1)
    ]


def catalogued(name, children=None, **fields):
    kind = "source" if children is None else "collection"
    entry = {"dataset": name, "title": name.title(), "kind": kind, "children": children}
    return {**entry, "is_disabled": False, "decimal_mark": ".", **fields}


def make_source_file_rows(*files):
    """Build source file rows from (dataset, url, body) tuples."""
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "url": url,
            "fetched_at": JUNE[30],
            "body": body,
        }
        for file_id, (dataset, url, body) in enumerate(files)
    ]


def rule(rule_id, lookup_name, match_text, *results):
    match_fields = {"match_kind": "match", "match_text": match_text, "lowercase": False}
    return {
        "rule_id": rule_id,
        "lookup_name": lookup_name,
        "results": list(results),
        **match_fields,
    }
