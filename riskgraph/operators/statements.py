"""Operators on statements, each holding one property value of an entity and its provenance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskgraph.functions.cleaning import clean_value
from riskgraph.functions.core import ColumnOrName, as_column
from riskgraph.functions.ids import statement_id
from riskgraph.functions.lists import or_empty, texts
from riskgraph.functions.lookups import OUTCOME_TYPE, Lookups
from riskgraph.functions.schemata import prop_type, source_prop, target_prop
from riskgraph.functions.text import null_if_empty, normalize_whitespace
from riskgraph.ontology import STATEMENT_PROP_TYPES
from riskgraph.storage.scratch import materialize, run_concurrently

FACT_COLUMNS = ["entity_id", "schema_name", "prop", "prop_value"]

PROPS_TYPE = "array<struct<prop: string, vals: array<string>>>"

TYPE_LOOKUP_PREFIX = "type."

# Property types whose values can carry a language tag.
TEXT_TYPES = ("name", "address", "text", "string")

# Entities with more rows than this are partitioned by statement instead, to avoid skew.
MAX_COLOCATED_ROWS = 100_000


def to_statements(
    records: DataFrame,
    entity_id: ColumnOrName,
    schema: Column | str,
    props: Mapping[str, ColumnOrName],
    dynamic_props: Column | None = None,
    lang: ColumnOrName | None = None,
    original_values: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Unpivot each record into statements for one entity. Requires `dataset` and `origin` columns.

    `schema` is a schema name or a column of schema names. Each column in `props` holds a scalar or
    an array; `dynamic_props` is an array of (prop, value) structs for properties that vary by row.
    Records without an ID are dropped, as are null and empty values.

    `lang` is the language of a record's names and text values. `original_values` maps parsed or
    looked-up properties to their raw source text, which is kept as `original_value` if it differs.
    """
    props = {"id": entity_id, **props}
    dtypes = [dtype for _, dtype in records.select(*props.values()).dtypes]
    arrays = [
        (
            values
            if dtype.startswith("array")
            else F.array(as_column(values).cast("string"))
        )
        for values, dtype in zip(props.values(), dtypes)
    ]
    entries = F.arrays_zip(texts(props), F.array(*arrays)).cast(PROPS_TYPE)
    if dynamic_props is not None:
        pairs = or_empty(
            dynamic_props.cast("array<struct<prop: string, value: string>>")
        )
        dynamic_entries = F.transform(
            pairs, lambda pair: F.struct(pair["prop"], F.array(pair["value"]))
        )
        entries = F.concat(entries, dynamic_entries.cast(PROPS_TYPE))
    entity_cols = [
        as_column(entity_id).alias("entity_id"),
        F.lit(schema).alias("schema_name"),
    ]
    raw_cols = {
        f"raw_{prop}": as_column(text) for prop, text in (original_values or {}).items()
    }
    provenance = {}
    if original_values:
        raw_values = (
            F.when(F.col("prop") == prop, F.col(f"raw_{prop}"))
            for prop in original_values
        )
        provenance["original_value"] = F.nullif(F.coalesce(*raw_values), "prop_value")
    if lang is not None:
        raw_cols["raw_lang"] = as_column(lang)
        is_text_type = prop_type(STATEMENT_PROP_TYPES).isin(*TEXT_TYPES)
        provenance["lang"] = F.when(is_text_type, null_if_empty("raw_lang"))
    passthrough_cols = (column.alias(name) for name, column in raw_cols.items())
    return (
        records.select(
            "dataset",
            "origin",
            *entity_cols,
            entries.alias("entries"),
            *passthrough_cols,
        )
        .select("*", F.inline_outer("entries"))
        .withColumn("prop_value", F.explode("vals"))
        .where(
            F.col("entity_id").isNotNull()
            & F.col("prop").isNotNull()
            & (F.col("prop_value") != "")
        )
        .withColumns(provenance)
        .drop("entries", "vals", *raw_cols)
    )


def edge_ends(source: ColumnOrName, target: ColumnOrName) -> Column:
    """Pair an edge's source and target with the endpoint properties of the row's `schema_name`."""
    return F.arrays_zip(F.array(source_prop(), target_prop()), F.array(source, target))


def stated_values(statements: DataFrame, *keys: str) -> DataFrame:
    """Return distinct property values, excluding `id` statements, which only record existence."""
    return (
        statements.where(F.col("prop") != "id").select(*keys, *FACT_COLUMNS).distinct()
    )


def to_run_statements(statements: DataFrame, run_at: str) -> DataFrame:
    """Deduplicate new statements and conform them to the `statements` table schema."""
    input_cols = statements.columns
    null_string = F.lit(None).cast("string")
    provenance = (
        (F.min(name) if name in input_cols else null_string).alias(name)
        for name in ("original_value", "lang", "origin")
    )
    deduplicated = statements.groupBy("dataset", *FACT_COLUMNS).agg(*provenance)
    return deduplicated.select(
        statement_id().alias("statement_id"),
        "entity_id",
        "schema_name",
        "prop",
        prop_type(STATEMENT_PROP_TYPES).alias("prop_type"),
        "prop_value",
        "original_value",
        "lang",
        "origin",
        F.lit(False).alias("is_external"),
        "dataset",
        F.lit(run_at).cast("timestamp_ntz").alias("run_at"),
    )


def deduplicate_by(
    statements: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row that sorts first by `columns`."""
    min_rows = statements.groupBy(*keys).agg(F.min(F.struct(*columns)).alias("row"))
    return min_rows.select(*keys, "row.*")


def match_type_rule(lookups: Lookups) -> Column:
    """Return the best matching rule for a statement's value from the lookup for its `prop_type`."""
    rule = F.when(F.lit(False), F.lit(None).cast(OUTCOME_TYPE))
    for name in lookups.names:
        if name.startswith(TYPE_LOOKUP_PREFIX):
            is_of_type = F.col("prop_type") == name.removeprefix(TYPE_LOOKUP_PREFIX)
            rule = rule.when(is_of_type, lookups.winner(name, "prop_value"))
    return rule


def apply_type_lookups(statements: DataFrame, lookups: Lookups) -> DataFrame:
    """Drop, replace, explode or move values by rule, adding `raw_prop`, `raw_value`, `rule_id`."""
    values = F.when(
        F.size(F.array_compact("rule.results")) > 0, F.array_compact("rule.results")
    ).when(
        F.col("rule").isNull() | F.col("rule.new_prop").isNotNull(),
        F.array("raw_value"),
    )
    return (
        statements.withColumn("rule", match_type_rule(lookups))
        .withColumnsRenamed({"prop": "raw_prop", "prop_value": "raw_value"})
        .select(
            "*",
            "rule.rule_id",
            F.coalesce("rule.new_prop", "raw_prop").alias("prop"),
            F.explode(values).alias("prop_value"),
        )
        .drop("rule")
    )


def with_clean_value(statements: DataFrame) -> DataFrame:
    """Add a `clean_value` column, which is null for rejected values."""
    normalized = statements.withColumn(
        "clean_value", normalize_whitespace("prop_value")
    )
    return normalized.withColumn(
        "clean_value", clean_value("clean_value", "prop_type", "schema_name")
    )


def apply_clean_values(statements: DataFrame) -> DataFrame:
    """Drop rejected statements and set `prop_value` to `clean_value`, preserving the original."""
    original = F.coalesce("original_value", F.nullif("prop_value", "clean_value"))
    return (
        statements.where(F.col("clean_value").isNotNull())
        .withColumns({"original_value": original, "prop_value": F.col("clean_value")})
        .drop("clean_value")
    )


def with_previous_run(runs: DataFrame) -> DataFrame:
    """Return distinct (`dataset`, `run_at`) pairs with their `previous_run` and `next_run`."""
    run_window = Window.partitionBy("dataset").orderBy("run_at")
    return (
        runs.select("dataset", "run_at")
        .distinct()
        .withColumn("previous_run", F.lag("run_at").over(run_window))
        .withColumn("next_run", F.lead("run_at").over(run_window))
    )


def first_seen_by_run(
    statements: DataFrame, runs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return `first_seen` and `next_run` for each `dataset`, `statement_id` and `run_at`.

    A statement inherits `first_seen` from the previous run if it was confirmed (not external) in
    that run; otherwise the timestamp resets. `runs` comes from `with_previous_run`. Rows in the
    first run may supply a `first_seen` from earlier runs that are not in the input. `extra_cols`
    may include `is_external`.
    """
    known_first_seen = (
        F.min("first_seen") if "first_seen" in statements.columns else F.lit(None)
    )
    occurrences = statements.groupBy("dataset", "statement_id", "run_at").agg(
        F.bool_and("is_external").alias("is_external"), known_first_seen.alias("known")
    )
    # Aggregating first leaves one row per run in each window, even with duplicate statements.
    history_window = Window.partitionBy("dataset", "statement_id").orderBy("run_at")
    timestamped = _propagate_first_seen(
        occurrences.join(runs, ["dataset", "run_at"]), history_window
    )
    return timestamped.select(
        "dataset", "statement_id", "run_at", "next_run", "first_seen", *extra_cols
    )


def with_first_seen(statements: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate statements and add `first_seen`, computed as in `first_seen_by_run`.

    All columns are kept, and the full rows are shuffled only once. Rows in the first run that
    supply a `first_seen` must have the same value for each statement.
    """
    if "first_seen" not in statements.columns:
        statements = statements.withColumn(
            "first_seen", F.lit(None).cast("timestamp_ntz")
        )
    columns = statements.drop("first_seen").columns
    df = statements.withColumnRenamed("first_seen", "known").dropna(
        subset="statement_id"
    )
    df = (
        _with_partition_key(df)
        .repartition("home")
        .join(F.broadcast(runs), ["dataset", "run_at"])
    )
    history_window = Window.partitionBy("home", "dataset", "statement_id").orderBy(
        "run_at", F.desc_nulls_first("is_external"), *columns
    )
    row = F.struct(*columns)
    timestamped = _propagate_first_seen(
        df, history_window, is_copy=row.eqNullSafe(F.lag(row).over(history_window))
    )
    return timestamped.where(~F.col("is_copy")).select(*columns, "first_seen")


def _with_partition_key(statements: DataFrame) -> DataFrame:
    """Add a partition key, `home`, that colocates all rows of a statement and usually of an entity.

    A statement gets its own key if its ID is shared by several entities or its entity has more than
    `MAX_COLOCATED_ROWS` rows.
    """
    hashed = statements.withColumns(
        {"own": F.xxhash64("dataset", "statement_id"), "home": F.xxhash64("entity_id")}
    )
    statement_keys = hashed.groupBy("own").agg(
        (F.min("home") != F.max("home")).alias("is_shared")
    )
    entity_keys = hashed.groupBy("home").agg(
        (F.count("*") > MAX_COLOCATED_ROWS).alias("is_huge")
    )
    shared_keys, skewed_keys = run_concurrently(
        hashed.sparkSession,
        lambda: materialize(statement_keys.where("is_shared")),
        lambda: materialize(entity_keys.where("is_huge")),
    )
    partition_key = F.when(
        F.col("is_shared") | F.col("is_huge"), F.col("own")
    ).otherwise(F.col("home"))
    flagged = hashed.join(shared_keys, "own", "left").join(skewed_keys, "home", "left")
    return flagged.select(*statements.columns, partition_key.alias("home"))


def _propagate_first_seen(
    df: DataFrame, history_window: WindowSpec, **extra_cols: Column
) -> DataFrame:
    """Forward-fill `first_seen` across consecutive runs in which a statement was confirmed.

    `history_window` must order a statement's rows by run, with confirmed rows last within each run.
    """
    run_at = F.col("run_at")
    prev_confirmed_run = F.lag(F.when(~F.col("is_external"), run_at)).over(
        history_window
    )
    is_continuation = (prev_confirmed_run == F.col("previous_run")) | (
        F.lag(run_at).over(history_window) == run_at
    )
    start = F.when(is_continuation, None).otherwise(F.coalesce("known", run_at))
    cumulative_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_start = df.withColumns({"start": start, **extra_cols})
    return with_start.withColumn("first_seen", F.max("start").over(cumulative_window))
