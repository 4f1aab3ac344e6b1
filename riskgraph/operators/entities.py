"""Aggregate statements into entities.

`aggregate_entities` is a single partial aggregation, so an entity's rows are combined before the
shuffle. Jobs request only the aggregates they need instead of collecting all of an entity's values.
Jobs that do collect values first drop entities with schema conflicts, using `merge` or
`without_clashes`, because a bad merge or a misused id can make an entity arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.facts import fact_value, facts_as_props, facts_of, stated_fact
from riskgraph.functions.lists import collect_sorted, or_empty
from riskgraph.functions.schemata import common_schema, source_prop, target_prop
from riskgraph.ontology import RISK_TOPICS
from riskgraph.operators.consolidation import with_redundant_values
from riskgraph.operators.issues import ERROR, build_issues
from riskgraph.operators.joins import relabel, split_by_bloom_filter
from riskgraph.storage.scratch import materialize


class MergedStatements(NamedTuple):
    """The result of merging statements by canonical id."""

    statements: DataFrame
    """The canonicalized statements of valid entities (those without a schema conflict)."""
    entities: DataFrame
    """The entity_id and schema_name of each valid entity."""
    clashes: DataFrame
    """The ids whose `declared` schemata conflict, with their `datasets`."""
    clusters: DataFrame


def merge(
    statements: DataFrame,
    clusters: DataFrame,
    by: Sequence[str] = (),
    reused: bool = False,
) -> MergedStatements:
    """Canonicalize statements and drop entities with schema conflicts.

    Conflicts are detected from ids and schemata alone. Set `reused` if persisted statements will be
    read in several passes: rows affected by a merge or a conflict are then resolved only once, and
    the rest are read directly, without a shuffle.
    """
    keys = [*by, "entity_id"]
    declared_schemata = statements.select(*keys, "schema_name", "dataset").distinct()
    declared_schemata = relabel(declared_schemata, clusters, "entity_id")
    entities = materialize(
        resolve_schemata(declared_schemata, by, datasets=collect_sorted("dataset"))
    )
    conflicts = materialize(entities.where(F.col("schema_name").isNull()))

    def resolve_statements(df: DataFrame) -> DataFrame:
        return canonicalize(df, clusters).join(conflicts, keys, "left_anti")

    if reused:
        remapped_ids = clusters.toDF("entity_id", "into").where(
            F.col("entity_id") != F.col("into")
        )
        affected, unaffected = split_by_bloom_filter(
            statements.where(F.col("prop_type").isNotNull()),
            remapped_ids.select("entity_id").union(conflicts.select("entity_id")),
            F.col("entity_id"),
            value_for_type("entity"),
        )
        valid_statements = materialize(
            resolve_statements(affected), compact=True
        ).unionByName(unaffected)
    else:
        valid_statements = resolve_statements(statements)
    return MergedStatements(
        valid_statements,
        entities.select(*keys, "schema_name").dropna(),
        conflicts,
        clusters,
    )


def distinct_by_entity(statements: DataFrame) -> DataFrame:
    """Deduplicate statements and co-locate each entity's rows.

    Once they are written in this layout, an aggregation by entity shuffles one row per entity.
    """
    deduplicated = statements.repartition("entity_id").distinct()
    return deduplicated.sortWithinPartitions("dataset", "entity_id")


def without_clashes(statements: DataFrame) -> DataFrame:
    """Drop the statements of source entities whose schemata conflict."""
    entities = resolve_schemata(
        statements.select("entity_id", "schema_name").distinct()
    )
    conflicts = materialize(
        entities.where(F.col("schema_name").isNull()).select("entity_id")
    )
    return statements.join(conflicts, "entity_id", "left_anti")


def canonicalize(statements: DataFrame, clusters: DataFrame) -> DataFrame:
    """Replace each entity_id and each entity reference with its canonical id."""
    references = relabel(
        statements.where(F.col("prop_type") == "entity"), clusters, "prop_value"
    )
    resolved = statements.where(F.col("prop_type") != "entity").unionByName(references)
    return relabel(resolved, clusters, "entity_id")


def resolve_schemata(
    statements: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return each entity_id with its `declared` schemata and schema_name (null on conflict)."""
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = statements.groupBy(*by, "entity_id")
    entities = grouped.agg(
        collect_sorted("schema_name").alias("declared"), *agg_columns
    )
    return entities.withColumn("schema_name", common_schema("declared"))


def aggregate_entities(
    statements: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per valid entity with its schema_name and the given aggregates."""
    entities = resolve_schemata(statements, by, **aggregates)
    return entities.where(F.col("schema_name").isNotNull()).drop("declared")


def clash_issues(conflicts: DataFrame) -> DataFrame:
    """Build one error per schema conflict and contributing dataset."""
    conflicts_by_dataset = conflicts.withColumn("dataset", F.explode("datasets"))
    declared = F.array_join("declared", ", ")
    return build_issues(
        conflicts_by_dataset,
        ERROR,
        "schema_clash",
        entity_id="entity_id",
        value=declared,
    )


def value_for_props(*props: str) -> Column:
    """Return a statement's value if its property is in `props`, otherwise null."""
    return F.when(F.col("prop").isin(*props), F.col("prop_value"))


def value_for_type(prop_type: str) -> Column:
    """Return a statement's value if its type is `prop_type`, otherwise null."""
    return F.when(F.col("prop_type") == prop_type, F.col("prop_value"))


def has_any_topic(*topics: str) -> Column:
    """Return an aggregate that is true if an entity has any of `topics`."""
    return F.bool_or((F.col("prop") == "topics") & F.col("prop_value").isin(*topics))


def has_any_risk_topic() -> Column:
    return has_any_topic(*RISK_TOPICS)


def edge_aggregates() -> dict[str, Column]:
    """Return aggregates for an edge's `sources` and `targets`; both are empty for non-edges."""
    return {
        "sources": collect_sorted("prop_value", F.col("prop") == source_prop()),
        "targets": collect_sorted("prop_value", F.col("prop") == target_prop()),
    }


def gather_facts(merged: MergedStatements) -> DataFrame:
    """Return one row per `scope` and valid entity, with an array of all its `facts`."""
    statements = merged.statements
    if "first_seen" not in statements.columns:
        statements = statements.withColumn(
            "first_seen", F.lit(None).cast("timestamp_ntz")
        )
    return aggregate_entities(
        statements,
        by=["scope"],
        facts=collect_sorted(stated_fact()),
        dated_facts=collect_sorted(stated_fact(), F.col("prop_type") == "date"),
        datasets=collect_sorted("dataset"),
        first_seen=F.min("first_seen"),
        last_seen=F.max("run_at"),
        last_change=F.max("first_seen"),
    )


def build_entities(merged: MergedStatements, consolidate: bool = True) -> DataFrame:
    """Build one complete row per entity, in release format, from statements merged by `scope`.

    `removed_facts` lists the facts dropped by consolidation.
    """
    entities = gather_facts(merged).withColumn(
        "removed_facts", F.array().cast("array<string>")
    )
    if consolidate:
        entities = (
            with_redundant_values(entities)
            .withColumn("removed_facts", F.flatten(F.map_values("redundant")))
            .withColumn("facts", F.array_except("facts", "removed_facts"))
        )
    aliases = merged.clusters.toDF("referent", "entity_id").where(
        F.col("referent") != F.col("entity_id")
    )
    referents = (
        merged.entities.join(aliases, "entity_id")
        .groupBy("scope", "entity_id")
        .agg(collect_sorted("referent").alias("referents"))
    )
    first_name = fact_value(F.get(facts_of("facts", "name"), 0))
    return entities.join(referents, ["scope", "entity_id"], "left").select(
        "scope",
        "entity_id",
        "schema_name",
        F.coalesce(first_name, "schema_name").alias("caption"),
        facts_as_props("facts").alias("props"),
        "datasets",
        or_empty("referents").alias("referents"),
        "first_seen",
        "last_seen",
        "last_change",
        "removed_facts",
    )


def with_dates(
    entities: DataFrame, dated_statements: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Set first_seen and last_change to the earliest and latest statement timestamps per entity.

    Only the ids and timestamps of `dated_statements` are shuffled, not their values.
    """
    timestamps = dated_statements.select("entity_id", "first_seen").distinct()
    dates = (
        relabel(timestamps, clusters, "entity_id")
        .groupBy("entity_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("first_seen").alias("last_change"),
        )
    )
    return entities.drop("first_seen", "last_change").join(dates, "entity_id", "left")
