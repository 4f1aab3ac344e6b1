"""Analyst reports on sanctions lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.lists import sorted_union, collect_sorted, contains_any, texts
from riskgraph.functions.props import is_target, prop_values, typed_values
from riskgraph.ontology import lineage
from riskgraph.operators.entities import (
    MergedStatements,
    value_for_props,
    value_for_type,
)
from riskgraph.operators.ordering import with_row_number
from riskgraph.plans.workspace import Workspace
from riskgraph.storage.scratch import materialize


def rank_by_sanctions(merged: MergedStatements, countries: Sequence[str]) -> DataFrame:
    """Rank sanctioned persons in the given countries by sanction count. Ties share a `place`."""
    is_selected_country = (F.col("prop_type") == "country") & F.col("prop_value").isin(
        *countries
    )
    is_relevant_prop = (
        F.col("prop").isin("name", "entity") | (F.col("prop_type") == "name")
    ) | is_selected_country
    schema_name = F.col("schema_name")
    is_relevant_schema = schema_name.isin("Sanction", *sorted(lineage("Person")))
    entities = materialize(
        merged.statements.where(is_relevant_schema & is_relevant_prop)
        .groupBy("entity_id")
        .agg(
            F.min(value_for_props("name")).alias("name"),
            collect_sorted(value_for_type("name")).alias("names"),
            collect_sorted("prop_value", is_selected_country).alias("countries"),
            F.collect_set(value_for_props("entity")).alias("subjects"),
        )
        .join(
            merged.entities.where(schema_name.isin("Person", "Sanction")), "entity_id"
        )
    )
    sanction_counts = (
        entities.where(schema_name == "Sanction")
        .select(F.explode("subjects").alias("entity_id"))
        .groupBy("entity_id")
        .agg(F.count("*").alias("sanctions"))
    )
    persons = entities.where((schema_name == "Person") & (F.size("countries") > 0))
    persons = persons.join(sanction_counts, "entity_id")
    # Derive ranks from the histogram of counts, which has at most sqrt(2n) rows for n sanctions.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("sanctions")))
    histogram = persons.groupBy("sanctions").count()
    ranks = histogram.select(
        "sanctions", (cumulative_count - F.col("count") + 1).alias("place")
    )
    caption = F.coalesce("name", "schema_name").alias("caption")
    ranked = persons.join(ranks, "sanctions")
    return ranked.select(
        "entity_id", caption, "countries", "names", "sanctions", "place"
    )


def sanctions_by_entity(
    entities: DataFrame, datasets: Sequence[str], **columns: Column
) -> DataFrame:
    """Return one row per Sanction in the given datasets and `entity_id` it references."""
    sanctions = entities.where(
        (F.col("schema_name") == "Sanction") & contains_any("datasets", datasets)
    )
    return sanctions.select(
        F.col("entity_id").alias("sanction_id"),
        F.explode(prop_values("entity")).alias("subject"),
        *(column.alias(name) for name, column in columns.items()),
    ).withColumnRenamed("subject", "entity_id")


def targets_by_country(
    entities: DataFrame, dataset: str, countries: Sequence[str]
) -> DataFrame:
    """Return one row per target in a dataset and matching `country` from `countries`."""
    targets = entities.where(contains_any("datasets", [dataset]) & is_target())
    matching_countries = F.array_intersect(typed_values("country"), texts(countries))
    return targets.withColumn("country", F.explode(matching_countries))


def _lists(ws: Workspace, collection: str, excluded: Sequence[str]) -> list[str]:
    return [name for name in ws.catalog.leaves(collection) if name not in excluded]


def most_sanctioned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    countries: Sequence[str] = defaults.COUNTRIES,
) -> DataFrame:
    """Rank persons by sanction count after merging duplicates.

    Expired sanctions are included. Ties share the same `place`.
    """
    return rank_by_sanctions(Workspace(spark, data_dir, output_dir).merged(), countries)


def coverage_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    on_list: str = defaults.HOME_SANCTIONS_LIST,
    not_on_list: str = defaults.PEER_SANCTIONS_LIST,
    countries: Sequence[str] = defaults.COUNTRIES,
) -> DataFrame:
    """List the targets that are on one sanctions list but missing from another.

    Returns one row per target and selected country, with the sanctions programs from `on_list`.
    """
    entities = Workspace(spark, data_dir).release()
    missing_targets = targets_by_country(entities, on_list, countries).where(
        ~contains_any("datasets", [not_on_list])
    )
    detail_columns = {
        "programs": prop_values("program"),
        "listing_dates": prop_values("listingDate"),
    }
    sanctions = (
        sanctions_by_entity(entities, [on_list], **detail_columns)
        .groupBy("entity_id")
        .agg(*(F.flatten(F.collect_set(name)).alias(name) for name in detail_columns))
    )
    return missing_targets.join(sanctions, "entity_id", "left").select(
        "entity_id",
        "country",
        "schema_name",
        "caption",
        prop_values("birthDate").alias("birth_dates"),
        prop_values("notes").alias("notes"),
        *(sorted_union(name).alias(name) for name in detail_columns),
    )


def list_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = defaults.HOME_SANCTIONS_LIST,
    countries: Sequence[str] = defaults.COUNTRIES,
) -> DataFrame:
    """List a dataset's targets with each of their sanctions, numbered from newest to oldest."""
    entities = Workspace(spark, data_dir).release()
    detail_columns = {
        "sanction_seen": F.col("first_seen"),
        "programs": prop_values("program"),
        "reasons": prop_values("reason"),
    }
    target_sanctions = (
        targets_by_country(entities, dataset, countries)
        .join(sanctions_by_entity(entities, [dataset], **detail_columns), "entity_id")
        .select(
            "entity_id",
            "country",
            "sanction_id",
            "caption",
            prop_values("name").alias("names"),
            prop_values("birthDate").alias("birth_dates"),
            *detail_columns,
        )
    )
    order_by = [
        F.desc_nulls_last("sanction_seen"),
        "entity_id",
        "sanction_id",
        "country",
    ]
    return with_row_number(materialize(target_sanctions), [], order_by, "place")


def sanction_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = defaults.SANCTIONS_COLLECTION,
    excluded: Sequence[str] = defaults.EXCLUDED_LISTS,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """List sanctions by entity and country with authorities, dates and active status at `as_of`."""
    ws = Workspace(spark, data_dir)
    entities = ws.release()
    detail_columns = {
        "authorities": prop_values("authority"),
        "programs": prop_values("program"),
        "start_date": F.array_min(prop_values("startDate")),
        "end_date": F.array_max(prop_values("endDate")),
    }
    is_inactive = (F.col("start_date") > as_of) | (F.col("end_date") < as_of)
    country = F.explode(typed_values("country")).alias("country")
    return (
        sanctions_by_entity(
            entities, _lists(ws, collection, excluded), **detail_columns
        )
        .join(entities.select("entity_id", "caption", country), "entity_id")
        .withColumn("is_active", ~is_inactive.eqNullSafe(True))
        .select(
            "sanction_id",
            "entity_id",
            "country",
            "caption",
            *detail_columns,
            "is_active",
        )
    )


def new_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = "2022-01-01T00:00:00",
    collection: str = defaults.SANCTIONS_COLLECTION,
    excluded: Sequence[str] = defaults.EXCLUDED_LISTS,
) -> DataFrame:
    """List the targets first seen after `since`, with one row per target and sanctions list."""
    ws = Workspace(spark, data_dir)
    sanctions_lists = F.array_intersect(
        "datasets", texts(_lists(ws, collection, excluded))
    )
    new_targets = ws.release().where(
        (F.col("first_seen") > F.lit(since).cast("timestamp_ntz")) & is_target()
    )
    return new_targets.select(
        "entity_id",
        F.explode(sanctions_lists).alias("dataset"),
        "schema_name",
        "caption",
        "first_seen",
        prop_values("notes").alias("notes"),
    )


def issuer_securities(
    spark: SparkSession,
    data_dir: str,
    *,
    excluded: Sequence[str] = defaults.DEBARMENT_LISTS,
) -> DataFrame:
    """List securities by ISIN with their issuer and the issuer's datasets."""
    entities = Workspace(spark, data_dir).release()
    securities = (
        entities.where(F.col("schema_name") == "Security")
        .withColumn("isin", F.explode(prop_values("isin")))
        .select("isin", F.explode(prop_values("issuer")).alias("issuer_id"))
        .distinct()
    )
    issuers = entities.where(~contains_any("datasets", excluded)).select(
        F.col("entity_id").alias("issuer_id"),
        "schema_name",
        "caption",
        sorted_union("datasets").alias("issuer_datasets"),
        is_target().alias("is_target"),
    )
    return securities.join(issuers, "issuer_id").select("isin", *issuers.columns)
