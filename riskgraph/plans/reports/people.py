"""Analyst reports on people: names, positions held and conflicting source records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.functions.dates import is_iso_date
from riskgraph.functions.lists import contains_any, or_empty
from riskgraph.functions.props import prop_values, typed_values
from riskgraph.functions.schemata import is_a
from riskgraph.operators.tiling import matching_pairs
from riskgraph.plans.workspace import Workspace

TERM_PROPS = {"start_dates": "startDate", "end_dates": "endDate"}


def traverse(
    entities: DataFrame,
    start_schema: str,
    link_schema: str,
    from_prop: str,
    to_prop: str,
    shown: Mapping[str, str],
) -> DataFrame:
    """Left-join start entities to their link entities, and links to existing end entities.

    Partial paths are retained. `shown` maps output column names to properties of the link.
    """
    links = entities.where(is_a(link_schema)).withColumnRenamed("entity_id", "link_id")
    end_entities = links.select(
        "link_id", F.explode(prop_values(to_prop)).alias("end_id")
    ).join(
        entities.select(
            F.col("entity_id").alias("end_id"), F.col("caption").alias("end_name")
        ),
        "end_id",
    )
    paths = links.select(
        "link_id",
        F.explode(prop_values(from_prop)).alias("start_id"),
        *(prop_values(prop).alias(name) for name, prop in shown.items()),
    ).join(end_entities, "link_id", "left")
    start_entities = entities.where(is_a(start_schema)).select(
        F.col("entity_id").alias("start_id"), F.col("caption").alias("start_name")
    )
    return start_entities.join(paths, "start_id", "left").select(
        *start_entities.columns,
        "link_id",
        *(or_empty(name).alias(name) for name in shown),
        "end_id",
        "end_name",
    )


def conflicting_dates(statements: DataFrame, prop: str) -> DataFrame:
    """Return each pair of `prop` values on which two datasets disagree for the same entity."""

    def date_part(side: str, start: int, length: int) -> Column:
        return F.substring(f"{side}.value", start, length)

    def is_full_date(side: str) -> Column:
        return (F.length(f"{side}.value") == 10) & is_iso_date(f"{side}.value")

    dates = statements.where(F.col("prop") == prop).select(
        F.col("entity_id").alias("canonical_id"),
        "dataset",
        F.col("prop_value").alias("value"),
    )
    is_conflict = (F.col("a.dataset") < F.col("b.dataset")) & (
        F.col("a.value") != F.col("b.value")
    )
    same_year = date_part("a", 1, 4) == date_part("b", 1, 4)
    day_month_swapped = (date_part("a", 6, 2) == date_part("b", 9, 2)) & (
        date_part("a", 9, 2) == date_part("b", 6, 2)
    )
    return matching_pairs(dates.distinct(), ["canonical_id"], is_conflict).select(
        "canonical_id",
        F.col("a.dataset").alias("left_dataset"),
        F.col("b.dataset").alias("right_dataset"),
        F.col("a.value").alias("left_value"),
        F.col("b.value").alias("right_value"),
        same_year.alias("same_year"),
        (same_year & day_month_swapped & is_full_date("a") & is_full_date("b")).alias(
            "swapped"
        ),
    )


def traverse_positions_held(
    spark: SparkSession,
    data_dir: str,
    *,
    start_schema: str = "Person",
    link_schema: str = "Occupancy",
    from_prop: str = "holder",
    to_prop: str = "post",
    shown: Mapping[str, str] = TERM_PROPS,
) -> DataFrame:
    """List who held which position and when. Override the defaults to traverse other link types."""
    entities = Workspace(spark, data_dir).release()
    start_prefix = start_schema.lower()
    link_prefix = link_schema.lower()
    return traverse(
        entities, start_schema, link_schema, from_prop, to_prop, shown
    ).toDF(
        f"{start_prefix}_id",
        f"{start_prefix}_name",
        f"{link_prefix}_id",
        *shown,
        f"{to_prop}_id",
        f"{to_prop}_name",
    )


def name_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = defaults.PEPS_COLLECTION,
    schemata: Sequence[str] = ("Person", "Organization", "Company", "LegalEntity"),
) -> DataFrame:
    """Build a screening list for a collection, with one row per entity, country and name."""
    ws = Workspace(spark, data_dir)
    in_collection = contains_any("datasets", ws.catalog.leaves(collection))
    detail_columns = {
        "birth_dates": prop_values("birthDate"),
        "birth_places": prop_values("birthPlace"),
        "positions_held": prop_values("position"),
    }
    return (
        ws.release()
        .where(F.col("schema_name").isin(*schemata) & in_collection)
        .withColumns(detail_columns)
        .withColumn("country", F.explode(typed_values("country")))
        .withColumn("name_variant", F.explode(typed_values("name")))
        .select("entity_id", "country", "name_variant", "caption", *detail_columns)
    )


def source_conflicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prop: str = "birthDate",
) -> DataFrame:
    """Find merged entities whose sources disagree on a date, and flag swapped days and months."""
    return conflicting_dates(Workspace(spark, data_dir, output_dir).canonical(), prop)
