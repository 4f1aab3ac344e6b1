"""Build and query a denormalized search table with one row per entity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.lists import collect_sorted, texts
from riskgraph.functions.text import null_if_empty
from riskgraph.operators.entities import (
    MergedStatements,
    aggregate_entities,
    value_for_props,
)
from riskgraph.operators.ordering import top
from riskgraph.plans.workspace import Workspace
from riskgraph.sources.config import config_rows
from riskgraph.storage.exports import PartitionedExport
from riskgraph.storage.scratch import materialize, materialize_with_metrics

PAGE_SIZE = 10

SEARCHED_COLUMNS = ("name", "alias", "entity_id", "address")

EXAMPLE_REQUESTS = (
    {
        "name": "ra",
        "schemata": ["Person", "Company"],
        "datasets": ["sanctions", "council"],
    },
    {"name": "ra", "schemata": ["Person", "Company"], "datasets": ["no_such_list"]},
)


def search_rows(merged: MergedStatements) -> DataFrame:
    """Build one search row per entity. Spark prunes any columns that a search does not use."""

    def max_value(prop: str) -> Column:
        return F.max(value_for_props(prop))

    def concat_values(prop: str, separator: str = " · ") -> Column:
        values = F.array_remove(collect_sorted(value_for_props(prop)), "")
        return null_if_empty(F.array_join(values, separator))

    columns = {
        "dataset": F.max("dataset"),
        "name": max_value("name"),
        "alias": concat_values("alias", ", "),
        "first_name": max_value("firstName"),
        "last_name": max_value("lastName"),
        "birth_date": max_value("birthDate"),
        "country": concat_values("country"),
        "nationality": concat_values("nationality"),
        "gender": max_value("gender"),
        "address": concat_values("address"),
        "passport_number": max_value("passportNumber"),
        "id_number": max_value("idNumber"),
        "source_url": max_value("sourceUrl"),
        "topics": collect_sorted(value_for_props("topics")),
    }
    return aggregate_entities(merged.statements, **columns).select(
        "entity_id", "schema_name", *columns
    )


def _contains(column: str, text: str) -> Column:
    return F.contains(F.lower(column), F.lower(F.lit(text)))


def _paginate(hits: DataFrame, total: int, page: int, page_size: int) -> DataFrame:
    if page < 1 or page_size < 1:
        raise ValueError("Pages count from 1 and hold at least one hit.")
    top_hits = top(
        hits, [F.asc_nulls_last("name"), "entity_id"], page * page_size, "place"
    )
    return top_hits.where(F.col("place") > (page - 1) * page_size).withColumns(
        {"place": F.col("place").cast("bigint"), "total": F.lit(total).cast("bigint")}
    )


def search(
    search_rows: DataFrame, query: str, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of rows whose name, alias, ID or address contains `query`, with the `total`."""
    query = query.strip()
    is_hit = F.greatest(*(_contains(column, query) for column in SEARCHED_COLUMNS))
    output_columns = ["schema_name", "name", "alias"]
    hits, metrics = materialize_with_metrics(
        search_rows.where(is_hit & F.lit(bool(query))).select(
            "entity_id", *output_columns
        ),
        total=F.count("*"),
    )
    page_hits = _paginate(hits, metrics["total"], page, page_size)
    return page_hits.select("entity_id", "place", *output_columns, "total")


def filtered_search(
    search_rows: DataFrame,
    requests: Sequence[Mapping[str, Any]],
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of hits per request, evaluating all requests in a single scan.

    Each request has a `name` substring and, optionally, `schemata` and `datasets` name substrings.
    If the dataset filter leaves no hits, it is dropped and the results are flagged as `fell_back`.
    """
    predicates = {}
    for request_no, request in enumerate(requests, 1):
        loose_match = _contains("name", request["name"])
        if request.get("schemata"):
            loose_match &= F.lower("schema_name").isin(
                [name.lower() for name in request["schemata"]]
            )
        dataset_terms = texts(term.lower() for term in request.get("datasets") or [""])
        in_datasets = F.exists(
            dataset_terms, lambda term: F.contains(F.lower("dataset"), term)
        )
        predicates.update(
            {
                f"loose_{request_no}": loose_match,
                f"strict_{request_no}": loose_match & in_datasets,
            }
        )

    output_columns = ["entity_id", "name", "schema_name", "dataset"]
    hits, totals = materialize_with_metrics(
        search_rows.select(*output_columns)
        .withColumns(predicates)
        .where(F.greatest(*predicates)),
        **{match_column: F.count_if(match_column) for match_column in predicates},
    )
    pages = []
    for request_no in range(1, len(requests) + 1):
        fell_back = not totals[f"strict_{request_no}"]
        match_column = f"loose_{request_no}" if fell_back else f"strict_{request_no}"
        pages.append(
            _paginate(
                hits.where(F.col(match_column)), totals[match_column], page, page_size
            ).select(
                F.lit(request_no).alias("request_no"),
                "place",
                *output_columns,
                "total",
                F.lit(fell_back).alias("fell_back"),
            )
        )
    return reduce(DataFrame.unionByName, pages)


def facet_counts(search_rows: DataFrame) -> DataFrame:
    """Count rows by dataset, schema, source country and topic."""
    facet_values = F.create_map(
        F.lit("dataset"),
        F.array("dataset"),
        F.lit("schema"),
        F.array("schema_name"),
        F.lit("source_country"),
        F.array(F.left("dataset", F.lit(2))),
        F.lit("topic"),
        "topics",
    )
    return (
        search_rows.select(F.explode(facet_values).alias("facet", "items"))
        .select("facet", F.explode("items").alias("item"))
        .groupBy("facet", "item")
        .agg(F.count("*").alias("entities"))
    )


def search_table(ws: Workspace) -> PartitionedExport:
    return PartitionedExport(ws.spark, f"{ws.output_dir}/serving/search", "dataset")


def upsert_search_rows(table: PartitionedExport, updates: DataFrame) -> None:
    """Upsert rows by entity ID, rewriting only the dataset partitions that contain changes.

    For other partitions, only IDs and digests are shuffled. An entity may move between partitions.
    """
    if not table.exists():
        table.replace(updates)
        return
    existing = table.read()
    digest = F.unhex(F.sha1(F.to_json(F.struct(*updates.columns))))
    existing_digests = existing.select(
        "entity_id", F.col("dataset").alias("was_in"), digest.alias("digest")
    )
    joined = updates.join(existing_digests, "entity_id", "left")
    changed = materialize(joined.where(~digest.eqNullSafe(F.col("digest"))))
    partition_values = changed.select(
        F.explode(F.array_compact(F.array("dataset", "was_in")))
    )
    if affected_datasets := [
        dataset for (dataset,) in config_rows(partition_values.distinct())
    ]:
        unchanged = existing.where(F.col("dataset").isin(affected_datasets)).join(
            changed, "entity_id", "left_anti"
        )
        table.replace(
            unchanged.unionByName(changed.select(*updates.columns)), affected_datasets
        )


def _load_search_rows(ws: Workspace) -> DataFrame:
    """Read the search table from the output directory, or build its rows if it does not exist."""
    table = search_table(ws)
    return table.read() if table.exists() else search_rows(ws.merged())


def refresh_search_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scope: str | None = None,
) -> DataFrame:
    """Upsert the search rows of all datasets, or of one scope, into the stored search table.

    Existing rows absent from the refresh are retained. The table is plain Parquet partitioned by
    dataset, and only partitions with changed rows are rewritten. Searches with the same output
    directory read this table instead of the statements.
    """
    ws = Workspace(spark, data_dir, output_dir)
    table = search_table(ws)
    upsert_search_rows(table, search_rows(ws.merged(scope)))
    return table.read()


def search_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query: str = " Kra ",
    page: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Search the merged entities' names, aliases, IDs and addresses for a substring.

    Returns one page of hits ordered by name, each with its rank (`place`) and the `total` hit count.
    """
    search_rows = _load_search_rows(Workspace(spark, data_dir, output_dir))
    return search(search_rows, query, page, page_size)


def faceted_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests: Sequence[Mapping[str, Any]] = EXAMPLE_REQUESTS,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Search by name, schema and dataset, dropping the dataset filter if there are no hits."""
    search_rows = _load_search_rows(Workspace(spark, data_dir, output_dir))
    return filtered_search(search_rows, requests, page, page_size)


def search_facets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the merged entities for each search facet value."""
    return facet_counts(_load_search_rows(Workspace(spark, data_dir, output_dir)))
