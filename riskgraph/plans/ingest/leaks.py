"""Ingest a leak database from a ZIP archive of node, address and relationship CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.core import map_lookup
from riskgraph.functions.dates import read_formats
from riskgraph.functions.ids import slug_id
from riskgraph.functions.schemata import is_a, is_edge
from riskgraph.operators.issues import ERROR, WARNING, build_issues
from riskgraph.operators.joins import skew_aware_join
from riskgraph.operators.statements import edge_ends, stated_values, to_statements
from riskgraph.plans.workspace import IngestResult, Workspace
from riskgraph.sources.archives import ArchiveContents, read_archives
from riskgraph.sources.config import date_format_issues
from riskgraph.sources.dumps import parse_csv_records
from riskgraph.sources.files import get_csv_cell
from riskgraph.sources.syntax import Csv
from riskgraph.storage.scratch import materialize

# A member's file name prefix determines its record kind. Each kind may span multiple files.
NODES = "nodes"
ADDRESSES = "addresses"
RELATIONSHIPS = "relationships"

# The CSV columns to read. Join keys are compared verbatim; all other values are normalised.
KEY_COLUMNS = ("id", "source", "target")
VALUE_COLUMNS = ("type", "name", "notes", "full", "start_date")

DATE_FORMATS = ("%d-%b-%Y", "%d/%m/%y", "%b %d, %Y", "%Y-%m-%d")


def leak_records(members: ArchiveContents, dataset: str) -> DataFrame:
    """Parse all files into one schema with a `kind` column. Malformed records go in `broken`."""
    kind_pattern = f"(?:^|/)({NODES}|{ADDRESSES}|{RELATIONSHIPS})[^/]*$"
    return parse_csv_records(members.records, dataset).select(
        "dataset",
        "origin",
        F.regexp_extract(F.lower("member"), kind_pattern, 1).alias("kind"),
        F.when(F.col("cells").isNull(), F.col("record")).alias("broken"),
        *(
            F.nullif(get_csv_cell(key, "fields"), F.lit("")).alias(key)
            for key in KEY_COLUMNS
        ),
        *(get_csv_cell(col_name).alias(col_name) for col_name in VALUE_COLUMNS),
    )


def build_leak_graph(records: DataFrame, start_date: Column) -> IngestResult:
    """Build nodes, their addresses and the edges between them from `leak_records` output.

    A relationship is kept if it links a node to an address, or links two nodes and its type is an
    edge schema. All others are logged as issues, as are dates that `start_date` cannot parse.
    """
    kind = F.col("kind")
    is_company = is_a("Organization", schema="type")
    well_formed = records.where(F.col("broken").isNull())
    node_records = well_formed.where(kind == NODES).withColumns(
        {
            "entity_id": slug_id("id"),
            "schema_name": F.when(is_company, "Company").otherwise("LegalEntity"),
        }
    )
    nodes = node_records.where(F.col("entity_id").isNotNull())
    endpoints = materialize(
        nodes.unionByName(
            well_formed.where(kind == ADDRESSES), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.min("schema_name").alias("schema_name"),
            F.when(F.bool_or(kind == ADDRESSES), F.collect_set("full")).alias(
                "addresses"
            ),
        )
    )
    sources = endpoints.select(
        F.col("id").alias("source"), F.col("schema_name").alias("from_node")
    )
    links = well_formed.where(kind == RELATIONSHIPS).drop("id", "name", "notes", "full")
    links = skew_aware_join(links, sources, ["source"], "left")
    links = skew_aware_join(
        links, endpoints.toDF("target", "to_node", "addresses"), ["target"], "left"
    )
    has_source_node = F.col("from_node").isNotNull()
    links = materialize(
        links.withColumns(
            {
                "is_address": has_source_node & F.col("addresses").isNotNull(),
                "is_edge": has_source_node
                & F.col("to_node").isNotNull()
                & is_edge("type"),
                "start": start_date,
            }
        )
    )

    node_props = {
        "name": "name",
        "notes": "notes",
        "topics": F.when(is_company, "corp.offshore"),
    }
    address_links = links.where(F.col("is_address"))
    edges = links.where(F.col("is_edge")).withColumn("schema_name", F.col("type"))
    link_key = F.concat_ws(" ", "source", "target", "type")
    statements = (
        to_statements(nodes, "entity_id", F.col("schema_name"), node_props)
        .unionByName(
            to_statements(
                address_links,
                slug_id("source"),
                F.col("from_node"),
                {"address": "addresses"},
            )
        )
        .unionByName(
            to_statements(
                edges,
                slug_id(link_key),
                F.col("type"),
                {"startDate": "start"},
                edge_ends(slug_id("source"), slug_id("target")),
            )
        )
    )

    def to_issues(
        df: DataFrame, level: str, code: str, value: Column | str
    ) -> DataFrame:
        return build_issues(df, level, code, value=value, origin="origin")

    dropped_links = links.where(
        ~(F.col("is_address") | F.col("is_edge")).eqNullSafe(True)
    )
    invalid_dates = edges.where(
        F.col("start_date").isNotNull() & F.col("start").isNull()
    )
    missing_id = node_records.where(F.col("entity_id").isNull())
    issues = (
        to_issues(
            records.where(F.col("broken").isNotNull()), ERROR, "broken_record", "broken"
        )
        .unionByName(to_issues(missing_id, WARNING, "missing_id", "name"))
        .unionByName(
            to_issues(dropped_links, WARNING, "dropped_relationship", link_key)
        )
        .unionByName(to_issues(invalid_dates, WARNING, "unreadable_date", "start_date"))
    )
    return IngestResult(stated_values(statements), statements, issues)


def ingest_leak_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    path: str,
    date_formats: Sequence[str] = DATE_FORMATS,
    months: Mapping[str, int] | None = None,
    dataset: str = defaults.LEAKS_DATASET,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Load a leak database archive as offshore companies, other parties and their edges.

    The archive contains `nodes*.csv` (id, type, name, notes), `addresses*.csv` (id, full) and
    `relationships*.csv` (source, target, type, start_date). Members are streamed, so they can be
    any size, and multiline cells are supported. Dates are parsed with the first matching format in
    `date_formats`; `months` maps non-English month names to month numbers. Invalid formats are
    logged and skipped.
    """
    ws = Workspace(spark, data_dir, output_dir)
    members = read_archives(spark, path, Csv(), "*.csv")
    month_numbers = {
        name.lower(): str(number) for name, number in (months or {}).items()
    }
    start_date = read_formats(
        "start_date",
        date_formats,
        lambda name: map_lookup(F.lower(name), month_numbers),
    )
    graph = build_leak_graph(materialize(leak_records(members, dataset)), start_date)
    issues = graph.issues.unionByName(members.issues(dataset)).unionByName(
        date_format_issues(spark, {dataset: date_formats})
    )
    return ws.store_values("leaks", graph._replace(issues=issues), as_of, dataset)
