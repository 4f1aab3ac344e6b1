"""Ingest path-based sources: bulk dumps of any size and a council's consolidated list."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.core import map_lookup
from riskgraph.functions.dates import parse_day_first_date, iso_date
from riskgraph.functions.identifiers import is_isin, isin_country
from riskgraph.functions.ids import hash_id, prefixed_id, slug_id
from riskgraph.functions.lists import texts
from riskgraph.functions.text import (
    all_present,
    present,
    split_on,
    normalize_whitespace,
)
from riskgraph.operators.issues import ERROR, WARNING, build_issues
from riskgraph.operators.statements import stated_values, to_statements
from riskgraph.plans.ingest import instruments
from riskgraph.plans.ingest.ownership_feed import ownership_feed
from riskgraph.plans.workspace import IngestResult, Workspace
from riskgraph.sources.dumps import (
    read_csv_records,
    read_lines,
    read_xml_records,
    split_xml_records,
)
from riskgraph.sources.files import get_csv_cell
from riskgraph.storage.scratch import materialize, run_concurrently

# Council list format: the schema per entry tag, the name elements, and the prop per alias quality.
ENTRY_SCHEMATA = {"INDIVIDUAL": "Person", "ENTITY": "LegalEntity"}
NAME_ELEMENTS = ("FIRST_NAME", "SECOND_NAME", "THIRD_NAME", "FOURTH_NAME")
ALIAS_PROPS = {"Good": "alias", "Low": "weakAlias", "f.k.a.": "previousName"}


def dumped_companies(records: DataFrame) -> IngestResult:
    """Build a Company for each valid record from `read_csv_records`.

    A valid record has as many columns as its header, and a company number.
    """
    previous_names = F.zip_with(
        "header",
        "cells",
        lambda col_name, cell: F.when(col_name.startswith("PreviousName"), cell),
    )
    incorporation_date = parse_day_first_date(
        get_csv_cell("IncorporationDate"), "/"
    ).cast("string")
    prop_cols = {
        "registrationNumber": get_csv_cell("CompanyNumber"),
        "name": get_csv_cell("CompanyName"),
        "previousName": F.array_compact(previous_names),
        "status": get_csv_cell("CompanyStatus"),
        "incorporationDate": iso_date(incorporation_date),
    }
    is_rejected = F.col("entity_id").isNull()
    companies = materialize(
        records.withColumns(prop_cols)
        .withColumn("entity_id", slug_id("registrationNumber"))
        .select(
            "dataset",
            "origin",
            "entity_id",
            F.when(is_rejected, F.col("record")).alias("record"),
            *prop_cols,
        )
    )
    statements = to_statements(
        companies, "entity_id", "Company", {prop: prop for prop in prop_cols}
    )
    rejected = companies.where(is_rejected)
    issues = build_issues(
        rejected, WARNING, "rejected_record", value="record", origin="origin"
    )
    return IngestResult(stated_values(statements), statements, issues)


def dumped_securities(records: DataFrame) -> IngestResult:
    """Build a Security for each valid ISIN in the instrument records from `split_xml_records`."""
    is_valid = (~F.col("is_broken") & is_isin(F.col("isin"))).eqNullSafe(True)
    listings = materialize(
        records.withColumn(
            "isin", F.upper(present("record.FinInstrmGnlAttrbts.Id"))
        ).select(
            "dataset",
            "origin",
            "is_broken",
            F.when(~is_valid, F.col("xml")).alias("rejected_xml"),
            "isin",
            isin_country("isin").alias("country"),
            present("record.FinInstrmGnlAttrbts.FullNm").alias("name"),
            present("record.FinInstrmGnlAttrbts.NtnlCcy").alias("currency"),
            prefixed_id("lei-", present("record.Issr")).alias("issuer"),
        )
    )
    valid = listings.where(F.col("rejected_xml").isNull())
    props = {prop: prop for prop in ("isin", "country", "name", "currency", "issuer")}
    statements = to_statements(valid, prefixed_id("isin-", "isin"), "Security", props)

    malformed = listings.where(F.col("is_broken"))
    invalid = listings.where(F.col("rejected_xml").isNotNull() & ~F.col("is_broken"))
    issue_cols = {"value": "rejected_xml", "origin": "origin"}
    issues = build_issues(malformed, ERROR, "broken_record", **issue_cols).unionByName(
        build_issues(invalid, WARNING, "invalid_isin", **issue_cols)
    )
    return IngestResult(stated_values(statements), statements, issues)


def ingest_bulk_dumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ownership_path: str | None = None,
    companies_path: str | None = None,
    instruments_path: str | None = None,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Load ownership (JSON Lines), company (CSV) and instrument (XML) dumps from the given paths.

    Each file is split across tasks, even if it contains quoted line breaks or comments.
    Malformed and rejected records are written to the issue log in full, with their file name.
    """
    ws = Workspace(spark, data_dir, output_dir)

    def load_ownership(path: str, dataset: str) -> IngestResult:
        return ownership_feed(read_lines(spark, path, dataset), ws.lookups)

    def load_companies(path: str, dataset: str) -> IngestResult:
        return dumped_companies(read_csv_records(spark, path, dataset))

    def load_securities(path: str, dataset: str) -> IngestResult:
        schema = instruments.RECORD_SCHEMA
        return dumped_securities(
            split_xml_records(spark, path, dataset, schema, "RefData")
        )

    dumps = {
        defaults.OWNERSHIP_FEED: (load_ownership, ownership_path),
        defaults.COMPANY_DUMP: (load_companies, companies_path),
        defaults.INSTRUMENT_FEED: (load_securities, instruments_path),
    }
    loaders = {
        name: partial(load, path, name) for name, (load, path) in dumps.items() if path
    }
    if not loaders:
        raise ValueError("Give the path of at least one dump.")
    results = run_concurrently(spark, *loaders.values())
    statements = reduce(
        DataFrame.unionByName, [result.statements for result in results]
    )
    issues = reduce(DataFrame.unionByName, [result.issues for result in results])

    ws.store(
        "bulk_dumps", IngestResult(statements, statements, issues), as_of, list(loaders)
    )
    return stated_values(
        ws.stored_run("statements/bulk_dumps", as_of, list(loaders)), "dataset"
    )


def read_council_entries(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read the individuals and entities of a consolidated list into a common schema."""
    elements = ("DATAID", "REFERENCE_NUMBER", "LISTED_ON", *NAME_ELEMENTS)
    aliases = [f"{tag}_ALIAS" for tag in ENTRY_SCHEMATA]
    fields = [f"{element} string" for element in elements]
    fields += [
        f"{alias} array<struct<ALIAS_NAME: string, QUALITY: string>>"
        for alias in aliases
    ]
    return read_xml_records(
        spark, path, dataset, ", ".join(fields), *ENTRY_SCHEMATA
    ).select(
        "dataset",
        "origin",
        "broken",
        slug_id("DATAID").alias("entity_id"),
        map_lookup("tag", ENTRY_SCHEMATA).alias("schema_name"),
        present("REFERENCE_NUMBER").alias("reference"),
        iso_date(present("LISTED_ON")).alias("listed_on"),
        all_present(F.array(*NAME_ELEMENTS)).alias("parts"),
        F.coalesce(*aliases).alias("aliases"),
    )


def council_list(
    entries: DataFrame, prefixes: Sequence[str] | None = None
) -> IngestResult:
    """Build a party and its Sanction per entry. Unknown alias qualities default to `alias`."""
    malformed = entries.where(F.col("broken").isNotNull())
    selected = entries.where(F.col("broken").isNull())
    if prefixes is not None:
        has_prefix = F.exists(
            texts(prefixes), lambda prefix: F.startswith("reference", prefix)
        )
        selected = selected.where(F.col("reference").isNull() | has_prefix)
    valid = selected.where(F.col("entity_id").isNotNull())

    has_multiple_parts = F.size("parts") > 1
    party_props = {
        "topics": F.lit("sanction"),
        "name": F.array_join("parts", " "),
        "firstName": F.when(has_multiple_parts, F.get("parts", 0)),
        "lastName": F.when(has_multiple_parts, F.get("parts", F.size("parts") - 1)),
    }
    entry_cols = ["dataset", "origin", "entity_id", "schema_name"]
    aliases = valid.select(*entry_cols, F.inline("aliases")).select(
        *entry_cols,
        F.coalesce(
            map_lookup(normalize_whitespace("QUALITY"), ALIAS_PROPS), F.lit("alias")
        ).alias("prop"),
        F.explode(split_on(normalize_whitespace("ALIAS_NAME"), ["; "])).alias(
            "prop_value"
        ),
    )
    sanction_props = {
        "entity": "entity_id",
        "unscId": "reference",
        "startDate": "listed_on",
        "listingDate": "listed_on",
    }
    sanction_id = hash_id(F.lit("Sanction"), "entity_id")
    statements = (
        to_statements(valid, "entity_id", F.col("schema_name"), party_props)
        .unionByName(aliases)
        .unionByName(to_statements(valid, sanction_id, "Sanction", sanction_props))
    )

    missing_id = selected.where(F.col("entity_id").isNull())
    missing_name = valid.where(F.size("parts") == 0)
    issue_cols = {"entity_id": "entity_id", "value": "reference", "origin": "origin"}
    issues = (
        build_issues(malformed, ERROR, "broken_record", value="broken", origin="origin")
        .unionByName(build_issues(missing_id, ERROR, "missing_id", **issue_cols))
        .unionByName(build_issues(missing_name, WARNING, "missing_name", **issue_cols))
    )
    return IngestResult(stated_values(statements), statements, issues)


def ingest_council_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    path: str,
    prefixes: Sequence[str] | None = None,
    dataset: str = defaults.COUNCIL_LIST,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Load a council's consolidated XML list as listed parties and their sanctions.

    `path` is a file, directory or glob. `prefixes` filters to the regimes whose reference numbers
    start with one of them. Entries without a reference are always kept.
    """
    ws = Workspace(spark, data_dir, output_dir)
    entries = materialize(read_council_entries(spark, path, dataset))
    return ws.store("council_list", council_list(entries, prefixes), as_of, [dataset])
