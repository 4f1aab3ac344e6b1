"""Ingest a register published as archives with one XML extract per company."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.dates import parse_iso_date
from riskgraph.functions.ids import hash_id, prefixed_id, slug_id
from riskgraph.functions.text import all_present, present
from riskgraph.operators.issues import ERROR, WARNING, build_issues
from riskgraph.operators.statements import stated_values, to_statements
from riskgraph.plans.workspace import IngestResult, Workspace
from riskgraph.sources.archives import ArchiveContents, read_archives
from riskgraph.sources.dumps import parse_xml_records
from riskgraph.sources.syntax import Xml
from riskgraph.storage.scratch import materialize

EXTRACT_TAG = "Extract"
EXTRACT_SCHEMA = """
    Name string, TaxNumber string, Incorporated string, Dissolved string, Address array<string>,
    Officer array<struct<Name: string, Role: string, Since: string, Until: string>>
"""


def company_extracts(members: ArchiveContents, dataset: str) -> IngestResult:
    """Build a Company per extract, a Person per named officer, and a Directorship if a role is set.

    Companies are keyed by tax number, falling back to name. The register has no officer ids, so
    officers with the same name in different companies remain separate entities. Multiple extracts
    for the same company are merged.
    """
    name_based_id = slug_id(prefixed_id("company ", present("record.Name")))
    company_id = F.col("company_id")
    extracts = materialize(
        parse_xml_records(members.records, dataset, EXTRACT_SCHEMA)
        .withColumn(
            "company_id", F.coalesce(slug_id("record.TaxNumber"), name_based_id)
        )
        .withColumn("xml", F.when(company_id.isNull(), F.col("xml")))
    )
    valid = extracts.where(company_id.isNotNull())
    company_props = {
        "name": present("record.Name"),
        "registrationNumber": present("record.TaxNumber"),
        "address": all_present("record.Address"),
        "incorporationDate": parse_iso_date(present("record.Incorporated")),
        "dissolutionDate": parse_iso_date(present("record.Dissolved")),
    }
    officers = (
        valid.select("dataset", "origin", company_id, F.inline("record.Officer"))
        .withColumns({"name": present("Name"), "role": present("Role")})
        .where(F.col("name").isNotNull())
        .withColumn("person_id", hash_id("name", company_id))
    )
    directors = officers.where(F.col("role").isNotNull())
    directorship_id = hash_id(F.lit("Directorship"), company_id, "person_id")
    directorship_props = {
        "director": "person_id",
        "organization": company_id,
        "role": "role",
        "startDate": parse_iso_date(present("Since")),
        "endDate": parse_iso_date(present("Until")),
    }
    statements = (
        to_statements(valid, company_id, "Company", company_props)
        .unionByName(to_statements(officers, "person_id", "Person", {"name": "name"}))
        .unionByName(
            to_statements(
                directors, directorship_id, "Directorship", directorship_props
            )
        )
    )

    malformed = extracts.where(F.col("is_broken"))
    rejected = extracts.where(~F.col("is_broken") & company_id.isNull())
    issue_cols = {"value": "xml", "origin": "origin"}
    issues = (
        members.issues(dataset)
        .unionByName(build_issues(malformed, ERROR, "broken_member", **issue_cols))
        .unionByName(build_issues(rejected, WARNING, "rejected_member", **issue_cols))
    )
    return IngestResult(stated_values(statements), statements, issues)


def ingest_extract_tarballs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    paths: Sequence[str],
    dataset: str = defaults.COMPANY_EXTRACTS,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Load tar or ZIP archives of company extracts as companies, officers and directorships.

    `paths` are files, directories or globs. Archives are streamed, so they can be any size. Members
    that are malformed or do not identify a company are written to the issue log with their archive
    and member names; the remaining members are still processed.
    """
    ws = Workspace(spark, data_dir, output_dir)
    members = read_archives(spark, paths, Xml([EXTRACT_TAG]), "*.xml")
    return ws.store_values(
        "extracts", company_extracts(members, dataset), as_of, dataset
    )
