"""Ingest an organisation registry published as a single JSON array of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph import defaults
from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.ids import hash_id, slug_id
from riskgraph.functions.languages import language_aliases, language_code
from riskgraph.functions.text import all_present, present
from riskgraph.operators.issues import ERROR, WARNING, build_issues
from riskgraph.operators.statements import FACT_COLUMNS, stated_values, to_statements
from riskgraph.plans.workspace import IngestResult, Workspace
from riskgraph.sources.dumps import read_json_records
from riskgraph.storage.scratch import materialize

ITEM_SCHEMA = """
    id string, name string, acronyms array<string>,
    labels array<struct<label: string, language: string>>,
    relationships array<struct<id: string, type: string>>
"""

# Relationship types give the referenced organisation's role. "Related" does not produce an edge.
PARENT, CHILD = "Parent", "Child"
IGNORED_TYPES = ("Related",)


def organizations(items: DataFrame, languages: Mapping[str, str]) -> IngestResult:
    """Build an Organization per item with an id, and an Ownership per parent or child relationship.

    The referenced organisation need not be in the registry. Labels in an unknown language are kept
    with a null `lang`.
    """
    items = materialize(items.withColumn("entity_id", slug_id("id")))
    entity_id = F.col("entity_id")
    item_cols = ["dataset", "origin", "entity_id"]
    valid = items.where(entity_id.isNotNull())
    name_props = {"name": present("name"), "weakAlias": all_present("acronyms")}
    labels = valid.select(*item_cols, F.inline("labels")).withColumn(
        "lang", language_code("language", languages)
    )

    kind, other_id = F.col("kind"), F.col("other_id")
    links = (
        valid.select(*item_cols, F.inline("relationships"))
        .select(
            *item_cols, present("type").alias("kind"), slug_id("id").alias("other_id")
        )
        .where(other_id.isNotNull())
    )
    ownership_props = {
        "owner": F.when(kind == PARENT, other_id).otherwise(entity_id),
        "asset": F.when(kind == PARENT, entity_id).otherwise(other_id),
        "role": kind,
    }
    edge_id = hash_id(
        F.greatest(entity_id, other_id), F.least(entity_id, other_id), kind
    )
    alias_props = {"alias": present("label")}
    statements = (
        to_statements(valid, entity_id, "Organization", name_props)
        .unionByName(
            to_statements(
                links.where(kind.isin(PARENT, CHILD)),
                edge_id,
                "Ownership",
                ownership_props,
            )
        )
        .unionByName(
            to_statements(labels, entity_id, "Organization", alias_props, lang="lang"),
            allowMissingColumns=True,
        )
    )

    issue_cols = {"entity_id": entity_id, "origin": "origin"}
    malformed = items.where(F.col("broken").isNotNull())
    missing_id = items.where(F.col("broken").isNull() & entity_id.isNull())
    unknown_lang = labels.where(
        F.col("lang").isNull() & present("language").isNotNull()
    )
    unknown_type = links.where(
        ~kind.isin(PARENT, CHILD, *IGNORED_TYPES).eqNullSafe(True)
    )
    issues = (
        build_issues(malformed, ERROR, "broken_record", value="broken", **issue_cols)
        .unionByName(
            build_issues(missing_id, WARNING, "missing_id", value="name", **issue_cols)
        )
        .unionByName(
            build_issues(
                unknown_lang,
                WARNING,
                "unknown_language",
                value="language",
                **issue_cols,
            )
        )
        .unionByName(
            build_issues(
                unknown_type, WARNING, "unknown_relationship", value=kind, **issue_cols
            )
        )
    )
    return IngestResult(stated_values(statements), statements, issues)


def ingest_organization_array(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    path: str,
    one_array: bool = True,
    languages: Mapping[str, str] | None = None,
    dataset: str = defaults.ORGANIZATION_REGISTRY,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Load a registry's organisations, with their language-tagged names and parent links.

    The file is either one JSON array (single-line or multiline) or JSON Lines; both are read in
    parallel. Languages are matched by code or name, and `languages` maps extra labels to codes.
    """
    ws = Workspace(spark, data_dir, output_dir)
    items = read_json_records(spark, path, dataset, ITEM_SCHEMA, one_array)
    result = organizations(items, {**language_aliases(spark), **(languages or {})})
    ws.store("organizations", result, as_of, [dataset])
    stored = ws.stored_run("statements/organizations", as_of, [dataset])
    return stored.where(F.col("prop") != "id").select(*FACT_COLUMNS, "lang")
