"""Parse watch lists with per-source settings for date formats, language, name parts and notes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgraph import defaults
from riskgraph.clock import DEFAULT_AS_OF
from riskgraph.functions.core import map_lookup
from riskgraph.functions.dates import (
    ISO_LAYOUT,
    parse_single_date,
    read_formats,
    read_layouts,
)
from riskgraph.functions.lookups import Lookups
from riskgraph.functions.text import present
from riskgraph.operators.issues import WARNING
from riskgraph.operators.statements import FACT_COLUMNS
from riskgraph.plans.ingest.watchlists import ROW, listed_rows, parties, row_issues
from riskgraph.plans.workspace import IngestResult, Workspace
from riskgraph.sources.config import date_format_issues
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, run_concurrently

NAME_PARTS = ("first_name", "middle_name", "patronymic", "last_name", "maiden_name")


@dataclass(frozen=True)
class SourceSettings:
    """Parsing settings for one watch list.

    `boilerplate` holds regular expressions for standard phrases to strip from notes. Each of the
    `NAME_PARTS` is read from the column of the same name, unless `name_columns` maps it to another
    column or to None.
    """

    date_formats: Sequence[str] = ("%d.%m.%Y", "%d/%m/%Y")
    lang: str | None = None
    boilerplate: Sequence[str] = defaults.BOILERPLATE_PATTERNS
    name_columns: Mapping[str, str | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.name_columns) - set(NAME_PARTS):
            raise ValueError(
                f"{sorted(unknown)} are not among the name parts {NAME_PARTS}."
            )


def with_settings(
    rows: DataFrame, lookups: Lookups, settings: Mapping[str, SourceSettings]
) -> DataFrame:
    """Remap name parts, strip boilerplate from notes and add `lang` and `born` to cleaned rows.

    There is no fallback to other datasets' date formats: if only those match, `born` is null.
    """

    def dispatch_by_dataset(
        get_setting: Callable[[SourceSettings], Hashable], build_expr: Callable
    ) -> Column:
        # Datasets with equal settings share a branch, so the plan only grows per distinct setting.
        datasets_by_setting = defaultdict(list)
        for name, config in settings.items():
            datasets_by_setting[get_setting(config)].append(name)
        column = F.when(
            ~F.col("dataset").isin(list(settings)),
            build_expr(get_setting(SourceSettings())),
        )
        for setting, names in datasets_by_setting.items():
            column = column.when(F.col("dataset").isin(names), build_expr(setting))
        return column

    def resolve_name_part(part: str) -> Column:
        return dispatch_by_dataset(
            lambda config: config.name_columns.get(part, part),
            lambda column: F.col(column) if column else F.lit(None),
        )

    def strip_boilerplate(patterns: Sequence[str]) -> Column:
        notes = F.col("notes")
        for pattern in patterns:
            notes = F.regexp_replace(notes, pattern, " ")
        return present(notes)

    month_number = partial(lookups.first, "month")
    date_candidates = [
        read_layouts("birth_date", [ISO_LAYOUT]),
        dispatch_by_dataset(
            lambda config: tuple(config.date_formats),
            lambda formats: read_formats("birth_date", formats, month_number),
        ),
    ]
    return rows.withColumns(
        {
            **{part: resolve_name_part(part) for part in NAME_PARTS},
            "notes": dispatch_by_dataset(
                lambda config: tuple(config.boilerplate), strip_boilerplate
            ),
            "lang": dispatch_by_dataset(lambda config: config.lang, F.lit).cast(
                "string"
            ),
            "born": parse_single_date("birth_date", date_candidates, month_number),
        }
    )


def apply_source_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Mapping[str, Mapping[str, Any]] = defaults.SOURCE_SETTINGS,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Build party statements using each list's settings, preserving language and original text.

    `settings` maps each dataset to `SourceSettings` fields. A patronymic becomes a fatherName, and
    a maiden name an additional lastName that is excluded from the full name. Birth dates always
    keep the raw text in `original_value`; other values do if a lookup or normalisation changed it.
    """
    ws = Workspace(spark, data_dir, output_dir)
    configs = {
        dataset: SourceSettings(**options) for dataset, options in settings.items()
    }
    schema = StructType.fromDDL(SCHEMAS["list_rows"])
    mapped_cols = {
        column for config in configs.values() for column in config.name_columns.values()
    }
    for column in sorted(mapped_cols - {None, *schema.names}):
        schema.add(column, "string")
    raw = spark.read.schema(schema).parquet(f"{data_dir}/list_rows.parquet")
    rows = with_settings(listed_rows(raw, ws.lookups), ws.lookups, configs)

    is_person = F.col("entity_id").isNotNull() & (F.col("schema_name") == "Person")
    persons_with_dob = rows.where(is_person & F.col("birth_date").isNotNull())
    party_result, birth_dates = run_concurrently(
        spark,
        lambda: parties(rows, ws.lookups),
        lambda: materialize(persons_with_dob.select(*ROW, "birth_date", "born")),
    )
    birth_date_statements = birth_dates.where(F.col("born").isNotNull()).select(
        "dataset",
        "origin",
        "entity_id",
        "schema_name",
        F.lit("birthDate").alias("prop"),
        F.col("born").alias("prop_value"),
        F.col("birth_date").alias("original_value"),
    )
    languages = {dataset: config.lang for dataset, config in configs.items()}
    statements = (
        party_result.statements.drop("lang")
        .unionByName(birth_date_statements)
        .withColumn("lang", map_lookup("dataset", languages))
    )
    invalid_dates = birth_dates.where(F.col("born").isNull())
    formats = {dataset: config.date_formats for dataset, config in configs.items()}
    issues = party_result.issues.unionByName(
        date_format_issues(spark, formats)
    ).unionByName(
        row_issues(invalid_dates, WARNING, "unreadable_date", value="birth_date")
    )

    ws.store("configured_parties", IngestResult(statements, statements, issues), as_of)
    stored = ws.stored_run("statements/configured_parties", as_of)
    return stored.select("dataset", *FACT_COLUMNS, "lang", "original_value")
