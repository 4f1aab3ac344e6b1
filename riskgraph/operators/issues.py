"""Data quality issue log: rejected or suspect records, reported alongside a job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.core import ColumnOrName, as_column

ERROR, WARNING, INFO = "error", "warning", "info"

ISSUE_SCHEMA = """
    dataset string, level string, code string, entity_id string, prop string, value string,
    origin string
"""


def build_issues(
    rows: DataFrame,
    level: str,
    code: str,
    *,
    dataset: ColumnOrName | None = "dataset",
    entity_id: ColumnOrName | None = None,
    prop: ColumnOrName | None = None,
    value: ColumnOrName | None = None,
    origin: ColumnOrName | None = None,
) -> DataFrame:
    """Build one issue per row, with the source location in `origin` and the finding in `value`."""
    issue_columns = {
        "dataset": dataset,
        "level": F.lit(level),
        "code": F.lit(code),
        "entity_id": entity_id,
        "prop": prop,
        "value": value,
        "origin": origin,
    }
    return rows.select(
        *(
            (F.lit(None) if column is None else as_column(column))
            .cast("string")
            .alias(name)
            for name, column in issue_columns.items()
        )
    )


def count_by_level(issues: DataFrame) -> DataFrame:
    """Count `issues` per dataset and severity level."""
    return issues.groupBy("dataset", "level").agg(F.count("*").alias("issues"))
