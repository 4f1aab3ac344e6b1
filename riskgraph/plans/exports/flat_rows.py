"""Export entities in a customer-defined CSV layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.core import map_lookup
from riskgraph.functions.props import has_topic, prop_values
from riskgraph.functions.schemata import is_a
from riskgraph.ontology import FILE_PROP_TYPES
from riskgraph.plans.workspace import Workspace

SPREAD_MODES = ("rows", "columns", "join", "first")

DEFAULT_LAYOUT = {
    "schemata": ["LegalEntity"],
    "topics": ["sanction", "role.pep"],
    "fields": {
        "name": {"props": FILE_PROP_TYPES["name"], "spread": "rows", "repeat": True},
        "birth_date": {"props": ["birthDate"], "spread": "rows"},
        "countries": {"props": FILE_PROP_TYPES["country"], "spread": "join"},
        "program": {"props": ["programId"], "spread": "columns", "width": 3},
        "gender": {"props": ["gender"], "rewrite": {"male": "M", "female": "F"}},
    },
}


@dataclass(frozen=True)
class FieldSpec:
    """The value source and output layout of an exported field.

    Values come from `props`, or from a SQL `expression` that returns an array. If `rewrite` is
    set, values are mapped through it and unmapped values become null. `spread` is one of:

    - rows: one value per row. With `repeat`, the last value fills the entity's remaining rows.
    - columns: `width` numbered columns, defaulting to the maximum value count of any entity.
    - join: all values in one cell, joined by `separator`.
    - first: the first value only.
    """

    props: Sequence[str] = ()
    expression: str | None = None
    spread: str = "first"
    repeat: bool = False
    width: int | None = None
    separator: str = ";"
    rewrite: Mapping[str, str] | None = None

    def __post_init__(self):
        if self.spread not in SPREAD_MODES:
            raise ValueError(
                f"A field's spread is one of {SPREAD_MODES}, not {self.spread!r}."
            )

    def values(self) -> Column:
        values = (
            F.expr(self.expression) if self.expression else prop_values(*self.props)
        )
        if self.rewrite is None:
            return values
        return F.transform(values, lambda value: map_lookup(value, self.rewrite))


def flat_rows(entities: DataFrame, layout: Mapping[str, Any]) -> DataFrame:
    """Filter entities by the layout's `schemata` and `topics`, and flatten them into its `fields`.

    Fields spread over rows are zipped, so the longest one determines the entity's row count.
    """
    if layout.get("schemata"):
        entities = entities.where(is_a(*layout["schemata"]))
    if layout.get("topics"):
        entities = entities.where(has_topic(*layout["topics"]))
    fields = {name: FieldSpec(**options) for name, options in layout["fields"].items()}
    arrays = entities.select(
        "entity_id",
        *(field.values().alias(f"_{i}") for i, field in enumerate(fields.values())),
    )

    cells, row_counts = {}, [F.lit(1)]
    for i, (name, field) in enumerate(fields.items()):
        values = F.col(f"_{i}")
        if field.spread == "rows":
            row_counts.append(F.size(values))
            position = (
                F.least("row_no", F.size(values)) if field.repeat else F.col("row_no")
            )
            cells[name] = F.get(values, position - 1)
        elif field.spread == "columns":
            width = field.width or arrays.agg(F.max(F.size(values))).first()[0] or 1
            cells.update(
                {f"{name}_{index}": F.get(values, index) for index in range(width)}
            )
        elif field.spread == "join":
            cells[name] = F.array_join(values, field.separator)
        else:
            cells[name] = F.get(values, 0)

    row_numbers = F.sequence(F.lit(1), F.array_max(F.array(*row_counts)))
    output_cols = (
        F.coalesce(cell, F.lit("")).alias(name) for name, cell in cells.items()
    )
    return arrays.withColumn("row_no", F.explode(row_numbers)).select(
        "entity_id", "row_no", *output_cols
    )


def export_flat_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    layout: Mapping[str, Any] = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write the selected entities in a customer-defined CSV layout and read the export back."""
    ws = Workspace(spark, data_dir, output_dir)
    return ws.export("exports/flat_rows", "csv").write(flat_rows(ws.release(), layout))
