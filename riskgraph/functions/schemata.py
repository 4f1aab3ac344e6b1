"""Column expressions for querying the ontology."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph import ontology
from riskgraph.functions.core import ColumnOrName, as_column, nested_literal, map_lookup
from riskgraph.ontology import EDGES, PropTypes


def is_a(*ancestors: str, schema: ColumnOrName = "schema_name") -> Column:
    """Check whether a schema equals or inherits from any of `ancestors`."""
    return as_column(schema).isin(
        [name for ancestor in ancestors for name in ontology.descendants(ancestor)]
    )


def is_edge(schema: ColumnOrName = "schema_name") -> Column:
    return as_column(schema).isin(list(EDGES))


def is_undirected(schema: ColumnOrName = "schema_name") -> Column:
    return as_column(schema).isin(
        [name for name, edge in EDGES.items() if not edge.directed]
    )


def source_prop(schema: ColumnOrName = "schema_name") -> Column:
    return map_lookup(schema, {name: edge.source for name, edge in EDGES.items()})


def target_prop(schema: ColumnOrName = "schema_name") -> Column:
    return map_lookup(schema, {name: edge.target for name, edge in EDGES.items()})


def compatible(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two schemas are equal or one inherits from the other."""
    compatible_by_schema = {
        name: sorted(ontology.lineage(name) | set(ontology.descendants(name)))
        for name in ontology.PARENTS
    }
    compatible_schemas = F.coalesce(
        map_lookup(left, compatible_by_schema, "array<string>"), F.array(left)
    )
    return F.array_contains(compatible_schemas, as_column(right))


def common_schema(schemas: ColumnOrName) -> Column:
    """Return the most general schema whose lineage includes all `schemas`, or null on conflict."""
    lineages = nested_literal(
        [
            {"name": name, "covers": sorted(ontology.lineage(name))}
            for name in ontology.PARENTS
        ],
        "array<struct<name: string, covers: array<string>>>",
    )
    candidates = F.filter(
        lineages, lambda entry: F.size(F.array_except(schemas, entry["covers"])) == 0
    )
    return F.get(
        F.when(F.size(schemas) <= 1, as_column(schemas)).otherwise(candidates["name"]),
        0,
    )


def prop_type(types: PropTypes, prop: ColumnOrName = "prop") -> Column:
    """Look up a property's type in `types`, defaulting to `string`."""
    type_by_prop = {
        name: type_name for type_name, names in types.items() for name in names
    }
    return F.coalesce(map_lookup(prop, {"id": "id", **type_by_prop}), F.lit("string"))
