"""Entity schemata, their inheritance hierarchy, and their property types."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

# Direct parents of each schema, with base schemata first. Unlisted schemata have no parents.
PARENTS = {
    "Thing": (),
    "Identification": (),
    "LegalEntity": ("Thing",),
    "Asset": ("Thing",),
    "Address": ("Thing",),
    "Position": ("Thing",),
    "Passport": ("Identification",),
    "Person": ("LegalEntity",),
    "Organization": ("LegalEntity",),
    "Security": ("Asset",),
    "Vehicle": ("Asset",),
    "Company": ("Organization", "Asset"),
    "PublicBody": ("Organization",),
    "Vessel": ("Vehicle",),
    "Airplane": ("Vehicle",),
}


class Edge(NamedTuple):
    """The two properties that reference the endpoints of a relationship entity."""

    source: str
    target: str
    directed: bool = True


EDGES = {
    "Ownership": Edge("owner", "asset"),
    "Directorship": Edge("director", "organization"),
    "Membership": Edge("member", "organization"),
    "Employment": Edge("employee", "employer"),
    "Succession": Edge("predecessor", "successor"),
    "Occupancy": Edge("holder", "post"),
    "Family": Edge("person", "relative", directed=False),
    "Associate": Edge("person", "associate", directed=False),
    "UnknownLink": Edge("subject", "object", directed=False),
}

# An entity with any of these topics is a screening target.
RISK_TOPICS = (
    "sanction",
    "sanction.linked",
    "crime",
    "crime.fin",
    "debarment",
    "role.pep",
    "role.rca",
    "wanted",
    "poi",
    "export.control",
    "reg.action",
)

# Public knowledge graph ids. Two distinct ids never refer to the same entity.
PUBLIC_ID_PATTERN = r"^Q[0-9]+\z"

# Persons are out of scope once this many years have passed since their birth or death.
MAX_AGE_YEARS = 110
AFTER_DEATH_YEARS = 5

EDGE_PROPS = tuple(
    sorted({prop for edge in EDGES.values() for prop in (edge.source, edge.target)})
)

PropTypes = dict[str, tuple[str, ...]]

# Published entity files carry no type information; these types are implied by the file format.
FILE_PROP_TYPES: PropTypes = {
    "name": ("name", "alias", "weakAlias", "previousName"),
    "country": ("country", "nationality", "jurisdiction", "flag"),
    "identifier": (
        "idNumber",
        "registrationNumber",
        "leiCode",
        "isin",
        "isinCode",
        "imoNumber",
        "mmsi",
        "permId",
        "ricCode",
        "number",
        "programId",
    ),
    "entity": (*EDGE_PROPS, "entity", "issuer", "addressEntity"),
}

# Statements use finer-grained types. Unlisted properties are plain strings.
STATEMENT_PROP_TYPES: PropTypes = {
    **FILE_PROP_TYPES,
    "identifier": (
        *FILE_PROP_TYPES["identifier"],
        "passportNumber",
        "innCode",
        "ogrnCode",
        "iban",
        "uniqueEntityId",
    ),
    "entity": (*FILE_PROP_TYPES["entity"], "document"),
    "date": (
        "birthDate",
        "deathDate",
        "incorporationDate",
        "dissolutionDate",
        "startDate",
        "endDate",
        "listingDate",
        "publishedAt",
        "date",
    ),
    "address": ("address", "full"),
    "phone": ("phone",),
    "email": ("email",),
    "gender": ("gender",),
    "topic": ("topics",),
    "url": ("sourceUrl",),
    "text": ("notes",),
}


def lineage(schema: str) -> set[str]:
    """Return the schema and all its ancestors."""
    return {schema}.union(*(lineage(parent) for parent in PARENTS.get(schema, ())))


def descendants(schema: str) -> list[str]:
    """Return the schema and all schemata that inherit from it."""
    return sorted({schema} | {other for other in PARENTS if schema in lineage(other)})


def can_merge(schemata: Iterable[str]) -> bool:
    """Return whether a single entity can be an instance of all the given schemata."""
    required = set(schemata)
    return len(required) <= 1 or any(required <= lineage(schema) for schema in PARENTS)
