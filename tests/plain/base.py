"""In-memory input tables and helpers shared by the reference implementations."""

import hashlib
from collections import defaultdict
from datetime import date
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq
import regex

NOW = "2025-07-01T00:00:00"

CHILD_SCHEMATA = {
    "Thing": ["LegalEntity", "Asset", "Address", "Position"],
    "LegalEntity": ["Person", "Organization"],
    "Organization": ["Company", "PublicBody"],
    "Asset": ["Company", "Security", "Vehicle"],
    "Vehicle": ["Vessel", "Airplane"],
    "Identification": ["Passport"],
}
EDGES = {
    "Ownership": ("owner", "asset"),
    "Directorship": ("director", "organization"),
    "Membership": ("member", "organization"),
    "Employment": ("employee", "employer"),
    "Succession": ("predecessor", "successor"),
    "Occupancy": ("holder", "post"),
    "Family": ("person", "relative"),
    "Associate": ("person", "associate"),
    "UnknownLink": ("subject", "object"),
}
UNDIRECTED_SCHEMATA = {"Family", "Associate", "UnknownLink"}
RISK_TOPICS = set(
    """sanction sanction.linked crime crime.fin debarment role.pep role.rca wanted poi
    export.control reg.action""".split()
)
RELEASE_PROPS_BY_TYPE = {
    "name": "name alias weakAlias previousName".split(),
    "country": "country nationality jurisdiction flag".split(),
    "identifier": """idNumber registrationNumber leiCode isin isinCode imoNumber mmsi permId ricCode
                     number programId""".split(),
    "entity": [
        "entity",
        "issuer",
        "addressEntity",
        *(p for endpoints in EDGES.values() for p in endpoints),
    ],
}
RELEASE_TYPE_BY_PROP = {
    prop: prop_type
    for prop_type, props in RELEASE_PROPS_BY_TYPE.items()
    for prop in props
}


def squash(text):
    return regex.sub(r"\p{White_Space}+", " ", text or "").strip(" ")


def cell(text):
    return squash(text) or None


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def slugify(text):
    return "-".join(words(text)) or None


def name_key(text):
    return " ".join(sorted(set(words(text)))) or None


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def slug_id(dataset, text):
    return slugify(text) and f"{slugify(dataset)}-{slugify(text)}"


def hash_id(dataset, *parts):
    return f"{slugify(dataset)}-{sha1(dataset + ''.join(part or '' for part in parts))}"


def listed(values):
    return sorted({value for value in values or () if value is not None})


def smallest(values):
    return min(listed(values), default=None)


def max_or_none(values):
    return max(listed(values), default=None)


def nulls_first(*values):
    return [(value is not None, value) for value in values]


def nulls_last(*values):
    return [(value is None, value) for value in values]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def iso(text):
    if not regex.fullmatch(r"[12][0-9]{3}(-[0-9]{2}){0,2}", text or ""):
        return None
    return text if parse_iso_date((text + "-01-01")[:10]) else None


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if regex.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


@cache
def similarity(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return round(1 - row[-1] / max(len(a), len(b), 1), 6)


@cache
def family(schema):
    return frozenset({schema}).union(*map(family, CHILD_SCHEMATA.get(schema, ())))


def are_compatible(a, b):
    return a in family(b) or b in family(a)


def common_schema(schemata):
    candidates = frozenset.intersection(*map(family, schemata))
    return max(candidates, key=lambda schema: len(family(schema)), default=None)


def bfs_distances(start_nodes, get_neighbours):
    """Return the minimum number of hops from any start node to each reachable node."""
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


class Clusters:
    def __init__(self, pairs=()):
        self.groups = {}
        for a, b in pairs:
            self.join(a, b)

    def join(self, a, b):
        if None not in (a, b) and b not in self.members(a):
            group = self.members(a) | self.members(b)
            self.groups.update(dict.fromkeys(group, group))

    def members(self, entity_id):
        return self.groups.get(entity_id) or frozenset([entity_id])

    def __call__(self, entity_id):
        return min(self.members(entity_id))


class Entity:
    def __init__(self, entity_id, schema, facts, **attributes):
        self.id = entity_id
        self.schema = schema
        self.facts = facts
        vars(self).update(attributes)

    def is_a(self, schema):
        return self.schema in family(schema)

    def get(self, *props):
        return listed(value for prop, _, value in self.facts if prop in props)

    def typed(self, prop_type):
        return listed(
            value for _, fact_type, value in self.facts if fact_type == prop_type
        )

    def pairs(self, exclude=("id",)):
        return {(prop, value) for prop, _, value in self.facts if prop not in exclude}

    @cached_property
    def topics(self):
        return set(self.get("topics"))

    @cached_property
    def keys(self):
        return listed(map(name_key, self.typed("name")))

    @property
    def is_target(self):
        return bool(self.topics & RISK_TOPICS)


def entities(statements, canonicalize=str):
    entities_by_id = {}
    for entity_id, rows in group_by(
        statements, lambda s: canonicalize(s.entity_id)
    ).items():
        if schema := common_schema({s.schema_name for s in rows}):
            facts = {
                (
                    s.prop,
                    s.prop_type,
                    (canonicalize if s.prop_type == "entity" else str)(s.prop_value),
                )
                for s in rows
            }
            entities_by_id[entity_id] = Entity(entity_id, schema, facts, rows=rows)
    return entities_by_id


def neighbours(graph):
    adjacency = defaultdict(set)
    for entity in graph.values():
        for neighbour_id in set(entity.typed("entity")) & graph.keys():
            adjacency[entity.id].add(neighbour_id)
            adjacency[neighbour_id].add(entity.id)
    return adjacency


def get_neighbourhood(start_id, graph, adjacency):
    two_hop_ids = {
        endpoint
        for neighbour in adjacency[start_id]
        if graph[neighbour].schema in EDGES
        for endpoint in adjacency[neighbour]
    }
    return (
        dict.fromkeys(two_hop_ids, 2)
        | dict.fromkeys(adjacency[start_id], 1)
        | {start_id: 0}
    )


def _attributes(value):
    if isinstance(value, dict):
        return SimpleNamespace(
            **{name: _attributes(item) for name, item in value.items()}
        )
    return list(map(_attributes, value)) if isinstance(value, list) else value


class Tables:
    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        setattr(
            self,
            name,
            _attributes(pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()),
        )
        return getattr(self, name)

    def raw(self, name, key_column):
        """Return the rows of a raw table, deduplicated by key and with whitespace normalized."""

        def normalize(column, value):
            if isinstance(value, list) and column != "extra_cells":
                return [cell(entry) for entry in value if cell(entry)]
            is_cell = isinstance(value, str) and column not in ("dataset", "file_name")
            return cell(value) if is_cell else value

        rows = {
            getattr(row, key_column): vars(row) for row in getattr(self, name)
        }.values()
        return [
            SimpleNamespace(**{c: normalize(c, v) for c, v in row.items()})
            for row in rows
        ]

    @cached_property
    def catalog(self):
        return {entry.dataset: entry for entry in self.datasets}

    def setting(self, dataset, field):
        return getattr(self.catalog.get(dataset), field, None)

    def leaves(self, name):
        def get_children(parent):
            entry = self.catalog[parent]
            return (
                set(entry.children or ()) & set(self.catalog)
                if entry.kind == "collection"
                else ()
            )

        depths = bfs_distances([name], get_children)
        return {
            leaf: n
            for leaf, n in depths.items()
            if self.catalog[leaf].kind != "collection"
        }

    def rule(self, name, text, dataset):
        for match_kind in ("match", "contains", "regex"):
            for rule in self._rules[name, match_kind]:
                if rule.dataset in (None, dataset) and self._fits(rule, squash(text)):
                    return rule
        return None

    @cached_property
    def _rules(self):
        sorted_rules = sorted(self.lookup_rules, key=lambda rule: rule.rule_id)
        return group_by(sorted_rules, lambda rule: (rule.lookup_name, rule.match_kind))

    @staticmethod
    def _fits(rule, text):
        text = text.lower() if rule.lowercase else text
        if rule.match_text is None:
            return text == ""
        if rule.match_kind != "regex":
            return (
                text == rule.match_text
                if rule.match_kind == "match"
                else rule.match_text in text
            )
        try:
            return regex.search(rule.match_text, text)
        except regex.error:
            return False

    def results(self, name, text, dataset):
        rule = self.rule(name, text, dataset)
        return rule.results if rule else []

    def first(self, name, text, dataset):
        return next(iter(self.results(name, text, dataset)), None)

    @cached_property
    def runs(self):
        """Map each dataset to its runs as (run_at, statements) pairs, oldest first."""
        by_dataset = group_by(self.statements, lambda s: s.dataset)
        return {
            dataset: sorted(group_by(rows, lambda s: s.run_at).items())
            for dataset, rows in by_dataset.items()
        }

    def current(self, scope=None, external=False):
        datasets = self.leaves(scope) if scope else self.runs
        rows = (
            s
            for dataset in datasets
            if dataset in self.runs
            for s in self.runs[dataset][-1][1]
        )
        return [s for s in rows if external or not s.is_external]

    def live(self, *verdicts):
        return [
            j
            for j in self.judgements
            if j.verdict in verdicts
            and j.deleted_at is None
            and None not in (j.left_id, j.right_id)
        ]

    def merges_at(self, as_of):
        return [
            (j.left_id, j.right_id)
            for j in self.judgements
            if j.verdict == "positive" and (j.created_at or as_of) <= as_of
            if j.deleted_at is None or j.deleted_at > as_of
        ]

    @cached_property
    def clusters(self):
        return Clusters((j.left_id, j.right_id) for j in self.live("positive"))

    def judged(self, *verdicts):
        """Return the unordered cluster pairs linked by active judgements with these verdicts."""
        return {
            frozenset(map(self.clusters, (j.left_id, j.right_id)))
            for j in self.live(*verdicts)
        }

    def merged(self, scope=None, external=False):
        return entities(self.current(scope, external), self.clusters)

    def own_entities(self, dataset):
        return entities(
            [s for s in self.runs[dataset][-1][1] if not s.is_external], self.clusters
        )

    def release(self, offset=0):
        dates = sorted({row.release_date for row in self.entity_releases}, reverse=True)
        entities_by_id = {}
        for row in self.entity_releases:
            if row.release_date in dates[offset : offset + 1]:
                facts = {
                    (entry.prop, RELEASE_TYPE_BY_PROP.get(entry.prop, "string"), value)
                    for entry in row.props
                    if entry and entry.prop is not None
                    for value in listed(entry.vals)
                }
                attributes = {k: v for k, v in vars(row).items() if k != "entity_id"}
                entities_by_id[row.entity_id] = Entity(
                    row.entity_id, row.schema_name, facts, **attributes
                )
        return entities_by_id

    def files(self, dataset):
        fetches_by_url = group_by(
            (f for f in self.source_files if f.dataset == dataset), lambda f: f.url
        )
        latest_fetches = (
            max(fetches, key=lambda f: (f.fetched_at, f.file_id))
            for fetches in fetches_by_url.values()
        )
        return sorted(latest_fetches, key=lambda f: f.file_id)
