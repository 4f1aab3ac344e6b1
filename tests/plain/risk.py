"""Plain Python reference implementations of the entity and knowledge graph traversal jobs."""

from itertools import product

from tests.plain.base import (
    EDGES,
    max_or_none,
    group_by,
    listed,
    bfs_distances,
    smallest,
)

SANCTION_TOPICS = {"sanction", "sanction.linked"}
COUNTRY_FALLBACK_PROPS = [
    "jurisdiction",
    "capital_of",
    "located_in",
    "parent_body",
    "headquarters",
    "directs",
]


def _links(graph):
    for edge in (e for e in graph.values() if e.schema in EDGES):
        for source, target in product(*map(edge.get, EDGES[edge.schema])):
            if source in graph and target in graph:
                yield edge.schema, not edge.get("endDate"), graph[source], graph[target]


def tag_graph_topics(tables):
    tags = set()
    for edge_schema, is_open, source, target in _links(tables.merged()):
        for entity, neighbour, is_forward in (
            (source, target, True),
            (target, source, False),
        ):
            if (
                edge_schema == "Family"
                and "role.pep" in entity.topics
                and neighbour.schema == "Person"
            ):
                if not neighbour.topics & {"role.pep", "role.rca"}:
                    tags.add((neighbour.id, "role.rca", neighbour.schema))
            is_direct = "sanction" in entity.topics and entity.schema != "Security"
            is_owned = (
                edge_schema == "Ownership"
                and is_forward
                and "sanction.linked" in entity.topics
            )
            if (
                is_open
                and edge_schema not in ("Occupancy", "UnknownLink")
                and (is_direct or is_owned)
            ):
                if not neighbour.topics & SANCTION_TOPICS:
                    tags.add((neighbour.id, "sanction.linked", neighbour.schema))
    return tags


def propagate_ownership(tables):
    graph, assets_by_owner = tables.merged(), {}
    for edge_schema, is_open, owner, asset in _links(graph):
        if (
            edge_schema == "Ownership"
            and is_open
            and not asset.topics & SANCTION_TOPICS
        ):
            assets_by_owner.setdefault(owner.id, []).append(asset.id)
    seeds = [
        entity_id
        for entity_id, topic, _ in tag_graph_topics(tables)
        if topic == "sanction.linked"
    ]
    distances = bfs_distances(seeds, lambda owner_id: assets_by_owner.get(owner_id, ()))
    return [
        (entity_id, graph[entity_id].schema, n + 1)
        for entity_id, n in distances.items()
    ]


def sanction_exposure_by_country(tables):
    hops = {entity_id: n for entity_id, _, n in propagate_ownership(tables)}
    orgs = [e for e in tables.merged().values() if e.is_a("Organization")]
    country_org_pairs = [
        (country, e) for e in orgs for country in e.typed("country") or [""]
    ]
    for country, rows in group_by(country_org_pairs, lambda row: row[0]).items():
        country_orgs = [e for _, e in rows]
        sanctioned_count = sum("sanction" in e.topics for e in country_orgs)
        exposed_count = sum(
            bool(e.topics & SANCTION_TOPICS) or e.id in hops for e in country_orgs
        )
        depths = [hops[e.id] for e in country_orgs if e.id in hops]
        counts = (
            len(country_orgs),
            sanctioned_count,
            exposed_count - sanctioned_count,
            sum(n > 1 for n in depths),
        )
        yield country, *counts, max_or_none(depths), exposed_count / len(country_orgs)


def label_pep_influence(tables):
    levels = {
        "gov.national": "National government",
        "gov.state": "State government",
        "gov.igo": "International organization",
        "gov.muni": "Local government",
    }
    graph = tables.merged()
    statuses_by_person_topic = {}
    positions = group_by(
        (p for p in tables.positions if not p.deleted_at),
        lambda p: tables.clusters(p.entity_id),
    )
    pep_ids = {
        e.id for e in graph.values() if e.schema == "Person" and "role.pep" in e.topics
    }
    for occupancy in (e for e in graph.values() if e.schema == "Occupancy"):
        raw_statuses = occupancy.get("status")
        status = (
            "past"
            if "ended" in raw_statuses
            else "current" if "current" in raw_statuses else None
        )
        for person_id, position_id in product(
            pep_ids & set(occupancy.get("holder")), graph.keys() & occupancy.get("post")
        ):
            for topic in {
                topic for row in positions[position_id] for topic in row.topics
            } & levels.keys():
                statuses_by_person_topic.setdefault((person_id, topic), set()).add(
                    status or "unknown status"
                )
    for (person_id, topic), statuses in statuses_by_person_topic.items():
        preferred_status = min(
            statuses, key=["current", "unknown status", "past"].index
        )
        yield person_id, topic, f"{levels[topic]} ({preferred_status})"


class _ClaimGraph:
    def __init__(self, tables):
        self.t = tables
        sorted_claims = sorted(tables.graph_claims, key=lambda claim: claim.claim_id)
        self.claims = dict(group_by(sorted_claims, lambda claim: claim.item_id))

    def values(self, item, *props, ended=True):
        claims = (
            c for prop in props for c in self.claims.get(item, ()) if c.prop == prop
        )
        claims = (c for c in claims if ended or c.ended_on is None)
        return [c.claim_value for c in claims if c.claim_value is not None]

    def types(self, item):
        return set(
            bfs_distances(
                self.values(item, "instance_of"),
                lambda c: self.values(c, "subclass_of"),
            )
        )

    def countries(self, item, path=()):
        def resolve_via(*props):
            linked_items = self.values(item, *props, ended=False)
            return (
                self.countries(linked, (*path, item))
                for linked in linked_items
                if linked not in (*path, item)
            )

        return (
            set(listed(self.t.results("territory", item, None)))
            or set().union(*resolve_via("country", "citizenship"))
            or next(filter(None, resolve_via(*COUNTRY_FALLBACK_PROPS)), set())
        )

    def names_former_state(self, item, *props):
        return any(value.startswith("land:old") for value in self.values(item, *props))


def resolve_item_countries(tables):
    graph = _ClaimGraph(tables)
    return [
        (item, country) for item in graph.claims for country in graph.countries(item)
    ]


def classify_positions(tables):
    graph = _ClaimGraph(tables)
    for item in graph.claims:
        types, abolished_on = graph.types(item), max_or_none(
            graph.values(item, "abolished")
        )
        if (
            "class:position" not in types
            or "class:ignored" in types
            or not graph.countries(item)
        ):
            continue
        if graph.names_former_state(item, "country", "citizenship", "jurisdiction"):
            continue
        topics = {
            topic
            for item_type in types
            for topic in tables.results("position.topics", item_type, None)
        }
        for precedence_rule in (
            "state muni",
            "national state",
            "igo national",
            "muni head",
        ):
            preferred, superseded = (
                f"gov.{level}" for level in precedence_rule.split()
            )
            if preferred in topics:
                topics.discard(superseded)
        if abolished_on is None or abolished_on >= "1990-12-26":
            name = smallest(graph.values(item, "label"))
            countries = listed(graph.countries(item))
            yield item, name, countries, listed(
                topics - {"role.pep"}
            ), "role.pep" in topics


def eligible_persons(tables):
    graph = _ClaimGraph(tables)
    for item in graph.claims:
        birth_dates = listed(graph.values(item, "birth_date"))
        types = graph.types(item) & {"class:human", "class:fictional", "class:position"}
        if types == {"class:human"} and all(
            birth_date > "1915-07-29" for birth_date in birth_dates
        ):
            is_ineligible = (
                any(birth_date > "2007-07-06" for birth_date in birth_dates)
                or graph.values(item, "death_date")
                or (not birth_dates and graph.names_former_state(item, "citizenship"))
            )
            yield item, smallest(
                graph.values(item, "label")
            ), birth_dates, not is_ineligible
