"""Plain Python reference implementations of the jobs that read published entity files."""

from collections import Counter
from datetime import datetime
from itertools import product

from tests.plain.base import (
    EDGES,
    NOW,
    RELEASE_PROPS_BY_TYPE,
    RISK_TOPICS,
    max_or_none,
    group_by,
    listed,
    neighbours,
    get_neighbourhood,
    smallest,
    squash,
    words,
)

VOLATILE_PROPS = ("modifiedAt", "education", "position", "topics")


class _Release:
    def __init__(self, tables):
        self.graph = tables.release()
        self.near = neighbours(self.graph)

    def all(self, schema=None):
        return [e for e in self.graph.values() if schema is None or e.is_a(schema)]

    def next_to(self, entity, schema):
        return [e for e in map(self.graph.get, self.near[entity.id]) if e.is_a(schema)]

    def values_next_to(self, entity, schema, prop):
        return [value for e in self.next_to(entity, schema) for value in e.get(prop)]

    def home_targets(self):
        """Yield (target, country, sanctions) from xa_sanctions for countries xa, xb and xe."""
        for e in self.all():
            sanctions = [
                s for s in self.next_to(e, "Sanction") if e.id in s.get("entity")
            ]
            if e.is_target and "xa_sanctions" in e.datasets:
                for country in {"xa", "xb", "xe"} & set(e.typed("country")):
                    yield e, country, [
                        s for s in sanctions if "xa_sanctions" in s.datasets
                    ]


def import_entity_files(tables):
    for e in tables.release().values():
        for fact in {fact for fact in e.facts if fact[2]} | {("id", "id", e.id)}:
            yield e.id, e.schema, *fact, e.first_seen


def export_nested_targets(tables):
    release = _Release(tables)
    for e in (e for e in release.all() if e.is_target):
        neighbour_ids = release.near[e.id] - {e.id}
        edge_ids = [key for key in neighbour_ids if release.graph[key].schema in EDGES]
        second_hop_ids = {
            key
            for edge_id in edge_ids
            for key in release.near[edge_id] - {e.id, edge_id}
        }
        yield e.id, e.schema, e.caption, listed(neighbour_ids), listed(second_hop_ids)


def expand_neighbourhoods(tables):
    release = _Release(tables)
    for e in (e for e in release.all() if "sanction" in e.topics):
        for entity_id, hops in get_neighbourhood(
            e.id, release.graph, release.near
        ).items():
            yield e.id, entity_id, release.graph[entity_id].schema, hops


def export_targets_csv(tables):
    def quote_if_needed(text):
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        )

    def format_sanction(sanction):
        props = ("program", "reason", "status", "startDate", "endDate")
        return " - ".join(value for prop in props for value in sanction.get(prop))

    release = _Release(tables)
    for e in (e for e in release.all() if e.is_target):
        identifiers = set(e.typed("identifier")) - set(e.get("programId"))
        cells = [
            set(e.typed("name")) - {e.caption},
            e.get("birthDate"),
            e.typed("country") + release.values_next_to(e, "Identification", "country"),
            e.get("address")
            + [address.caption for address in release.next_to(e, "Address")],
            [*identifiers, *release.values_next_to(e, "Identification", "number")],
            list(map(format_sanction, release.next_to(e, "Sanction"))),
            *map(e.get, ("phone", "email", "programId")),
            [tables.setting(dataset, "title") for dataset in e.datasets],
        ]
        formatted_cells = (
            ";".join(quote_if_needed(text) for text in listed(cell) if text)
            for cell in cells
        )
        yield e.id, e.schema, e.caption, *formatted_cells, e.first_seen, e.last_seen, e.last_change


def export_names(tables):
    names = (
        squash(name) for e in tables.release().values() for name in e.typed("name")
    )
    return {(name.lower(),) for name in names if len(name) > 3}


def _format_cell(values):
    return ";".join(
        listed(value.strip().replace(";", ",") or None for value in listed(values))
    )


def export_securities(tables):
    release = _Release(tables)
    for e in release.all("Organization"):
        flags = (
            "sanction" in e.topics,
            "xa_investment_ban" in e.datasets,
            "corp.public" in e.topics,
        )
        if any(flags[:2]) or "xe_fund_exclusions" in e.datasets:
            isins = e.get("isinCode") + release.values_next_to(e, "Security", "isin")
            codes = (
                e.get("leiCode"),
                e.get("permId"),
                isins,
                e.get("ricCode"),
                e.typed("country"),
            )
            risk_datasets = set(e.datasets) - {"xa_investment_ban", "zz_securities"}
            details = (
                e.datasets,
                risk_datasets,
                list(map(squash, e.typed("name"))),
                e.referents,
            )
            yield e.id, e.caption, *map(_format_cell, codes), *flags, *map(
                _format_cell, details
            )


def export_maritime(tables):
    for schema, default_imos in (("Vessel", [""]), ("Organization", [])):
        for e in _Release(tables).all(schema):
            aliases = [squash(name) for name in e.typed("name") if name != e.caption]
            cells = (
                e.topics & RISK_TOPICS,
                e.typed("country"),
                e.get("flag"),
                e.get("mmsi"),
                e.datasets,
            )
            for imo in e.get("imoNumber") or default_imos:
                yield e.id, imo, schema.upper(), e.caption, *map(
                    _format_cell, cells
                ), _format_cell(aliases)


def export_flat_rows(tables):
    for e in _Release(tables).all("LegalEntity"):
        names = e.typed("name") or [""]
        birth_dates = e.get("birthDate")
        programs = (e.get("programId") + [""] * 3)[:3]
        gender = {"male": "M", "female": "F"}.get(smallest(e.get("gender")), "")
        for i in range(
            max(len(names), len(birth_dates))
            if e.topics & {"sanction", "role.pep"}
            else 0
        ):
            name_and_birth_date = names[min(i, len(names) - 1)], "".join(
                birth_dates[i : i + 1]
            )
            yield e.id, i + 1, *name_and_birth_date, ";".join(
                e.typed("country")
            ), *programs, gender


def export_linkage_records(tables):
    def deduplicate(texts):
        return listed(
            map(min, group_by(texts, lambda text: tuple(words(text))).values())
        )

    release = _Release(tables)
    record_types = {
        "Person": "PERSON",
        "Organization": "ORGANIZATION",
        "Airplane": "AIRCRAFT",
    }
    record_types |= {"Vessel": "VESSEL", "Vehicle": "VEHICLE"}
    edges = [
        list(map(e.get, EDGES[e.schema])) for e in release.all() if e.schema in EDGES
    ]
    for e in (e for e in release.all("Thing") if e.schema != "Address"):
        identifiers = e.get(*set(RELEASE_PROPS_BY_TYPE["identifier"]) - {"programId"})
        yield (
            e.id,
            next(
                (record_types[schema] for schema in record_types if e.is_a(schema)),
                None,
            ),
            e.caption,
            deduplicate(
                name for name in e.typed("name") if words(name) != words(e.caption)
            ),
            deduplicate(
                e.get("address") + release.values_next_to(e, "Address", "full")
            ),
            listed(identifiers + release.values_next_to(e, "Identification", "number")),
            {("male",): "M", ("female",): "F"}.get(tuple(e.get("gender"))),
            listed(
                target_id
                for sources, targets in edges
                if e.id in sources
                for target_id in targets
            ),
            any(e.id in targets for _, targets in edges),
        )


def release_statistics(tables):
    counts = Counter(dict.fromkeys(product(["entities", "things", "targets"], [""]), 0))
    for e in tables.release().values():
        counts["entities", ""] += 1
        for kind in ["thing"] * e.is_a("Thing") + ["target"] * e.is_target:
            counts.update([(f"{kind}s", ""), (f"{kind}_schema", e.schema)])
            counts.update(product([f"{kind}_country"], e.typed("country")))
        counts.update(
            product(["program"], e.get("programId") if e.schema == "Sanction" else ())
        )
        counts.update({("property", f"{e.schema}.{prop}") for prop, _, _ in e.facts})
    return [(*key, count) for key, count in counts.items()]


def suggest_assertions(tables):
    things = _Release(tables).all("Thing")
    counts = Counter(
        (dataset, e.schema) for e in things for dataset in listed(e.datasets)
    )
    return [(*key, n, n * 85 // 100, 2 * n) for key, n in counts.items()]


def audit_release(tables):
    release = _Release(tables)
    sanctioned_ids = {
        key for sanction in release.all("Sanction") for key in sanction.get("entity")
    }
    collection_members = {
        name
        for d in tables.datasets
        if d.kind == "collection"
        for name in d.children or ()
    }
    yield from (
        ("no_risk_topic", e.id)
        for e in release.all()
        if e.id in sanctioned_ids and not e.is_target
    )
    yield from (("long_id", e.id) for e in release.all() if len(e.id.encode()) > 255)
    for d in tables.datasets:
        if (
            d.kind != "collection"
            and not d.is_disabled
            and d.dataset not in collection_members
        ):
            yield "no_collection", d.dataset


def merge_aware_delta(tables):
    latest = tables.release()
    previous = tables.release(1)
    removed_ids = previous.keys() - latest.keys()
    for entity_id in removed_ids - {
        referent for e in latest.values() for referent in e.referents
    }:
        yield entity_id, "REMOVED", []
    for e in latest.values():
        old = previous.get(e.id)
        merged_ids = listed(removed_ids & set(e.referents))
        if merged_ids or (
            old
            and (old.schema, old.pairs(VOLATILE_PROPS))
            != (e.schema, e.pairs(VOLATILE_PROPS))
        ):
            yield e.id, "MODIFIED", merged_ids
        elif not old:
            yield e.id, "ADDED", []


def target_delta(tables):
    snapshots = [
        [e for _, e in sorted(tables.release(age).items()) if e.is_target]
        for age in (0, 1)
    ]
    id_map = {}
    for e in snapshots[0] + snapshots[1]:
        id_map = dict.fromkeys(e.referents, e.id) | id_map
    latest, previous = (
        {id_map.get(e.id, e.id): e.pairs(VOLATILE_PROPS) for e in snapshot}
        for snapshot in snapshots
    )
    merged_ids = {id_map[e.id] for e in snapshots[1] if id_map.get(e.id, e.id) != e.id}
    for entity_id in latest.keys() | previous.keys():
        if entity_id not in latest:
            yield entity_id, "REMOVED"
        elif latest[entity_id] != previous.get(entity_id):
            yield entity_id, (
                "MERGED"
                if entity_id in merged_ids
                else "MODIFIED" if entity_id in previous else "ADDED"
            )


def coverage_gap(tables):
    for e, country, sanctions in _Release(tables).home_targets():
        details = (
            listed(v for s in sanctions for v in s.get(p))
            for p in ("program", "listingDate")
        )
        if "xb_sanctions" not in e.datasets:
            yield e.id, country, e.schema, e.caption, e.get("birthDate"), e.get(
                "notes"
            ), *details


def list_targets(tables):
    rows = [
        (e, s, country)
        for e, country, sanctions in _Release(tables).home_targets()
        for s in sanctions
    ]
    rows.sort(key=lambda row: (row[0].id, row[1].id, row[2]))
    rows.sort(key=lambda row: row[1].first_seen or datetime.min, reverse=True)
    for rank, (e, s, country) in enumerate(rows, 1):
        target = e.caption, e.get("name"), e.get("birthDate")
        yield e.id, country, s.id, *target, s.first_seen, s.get("program"), s.get(
            "reason"
        ), rank


def sanction_timeline(tables):
    release = _Release(tables)
    sanctions_lists = tables.leaves("sanctions").keys() - {"xh_sanctions"}
    for s in (s for s in release.all("Sanction") if sanctions_lists & set(s.datasets)):
        start = smallest(s.get("startDate"))
        end = max_or_none(s.get("endDate"))
        is_active = (start is None or start <= NOW) and (end is None or end >= NOW)
        details = s.get("authority"), s.get("program"), start, end, is_active
        for e in filter(None, map(release.graph.get, s.get("entity"))):
            yield from (
                (s.id, e.id, country, e.caption, *details)
                for country in e.typed("country")
            )


def new_listings(tables):
    sanctions_lists = tables.leaves("sanctions").keys() - {"xh_sanctions"}
    for e in tables.release().values():
        if e.is_target and e.first_seen and e.first_seen > datetime(2022, 1, 1):
            for dataset in sanctions_lists & set(e.datasets):
                yield e.id, dataset, e.schema, e.caption, e.first_seen, e.get("notes")


def issuer_securities(tables):
    release = _Release(tables)
    isin_issuer_pairs = {
        pair
        for e in release.all("Security")
        for pair in product(e.get("isin"), e.get("issuer"))
    }
    for isin, issuer_id in isin_issuer_pairs:
        if (e := release.graph.get(issuer_id)) and "xa_debarred" not in e.datasets:
            yield isin, issuer_id, e.schema, e.caption, listed(e.datasets), e.is_target


def name_roster(tables):
    for e in tables.release().values():
        is_legal_entity = e.schema in (
            "Person",
            "Organization",
            "Company",
            "LegalEntity",
        )
        if is_legal_entity and tables.leaves("peps").keys() & set(e.datasets):
            for pair in product(e.typed("country"), e.typed("name")):
                yield e.id, *pair, e.caption, *map(
                    e.get, ("birthDate", "birthPlace", "position")
                )


def traverse_positions_held(tables):
    release = _Release(tables)
    for e in release.all("Person"):
        occupancies = [
            o for o in release.next_to(e, "Occupancy") if e.id in o.get("holder")
        ]
        if not occupancies:
            yield e.id, e.caption, None, [], [], None, None
        for occupancy in occupancies:
            positions = [
                (key, release.graph[key].caption)
                for key in occupancy.get("post")
                if key in release.graph
            ]
            for position in positions or [(None, None)]:
                yield e.id, e.caption, occupancy.id, occupancy.get(
                    "startDate"
                ), occupancy.get("endDate"), *position
