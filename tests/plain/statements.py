"""Plain-Python reference implementations of statement cleaning, diff, validation and export jobs."""

import unicodedata
from collections import Counter
from copy import copy
from datetime import datetime
from itertools import product
from operator import attrgetter

import regex

from tests.plain import releases
from tests.plain.base import (
    RELEASE_TYPE_BY_PROP,
    Clusters,
    Entity,
    common_schema,
    entities,
    family,
    max_or_none,
    group_by,
    iso,
    listed,
    nulls_first,
    nulls_last,
    smallest,
    squash,
)


def _type_rules(tables):
    return [
        (s, tables.rule(f"type.{s.prop_type}", s.prop_value, s.dataset))
        for s in tables.current(None, True)
    ]


def patch_statements(tables):
    rule_ids_by_key = {}
    for s, rule in _type_rules(tables):
        prop, values = s.prop, [s.prop_value]
        if rule:
            prop = rule.new_prop or prop
            values = listed(rule.results) or (rule.new_prop and values)
        for value in values or ():
            key = (s.dataset, s.entity_id, s.prop, s.prop_value, prop, value)
            rule_ids_by_key.setdefault(key, []).append(rule and rule.rule_id)
    return [(*key, smallest(rule_ids)) for key, rule_ids in rule_ids_by_key.items()]


def unused_lookup_rules(tables):
    matches = {
        (rule.rule_id, s.dataset, s.statement_id)
        for s, rule in _type_rules(tables)
        if rule
    }
    hits = Counter(match[0] for match in matches)
    for r in tables.lookup_rules:
        if r.lookup_name.startswith("type."):
            yield r.rule_id, r.lookup_name, r.match_text, hits[r.rule_id], not hits[
                r.rule_id
            ]


def _clean_value(schema, prop_type, value):
    value = squash(value)
    if prop_type == "name":
        is_plausible = regex.search(r"\p{L}", value) or schema not in family(
            "LegalEntity"
        )
        return unicodedata.normalize("NFC", value) if is_plausible else None
    if prop_type == "date":
        return iso(value[:10])
    user, _, host = value.partition("@")
    checks = {
        "country": regex.fullmatch("[a-z][a-z]", value.lower()),
        "gender": value.lower() in ("male", "female", "other"),
        "email": " " not in value and user and "." in host and "@" not in host,
    }
    return (
        value
        if prop_type not in checks
        else value.lower() if checks[prop_type] else None
    )


def clean_statements(tables):
    get_key = attrgetter(
        "dataset", "entity_id", "schema_name", "prop", "prop_type", "prop_value"
    )
    for key in set(map(get_key, tables.current(external=True))):
        _, _, schema, _, prop_type, raw = key
        value = _clean_value(schema, prop_type, raw) or None
        outcome = "rejected" if value is None else "same" if value == raw else "changed"
        yield *key, value, (
            "too_long" if len(value or "") > 250 and prop_type != "text" else outcome
        )


def issue_summary(tables):
    rejected = group_by(
        (row for row in clean_statements(tables) if row[6] is None), lambda row: row[5]
    )
    ranked = sorted(rejected.items(), key=lambda item: (-len(item[1]), item[0]))
    for rank, (value, rows) in enumerate(ranked[:500], 1):
        datasets, entity_ids, _, props, *_ = zip(*rows)
        yield value, len(rows), len(set(entity_ids)), listed(props), listed(
            datasets
        ), rank


def refine_schemata(tables):
    for entity_id, rows in group_by(tables.current(), lambda s: s.entity_id).items():
        declared = listed(s.schema_name for s in rows)
        schema = common_schema(
            declared + ["Person" for s in rows if s.prop == "birthDate"]
        )
        yield entity_id, declared, schema, schema is None


def _as_digits(code):
    return "".join(str(int(character, 36)) for character in code)


def is_isin(code):
    if not regex.fullmatch("[A-Z]{2}[A-Z0-9]{9}[0-9]", code):
        return False
    products = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(_as_digits(code)))
    )
    return sum(sum(divmod(n, 10)) for n in products) % 10 == 0


def _is_valid_inn(code):
    def is_valid_check_digit(position):
        weights = [3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8][-position:]
        total = sum(int(digit) * weight for digit, weight in zip(code, weights))
        return total % 11 % 10 == int(code[position])

    return all(map(is_valid_check_digit, [9] if len(code) == 10 else [10, 11]))


def _is_valid_imo(code):
    return sum(int(digit) * (7 - i) for i, digit in enumerate(code[-7:-1])) % 10 == int(
        code[-1]
    )


def validate_identifiers(tables):
    schemes = {
        "isin": (".*", is_isin),
        "leiCode": (r"\w{18}\d\d", lambda code: int(_as_digits(code)) % 97 == 1),
        "iban": (
            r"\D\D\d\d\w{11,30}",
            lambda code: int(_as_digits(code[4:] + code[:4])) % 97 == 1,
        ),
        "imoNumber": (r"(IMO)?\d{7}", _is_valid_imo),
        "ogrnCode": (r"\d{13}", lambda code: int(code[:12]) % 11 % 10 == int(code[12])),
        "innCode": (r"\d{10}|\d{12}", _is_valid_inn),
    }
    identifiers = {
        (s.prop, s.prop_value)
        for s in tables.current(external=True)
        if s.prop in schemes
    }
    for prop, raw in identifiers:
        code, (pattern, validator) = (
            regex.sub("[^A-Z0-9]", "", raw.upper()),
            schemes[prop],
        )
        yield prop, raw, code, bool(regex.fullmatch(pattern, code) and validator(code))


def _find_redundant_values(entity):
    redundant = {}
    if entity.is_a("LegalEntity"):
        weak_aliases = {
            alias.lower()
            for alias in entity.get("weakAlias")
            if len(alias) < 15 or " " not in alias
        }
        has_strong_name = any(
            name.lower() not in weak_aliases for name in entity.get("name")
        )
        for prop in ["alias"] + ["name"] * has_strong_name:
            redundant |= {
                (prop, value): "weak"
                for value in entity.get(prop)
                if value.lower() in weak_aliases
            }
        for prop in (
            "name",
            "alias",
            "weakAlias",
            "firstName",
            "middleName",
            "lastName",
        ):
            remaining = [
                value for value in entity.get(prop) if (prop, value) not in redundant
            ]
            for a, b in product(remaining, remaining):
                if a < b and a.lower() == b.lower():
                    redundant[prop, a] = "case"
    for prop, prop_type, value in entity.facts:
        if prop_type == "date" and any(
            v != value and v.startswith(value) for v in entity.get(prop)
        ):
            redundant.setdefault((prop, value), "vague_date")
    return redundant


def consolidate_values(tables):
    for entity in tables.merged("main").values():
        yield from (
            (entity.id, *pair, reason)
            for pair, reason in _find_redundant_values(entity).items()
        )


def export_collection_entities(tables):
    for e in tables.merged("main").values():
        by_prop = group_by(
            e.pairs() - _find_redundant_values(e).keys(), lambda pair: pair[0]
        )
        props = {
            prop: listed(value for _, value in by_prop[prop])
            for prop in sorted(by_prop)
        }
        yield (
            e.id,
            e.schema,
            props.get("name", [e.schema])[0],
            list(props.items()),
            listed(s.dataset for s in e.rows),
            listed(tables.clusters.members(e.id) - {e.id}),
            e.is_target,
            max(s.run_at for s in e.rows),
        )


def _smallest_rows(statements, key_func, columns):
    for key, rows in group_by(statements, key_func).items():
        values = ([getattr(s, column) for column in columns.split()] for s in rows)
        yield key, min(values, key=lambda row: nulls_first(*row))


def dump_statement_files(tables):
    columns = "dataset entity_id schema_name prop prop_value is_external original_value lang origin"
    for key, row in _smallest_rows(
        tables.current("main", True), lambda s: s.statement_id, columns
    ):
        yield key, tables.clusters(row[1]), *row


def load_statement_table(tables):
    columns = "entity_id schema_name prop prop_type prop_value run_at"
    for key, row in _smallest_rows(
        tables.current(), lambda s: (s.dataset, s.statement_id), columns
    ):
        yield *key, row[0], tables.clusters(row[0]), *row[1:]


def carry_first_seen(tables):
    for dataset, runs in tables.runs.items():
        previous = {}
        for run_at, rows in runs:
            first_seen = {
                s.statement_id: previous.get(s.statement_id, run_at) for s in rows
            }
            previous = {
                s.statement_id: first_seen[s.statement_id]
                for s in rows
                if not s.is_external
            }
        yield from (
            (dataset, key, ts, run_at, ts == run_at) for key, ts in first_seen.items()
        )


def date_published_entities(tables):
    first_seen = {
        (dataset, key): ts for dataset, key, ts, *_ in carry_first_seen(tables)
    }
    for e in tables.merged("main").values():
        timestamps = [first_seen[s.dataset, s.statement_id] for s in e.rows]
        yield e.id, min(timestamps), max(timestamps), max(s.run_at for s in e.rows)


def compare_runs(tables):
    for (dataset, runs), include_external in product(
        tables.runs.items(), (True, False)
    ):
        snapshots = [
            group_by(
                (s for s in rows if include_external or not s.is_external),
                lambda s: s.entity_id,
            )
            for _, rows in runs[-2:]
        ]
        for side, snapshot, other in zip(
            ("previous", "newest"), snapshots, snapshots[::-1]
        ):
            for key in snapshot.keys() - other.keys():
                name = smallest(s.prop_value for s in snapshot[key] if s.prop == "name")
                yield dataset, include_external, key, side, len(
                    {s.statement_id for s in snapshot[key]}
                ), name


def _changes(before, after):
    for key in before.keys() | after.keys():
        if before.get(key) != after.get(key):
            yield key, (
                "ADD" if key not in before else "DEL" if key not in after else "MOD"
            )


def release_entity_delta(tables):
    def build_snapshot(runs, clusters):
        merged = entities(
            [s for _, rows in runs for s in rows if not s.is_external], clusters
        )
        return {e.id: (e.schema, e.pairs()) for e in merged.values()}

    as_of = datetime(2025, 6, 23)
    previous_clusters = Clusters(
        (j.left_id, j.right_id)
        for j in tables.judgements
        if j.verdict == "positive"
        and (j.created_at or as_of) <= as_of < (j.deleted_at or datetime.max)
    )
    for dataset, runs in tables.runs.items():
        for change in _changes(
            build_snapshot(runs[-2:-1], previous_clusters),
            build_snapshot(runs[-1:], tables.clusters),
        ):
            yield dataset, *change


def stream_release_deltas(tables):
    for dataset, runs in tables.runs.items():
        before = {}
        for run_at, rows in runs:
            rows_by_entity = group_by(
                (s for s in rows if not s.is_external), lambda s: s.entity_id
            )
            after = {
                entity_id: {(s.schema_name, s.prop, s.prop_value) for s in entity_rows}
                for entity_id, entity_rows in rows_by_entity.items()
            }
            yield from (
                (dataset, run_at, *change) for change in _changes(before, after)
            )
            before = after


def validate_references(tables):
    for dataset in tables.runs:
        graph = tables.own_entities(dataset)
        for entity in graph.values():
            refs = {
                (prop, value)
                for prop, prop_type, value in entity.facts
                if prop_type == "entity"
            }
            for prop, ref_id in refs:
                is_duplicate_ref = any(
                    value == ref_id and name != prop for name, value in refs
                )
                if ref_id not in graph:
                    yield dataset, "dangling", entity.id, prop, ref_id
                elif graph[ref_id].is_a("Thing"):
                    if is_duplicate_ref or entity.id in graph[ref_id].typed("entity"):
                        yield dataset, "self_reference", ref_id, prop, entity.id


def check_assertions(tables):
    for dataset in tables.runs.keys() & tables.catalog.keys():
        graph = tables.own_entities(dataset).values()
        things = [e for e in graph if e.is_a("Thing")]
        assertions = [
            vars(a).values() if a else [None] * 5
            for a in tables.catalog[dataset].assertions or ()
        ]
        for index, assertion in enumerate(
            [("min", "things", None, None, 1), *assertions]
        ):
            bound, metric, subject, prop, threshold = assertion
            actual = {
                "things": len(things),
                "countries": len(
                    {country for e in things for country in e.typed("country")}
                ),
                "schema_entities": sum(e.schema == subject for e in things) or None,
                "country_entities": sum(subject in e.typed("country") for e in things)
                or None,
                "entities_with_prop": sum(
                    e.schema == subject for e in graph if e.get(prop)
                )
                or None,
            }.get(metric)
            outcome = "abort" if bound == "min" else "warn"
            if None not in (actual, threshold):
                if {"min": actual >= threshold, "max": actual <= threshold}.get(bound):
                    outcome = "pass"
            yield dataset, index, bound, metric, threshold, actual, outcome


def run_dataset_release(tables):
    failed_datasets = {row[0] for row in check_assertions(tables) if row[-1] == "abort"}
    for dataset in tables.runs.keys() & tables.catalog.keys():
        run_at, rows = tables.runs[dataset][-1]
        graph = tables.own_entities(dataset).values()
        statement_ids = {s.statement_id for s in rows if not s.is_external}
        if tables.catalog[dataset].is_disabled:
            yield dataset, run_at, "disabled", None, None, None
        elif dataset in failed_datasets:
            yield dataset, run_at, "failed", None, None, None
        else:
            yield (
                dataset,
                run_at,
                "published",
                len(graph),
                sum(e.is_target for e in graph),
                len(statement_ids),
            )


def stream_publish_runs(tables):
    snapshot = copy(tables)
    for dataset in tables.runs.keys() & tables.catalog.keys():
        rows, last_published_at, before = [], None, {}
        for run in tables.runs[dataset]:
            snapshot.runs = {dataset: [run]}
            (outcome,), changes = run_dataset_release(snapshot), [None] * 4
            if outcome[2] == "published":
                after = {
                    e.id: (e.schema, e.pairs())
                    for e in snapshot.own_entities(dataset).values()
                }
                op_counts = Counter(op for _, op in _changes(before, after))
                changes = [
                    last_published_at,
                    op_counts["ADD"],
                    op_counts["MOD"],
                    op_counts["DEL"],
                ]
                last_published_at, before = run[0], after
            rows.append((outcome, changes))
        yield from (
            (*outcome, outcome[1] == last_published_at, *changes)
            for outcome, changes in rows
        )


def publish_chosen_exports(tables):
    default_exports = (
        "entities delta nested_targets targets_csv names linkage_records".split()
    )
    exports_by_scope = {
        "main": [*default_exports, "statements", "securities"],
        "markets": ["maritime"],
    }
    for scope, names in (
        exports_by_scope | {"registers": [], "crime": default_exports}
    ).items():
        graph, statement_ids = {}, set()
        for e in tables.merged(scope).values() if scope in tables.catalog else ():
            retained_pairs = e.pairs() - _find_redundant_values(e).keys()
            facts = {
                (prop, RELEASE_TYPE_BY_PROP.get(prop), value)
                for prop, value in retained_pairs
            }
            metadata = dict.fromkeys(
                ["first_seen", "last_seen", "last_change", "referents"]
            )
            datasets = listed(s.dataset for s in e.rows)
            graph[e.id] = Entity(
                e.id, e.schema, facts, caption="", datasets=datasets, **metadata
            )
            for s in e.rows:
                value = (
                    tables.clusters(s.prop_value)
                    if s.prop_type == "entity"
                    else s.prop_value
                )
                if s.prop == "id" or (s.prop, value) in retained_pairs:
                    statement_ids.add(s.statement_id)
        published = copy(tables)
        published.release = graph.copy
        counts = {
            "entities": len(graph),
            "delta": len(graph),
            "statements": len(statement_ids),
        }
        yield scope, "statistics", 1
        for name in names:
            if name not in counts:
                counts[name] = len(list(getattr(releases, f"export_{name}")(published)))
            yield scope, name, counts[name]


def release_catalog(tables):
    for entry in tables.datasets:
        leaves, graph = (
            tables.leaves(entry.dataset),
            tables.merged(entry.dataset).values(),
        )
        runs = [run_at for leaf in leaves for run_at, _ in tables.runs.get(leaf, ())]
        statement_ids = {s.statement_id for s in tables.current(entry.dataset)}
        counts = len(statement_ids), len(graph), sum(e.is_target for e in graph)
        yield entry.dataset, entry.title, entry.kind, len(leaves), len(
            runs
        ), max_or_none(runs), *counts


def expand_collections(tables):
    for entry in tables.datasets:
        if entry.kind == "collection":
            yield from (
                (entry.dataset, *leaf) for leaf in tables.leaves(entry.dataset).items()
            )


def most_sanctioned(tables):
    graph = tables.merged()
    counts = Counter(
        key for e in graph.values() if e.schema == "Sanction" for key in e.get("entity")
    )
    persons = [
        (e, countries)
        for e in graph.values()
        if (countries := listed({"xa", "xb", "xe"} & set(e.typed("country"))))
        if e.schema == "Person" and counts[e.id]
    ]
    for e, countries in persons:
        rank = 1 + sum(counts[other.id] > counts[e.id] for other, _ in persons)
        yield (
            e.id,
            (e.get("name") or [e.schema])[0],
            countries,
            e.typed("name"),
            counts[e.id],
            rank,
        )


def source_conflicts(tables):
    birth_dates = group_by(
        (s for s in tables.current() if s.prop == "birthDate"),
        lambda s: tables.clusters(s.entity_id),
    )
    for entity_id, rows in birth_dates.items():
        for (left, a), (right, b) in product(
            {(s.dataset, s.prop_value) for s in rows}, repeat=2
        ):
            if left < right and a != b:
                are_full_dates = len(iso(a) or "") == len(iso(b) or "") == 10
                is_day_month_swap = are_full_dates and b == f"{a[:4]}-{a[8:]}-{a[5:7]}"
                yield entity_id, left, right, a, b, a[:4] == b[:4], is_day_month_swap


def refresh_search_table(tables):
    separators = {
        "alias": ", ",
        "country": " · ",
        "nationality": " · ",
        "address": " · ",
    }
    props = (
        """name alias firstName lastName birthDate country nationality gender address
               passportNumber idNumber sourceUrl""".split()
    )

    def aggregate_prop(entity, prop):
        if prop in separators:
            return separators[prop].join(filter(None, entity.get(prop))) or None
        return max_or_none(entity.get(prop))

    for e in tables.merged().values():
        dataset = max(s.dataset for s in e.rows)
        yield e.id, e.schema, dataset, *(
            aggregate_prop(e, prop) for prop in props
        ), e.get("topics")


def _get_search_rows_by_name(tables):
    return sorted(
        refresh_search_table(tables), key=lambda row: nulls_last(row[3], row[0])
    )


def search_entities(tables):
    hits = [
        row
        for row in _get_search_rows_by_name(tables)
        if any("kra" in (row[i] or "").lower() for i in (0, 3, 4, 11))
    ]
    for rank, row in enumerate(hits[10:20], 11):
        yield row[0], rank, row[1], row[3], row[4], len(hits)


def faceted_search(tables):
    name_matches = [
        row
        for row in _get_search_rows_by_name(tables)
        if "ra" in (row[3] or "").lower()
    ]
    fallback_hits = [
        row for row in name_matches if row[1].lower() in ("person", "company")
    ]
    for query_id, dataset_terms in enumerate(
        [["sanctions", "council"], ["no_such_list"]], 1
    ):
        hits = [
            row
            for row in fallback_hits
            if any(term in row[2].lower() for term in dataset_terms)
        ]
        for rank, row in enumerate((hits or fallback_hits)[:10], 1):
            yield query_id, rank, row[0], row[3], row[1], row[2], len(
                hits or fallback_hits
            ), not hits


def search_facets(tables):
    counts = Counter()
    for _, schema, dataset, *_, topics in refresh_search_table(tables):
        counts.update(
            [("dataset", dataset), ("schema", schema), ("source_country", dataset[:2])]
        )
        counts.update(product(["topic"], topics))
    return [(*facet, count) for facet, count in counts.items()]


def restore_collection_version(tables):
    for as_of in (datetime(2025, 6, 23, 2, 15), datetime(2025, 6, 27)):
        run_histories = (
            [rows for run_at, rows in tables.runs.get(leaf, ()) if run_at <= as_of]
            for leaf in tables.leaves("main")
        )
        rows = [
            s for runs in run_histories if runs for s in runs[-1] if not s.is_external
        ]
        for e in entities(rows, Clusters(tables.merges_at(as_of))).values():
            caption = min(e.get("name"), default=e.schema)
            datasets = listed(s.dataset for s in e.rows)
            array_fields = e.typed("name"), e.typed("entity"), datasets
            last_seen = max(s.run_at for s in e.rows)
            yield as_of, e.id, e.schema, caption, e.is_target, *array_fields, last_seen


def find_target_mentions(tables):
    targets = (e for e in entities(tables.current()).values() if e.is_target)
    names = {(e.id, squash(name).lower()) for e in targets for name in e.typed("name")}
    rules = sorted(
        (-len(name), entity_id, name) for entity_id, name in names if len(name) >= 10
    )
    for row, column in product(
        tables.raw("list_rows", "row_id"), ("aliases", "parties", "notes")
    ):
        text = (getattr(row, column) or "").lower()
        if matches := [rule[1:] for rule in rules if rule[2] in text]:
            yield row.row_id, column, *matches[0], len(matches)
