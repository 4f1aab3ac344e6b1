"""Plain Python reference implementations of the entity resolution and matching jobs."""

import unicodedata
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations, groupby, product

import regex

from tests.plain.base import (
    EDGES,
    UNDIRECTED_SCHEMATA,
    Clusters,
    common_schema,
    are_compatible,
    entities,
    max_or_none,
    group_by,
    iso,
    listed,
    name_key,
    neighbours,
    get_neighbourhood,
    nulls_last,
    sha1,
    similarity,
    smallest,
    words,
)

STOP_TOKEN_PERCENT = {
    "name": Fraction(1, 5),
    "np": 1,
    "wd": 10,
    "address": 10,
    "date": 30,
    "country": 90,
}
BOOSTS = {"name": 15, "identifier": 10, "phone": 10, "np": 5, "wd": 0.5, "ph": 2}
STOP_TOKEN_PERCENT |= {"ph": 30, "sy": 20}

# Letter groups for Soundex digits 1-6, Cyrillic transliteration, and company name synonyms.
SOUNDEX_CLASSES = ("bfpv", "cgjkqsxz", "dt", "l", "mn", "r")
CYRILLIC_TO_LATIN = str.maketrans(
    "абвгдежзиклмнопрстуфхцчшщыэюя", "abvgdezziklmnoprstufhccssyeua", "ъь"
)
SYMBOLS = {
    "llc": ["limited liability company"],
    "ltd": ["limited"],
    "jsc": ["joint stock company"],
    "inc": ["incorporated"],
    "lp": ["limited partnership"],
    "group": [],
    "holding": ["holding group"],
    "shipping": ["marine"],
}
STAKE_PROPS = ["percentage", "sharesCount", "sharesValue", "sharesCurrency"]


def _is_public_id(entity_id):
    return bool(regex.fullmatch("Q[0-9]+", entity_id))


def resolve_clusters(tables):
    return [
        (entity_id, min(members), len(members))
        for entity_id, members in tables.clusters.groups.items()
    ]


def stream_cluster_ids(tables):
    first_judgement_ids = {}
    for j in sorted(
        tables.live("positive"), key=lambda j: nulls_last(j.created_at, j.judgement_id)
    ):
        if j.left_id != j.right_id:
            first_judgement_ids.setdefault(tables.clusters(j.left_id), j.judgement_id)
    return [
        (key, first_judgement_ids[canonical_id], size)
        for key, canonical_id, size in resolve_clusters(tables)
    ]


def audit_clusters(tables):
    current_ids = {s.entity_id for s in tables.current(external=True)}
    sanctioned_ids = {
        s.entity_id
        for s in tables.current(external=True)
        if s.dataset == "xa_sanctions"
    }
    for members in set(tables.clusters.groups.values()):
        counts = sum(map(_is_public_id, members)), len(members & sanctioned_ids)
        if max(counts) > 1 or members - current_ids:
            yield min(members), len(members), *counts, listed(members - current_ids)


def apply_bulk_merges(tables):
    def build_clusters(extra_merges):
        return Clusters(
            (j.left_id, j.right_id) for j in tables.live("positive") + extra_merges
        )

    def in_same_cluster(clusters, j):
        return clusters(j.left_id) == clusters(j.right_id)

    requests = [
        j
        for j in tables.live("no_judgement")
        if j.score is not None and 0.9 <= j.score <= 1
    ]
    trial_clusters = build_clusters(requests)
    conflicts = [
        j
        for j in tables.live("negative")
        if in_same_cluster(trial_clusters, j)
        and not in_same_cluster(tables.clusters, j)
    ]
    blocked_ids = {trial_clusters(j.left_id) for j in conflicts}
    final_clusters = build_clusters(
        [j for j in requests if trial_clusters(j.left_id) not in blocked_ids]
    )
    for j in requests:
        outcome = "blocked" if trial_clusters(j.left_id) in blocked_ids else "merged"
        outcome = "already" if in_same_cluster(tables.clusters, j) else outcome
        yield j.judgement_id, outcome, final_clusters(j.left_id), final_clusters(
            j.right_id
        )


def retract_judgements(tables):
    current_ids = {s.entity_id for s in tables.current(external=True)}
    conflicted_ids = set()
    for j in tables.live("negative"):
        if j.right_id in tables.clusters.members(j.left_id) - {j.left_id}:
            conflicted_ids |= tables.clusters.members(j.left_id)
    for j in (j for j in tables.judgements if j.deleted_at is None):
        endpoints = {j.left_id, j.right_id}
        reasons = {
            "suggestion": j.verdict == "no_judgement",
            "exploded": endpoints & conflicted_ids,
            "vanished": endpoints - current_ids,
        }
        for reason in [reason for reason, applies in reasons.items() if applies][:1]:
            yield j.judgement_id, j.left_id, j.right_id, reason


def merge_on_identifier(tables):
    identifier_rows = [
        (value, e.id)
        for e in tables.merged().values()
        for value in e.get("uniqueEntityId")
    ]
    pairs = {}
    denied_pairs = tables.judged("negative", "unsure")
    for value, ((_, canonical_id), *duplicates) in group_by(
        sorted(identifier_rows), lambda row: row[0]
    ).items():
        for _, duplicate_id in duplicates:
            pairs.setdefault((canonical_id, duplicate_id), value)
    for pair, value in pairs.items():
        outcome = "denied" if frozenset(pair) in denied_pairs else "merged"
        yield *pair, value, "both_public" if all(map(_is_public_id, pair)) else outcome


def _edges(tables, extra_props):
    """Group (edge ID, end date) pairs by schema, endpoints, start date and extra properties."""
    groups = {}
    for e in (e for e in tables.merged(external=True).values() if e.schema in EDGES):
        sources, targets = map(e.get, EDGES[e.schema])
        if sources and targets and len({*sources, *targets}) <= 2:
            endpoints = [min(sources), max(targets)]
            endpoints = (
                sorted(endpoints) if e.schema in UNDIRECTED_SCHEMATA else endpoints
            )
            extra_key = str([e.get(prop) for prop in extra_props.get(e.schema, ())])
            key = (e.schema, *endpoints, smallest(e.get("startDate")), extra_key)
            groups.setdefault(key, []).append((e.id, max_or_none(e.get("endDate"))))
    return groups.items()


def dedupe_edges(tables):
    for key, edges in _edges(
        tables, {"Ownership": STAKE_PROPS, "UnknownLink": ["role"]}
    ):
        for duplicates in group_by(edges, lambda edge: edge[1]).values():
            if len(duplicates) > 1:
                yield from (
                    (edge_id, min(duplicates)[0], *key[:3]) for edge_id, _ in duplicates
                )


def merge_open_edges(tables):
    extra_props = {"Ownership": STAKE_PROPS, "Directorship": ["role"], "Occupancy": []}
    for (schema, _, _, start_date, _), edges in _edges(tables, extra_props):
        end_dates = {end_date for _, end_date in edges}
        if (
            schema in extra_props
            and start_date is not None
            and None in end_dates
            and len(end_dates) == 2
        ):
            yield from (
                (edge_id, min(edges)[0], schema, start_date, max_or_none(end_dates))
                for edge_id, _ in edges
            )


def _value_tokens(prop_type, value):
    parts = words(value)
    fingerprint = "".join(sorted(set(parts)))
    code = regex.sub("[^A-Z0-9]", "", value.upper())
    tokens = {
        "name": [("np", f"np:{part}") for part in parts if 3 <= len(part) <= 30]
        + [("name", f"n:{fingerprint}")] * (4 <= len(fingerprint) <= 199),
        "identifier": [("identifier", f"i:{code}")] * bool(code)
        + [("wd", f"wd:{part}") for part in parts if len(part) >= 6],
        "address": [("address", f"a:{part}") for part in parts if len(part) >= 4]
        + [("wd", f"wd:{part}") for part in parts if len(part) >= 7],
        "country": [("country", f"c:{value.lower()}")],
        "phone": [("phone", f"p:{value.lower()}")],
        "date": [("date", f"d:{value[:10]}")],
    }
    return {(token[:40], field) for field, token in tokens.get(prop_type, ())}


def _tokens(graph):
    return {
        (e.id, *token)
        for e in graph.values()
        if e.is_a("Thing")
        for prop, prop_type, value in e.facts
        if prop != "programId"
        for token in _value_tokens(prop_type, value)
    }


def _build_index(graph, tokenize=_tokens):
    """Build an inverted index from (token, field) to entity weights, excluding stop tokens."""
    index = {}
    for field, rows in group_by(tokenize(graph), lambda row: row[2]).items():
        token_counts = Counter(token for _, token, _ in rows)
        ranked = sorted(token_counts, key=lambda token: (-token_counts[token], token))
        stop_tokens = set(
            ranked[: len(ranked) * STOP_TOKEN_PERCENT.get(field, 0) // 100]
        )
        rows_by_entity = group_by(
            (row for row in rows if row[1] not in stop_tokens), lambda row: row[0]
        )
        for entity_id, entity_rows in rows_by_entity.items():
            for _, token, _ in entity_rows:
                index.setdefault((token, field), {})[entity_id] = BOOSTS.get(
                    field, 1
                ) / len(entity_rows)
    return index


def blocking_tokens(tables):
    return _tokens(entities(tables.current()))


def blocking_index(tables):
    for token, postings in _build_index(entities(tables.current())).items():
        yield from (
            (entity_id, *token, weight) for entity_id, weight in postings.items()
        )


def ranked_pairs(graph):
    scores = Counter()
    for postings in _build_index(graph).values():
        for right, left in combinations(sorted(postings), 2):
            if are_compatible(graph[left].schema, graph[right].schema):
                scores[left, right] += postings[left] + postings[right]
    pairs = [(*pair, round(score, 6)) for pair, score in scores.items()]
    return sorted(pairs, key=lambda pair: (-pair[2], pair))


def candidate_pairs(tables):
    top_pairs = ranked_pairs(entities(tables.current()))[:10_000]
    return [(*pair, rank) for rank, pair in enumerate(top_pairs, 1)]


def xref_suggest_duplicates(tables):
    denied_pairs = tables.judged("negative", "unsure")
    pairs = ranked_pairs(tables.merged(external=True))
    return [pair for pair in pairs if frozenset(pair[:2]) not in denied_pairs][:10_000]


def blocking_recall(tables):
    graph = entities(tables.current())
    entity_ids = [entity_id for entity_id, e in graph.items() if e.is_a("Thing")]
    true_pair_count = sum(
        n * (n - 1) // 2 for n in Counter(map(tables.clusters, entity_ids)).values()
    )
    pairs = ranked_pairs(graph)
    for scope, candidates in (("top", pairs[:10_000]), ("all", pairs)):
        true_positives = [
            pair[:2]
            for pair in candidates
            if tables.clusters(pair[0]) == tables.clusters(pair[1])
        ]
        matched_count = len(
            {entity_id for pair in true_positives for entity_id in pair}
        )
        ratios = (
            count / total if total else None
            for count, total in (
                (matched_count, len(entity_ids)),
                (len(true_positives), true_pair_count),
            )
        )
        yield scope, len(entity_ids), true_pair_count, len(candidates), len(
            true_positives
        ), matched_count, *ratios


def _score_names(left_keys, right_keys):
    return max((similarity(a, b) for a, b in product(left_keys, right_keys)), default=0)


def match_within_country(tables):
    graph = entities(tables.current(external=True))
    stop_words = set("of and for in the a an at on by with from".split())
    for schema in ("Person", "Position"):
        tokens_by_id = {
            e.id: set(words(" ".join(e.keys))) - stop_words
            for e in graph.values()
            if e.schema == schema
        }
        counts = Counter(token for tokens in tokens_by_id.values() for token in tokens)
        stop_tokens = set(
            sorted(counts, key=lambda token: (-counts[token], token))[
                : len(counts) // 100
            ]
        )
        for b, a in combinations(map(graph.get, sorted(tokens_by_id)), 2):
            if tokens_by_id[a.id] & tokens_by_id[b.id] - stop_tokens and set(
                a.get("country")
            ) & set(b.get("country")):
                captions = [(e.get("name") or [schema])[0].lower() for e in (a, b)]
                score = (
                    _score_names(a.keys, b.keys)
                    if schema == "Person"
                    else similarity(*captions)
                )
                if schema == "Position" or score > 0.6:
                    yield a.id, b.id, schema, score


def _select_top_k(scores, k):
    rounded = [(key, round(score, 6)) for key, score in scores.items()]
    return sorted(rounded, key=lambda entry: (-entry[1], entry[0]))[:k]


def _candidates(index, tokens, is_eligible):
    scores = Counter()
    for token in tokens:
        scores.update(
            {
                key: weight
                for key, weight in index.get(token, {}).items()
                if is_eligible(key)
            }
        )
    return _select_top_k(scores, 75)


def probe_candidates(tables):
    subjects = entities(tables.current("sanctions"))
    registers = entities(tables.current("registers"))
    index = _build_index(registers)
    for subject_id, rows in group_by(_tokens(subjects), lambda row: row[0]).items():
        compatible_ids = {
            e.id
            for e in registers.values()
            if are_compatible(e.schema, subjects[subject_id].schema)
        }
        candidates = _candidates(
            index, [row[1:] for row in rows], compatible_ids.__contains__
        )
        bins = sorted({round(score) for _, score in candidates})[-9:]
        for rank, (candidate_id, score) in enumerate(candidates, 1):
            if round(score) in bins:
                yield subject_id, candidate_id, score, rank


def screen_subjects(tables):
    subjects = entities(tables.current("sanctions"))
    registers = entities(tables.current("registers"))
    for key, rows in group_by(probe_candidates(tables), lambda row: row[0]).items():
        scores = {
            row[1]: _score_names(subjects[key].keys, registers[row[1]].keys)
            for row in rows
        }
        scores.pop(key, None)
        yield from (
            (key, match_id, score, False)
            for match_id, score in _select_top_k(scores, 5)
            if score >= 0.5
        )
    for key in subjects.keys() & registers.keys():
        if subjects[key].is_a("Thing") and are_compatible(
            subjects[key].schema, registers[key].schema
        ):
            yield key, key, 1.0, True


def enrich_from_registers(tables):
    def is_historical_person(e):
        birth_date, death_date = (
            max_or_none(map(iso, e.get(prop))) for prop in ("birthDate", "deathDate")
        )
        return e.schema == "Person" and (
            (birth_date or "9") < "1915-07-29" or (death_date or "9") < "2020-07-02"
        )

    registers = entities(tables.current("registers"))
    adjacency, denied_pairs, enrichments = (
        neighbours(registers),
        tables.judged("negative"),
        set(),
    )
    for subject_id, match_id, *_ in screen_subjects(tables):
        cluster_ids = frozenset(map(tables.clusters, (subject_id, match_id)))
        if len(cluster_ids) == 1:
            neighbourhood = get_neighbourhood(match_id, registers, adjacency)
            enrichments |= {
                (key, False, subject_id)
                for key in neighbourhood
                if not is_historical_person(registers[key])
            }
        elif cluster_ids not in denied_pairs:
            enrichments.add((match_id, True, subject_id))
    for (key, is_external), count in Counter(row[:2] for row in enrichments).items():
        yield key, is_external, registers[key].schema, count


def stream_screening(tables):
    graph = entities(tables.current("sanctions"))
    index = _build_index(graph)
    for row_id, name in {
        r.row_id: r.full_name for r in tables.list_rows if r.full_name
    }.items():
        candidates = _candidates(index, _value_tokens("name", name), bool)
        scores = {
            key: _score_names([name_key(name)], graph[key].keys)
            for key, _ in candidates
        }
        for rank, (match_id, score) in enumerate(_select_top_k(scores, 5), 1):
            if score >= 0.5:
                yield row_id, match_id, score, rank


def fuzzy_name_screening(tables):
    queries = Counter(
        {r.row_id: name_key(r.full_name) for r in tables.list_rows}.values()
    )
    targets = Counter(
        key
        for e in entities(tables.current()).values()
        if e.is_target
        for key in e.keys
    )
    char_sets = {key: set(key) for key in [*queries, *targets] if key}
    for query, key in product(filter(None, queries), targets):
        # Each query character missing from the target costs at least one edit. This lower bound
        # prunes most pairs before computing the full edit distance.
        if len(char_sets[query] - char_sets[key]) <= 0.1 * max(len(query), len(key)):
            if similarity(query, key) >= 0.9:
                yield query, key, similarity(query, key), queries[query], targets[key]


def replay_judged_pairs(tables):
    graph = entities(
        s for s in tables.current(external=True) if s.dataset != "xi_wanted"
    )
    graph = {key: e for key, e in graph.items() if e.schema != "Address"}
    judgements = tables.live("positive", "negative", "unsure")
    clusters = Clusters()
    for j in sorted(judgements, key=lambda j: nulls_last(j.created_at, j.judgement_id)):
        sides = [
            listed(clusters.members(entity_id) & graph.keys())
            for entity_id in (j.left_id, j.right_id)
        ]
        if all(
            side and common_schema({graph[key].schema for key in side})
            for side in sides
        ):
            names = (
                listed(name for key in side for name in graph[key].typed("name"))
                for side in sides
            )
            yield j.judgement_id, j.verdict == "positive", *sides, *names
        if j.verdict == "positive":
            clusters.join(j.left_id, j.right_id)


def _normalize_words(text):
    unaccented = (
        regex.sub(r"\p{M}", "", unicodedata.normalize("NFD", word))
        for word in words(text)
    )
    return tuple(
        filter(None, (word.translate(CYRILLIC_TO_LATIN) for word in unaccented))
    )


def _soundex(word):
    digits = {
        letter: str(n)
        for n, letters in enumerate(SOUNDEX_CLASSES, 1)
        for letter in letters
    }
    stripped = word[0] + regex.sub("[hw]", "", word[1:])
    runs = [digit for digit, _ in groupby(map(digits.get, stripped))]
    return (word[0].upper() + "".join(filter(None, runs[1:])) + "000")[:4]


def find_symbols(tokens, symbols):
    phrases = [
        (_normalize_words(phrase), symbol)
        for symbol in symbols
        for phrase in (symbol, *symbols[symbol])
    ]
    while tokens:
        matches = [
            (-len(phrase), symbol)
            for phrase, symbol in phrases
            if tokens[: len(phrase) or 1] == phrase
        ]
        negated_length, symbol = min(matches, default=(-1, None))
        tokens = tokens[-negated_length:]
        if symbol:
            yield symbol


def _sound_tokens(graph):
    token_rows = set()
    for e in (e for e in graph.values() if e.is_a("Thing")):
        for name_words in map(_normalize_words, e.typed("name")):
            latin_words = (
                word for word in name_words if regex.fullmatch("[a-z]{3,30}", word)
            )
            token_rows |= {(e.id, f"ph:{_soundex(word)}", "ph") for word in latin_words}
            if e.is_a("LegalEntity") and e.schema != "Person":
                token_rows |= {
                    (e.id, f"sy:{symbol}", "sy")
                    for symbol in find_symbols(name_words, SYMBOLS)
                }
    return token_rows


def index_name_sounds(tables):
    for token, postings in _build_index(
        entities(tables.current()), _sound_tokens
    ).items():
        yield from (
            (entity_id, *token, weight) for entity_id, weight in postings.items()
        )


def name_sound_recall(tables):
    graph = entities(tables.current())
    tokens_by_id = {}
    for token, postings in (
        _build_index(graph) | _build_index(graph, _sound_tokens)
    ).items():
        for entity_id in postings:
            tokens_by_id.setdefault(entity_id, set()).add(token)
    clusters = group_by(
        (e for e in graph.values() if e.is_a("Thing")), lambda e: tables.clusters(e.id)
    )
    pairs = [pair for members in clusters.values() for pair in combinations(members, 2)]
    shared_fields = [
        {
            field
            for _, field in tokens_by_id.get(a.id, set())
            & tokens_by_id.get(b.id, set())
        }
        for a, b in pairs
        if are_compatible(a.schema, b.schema)
    ]
    for scope, use_phonetics in product(("all", "names"), (False, True)):
        active_fields = (
            {"name", "np"} if scope == "names" else set().union(*shared_fields)
        )
        active_fields = (
            active_fields | {"ph", "sy"}
            if use_phonetics
            else active_fields - {"ph", "sy"}
        )
        matched_count = sum(
            bool(pair_fields & active_fields) for pair_fields in shared_fields
        )
        yield scope, use_phonetics, len(pairs), matched_count, matched_count / len(
            pairs
        )


def carried_ids(versions):
    """Rebuild each version's clusters from its pairs, then reuse the prior version's IDs by overlap."""
    identities = {}
    for version, pairs in enumerate(versions, 1):
        clusters, candidates = Clusters(pairs), {}
        for old in identities:
            successors = {clusters.groups[key] for key in old if key in clusters.groups}
            if successor := min(
                successors, key=lambda new: (-len(new & old), min(new)), default=None
            ):
                candidates.setdefault(successor, []).append(
                    (-len(successor & old), min(old), identities[old])
                )
        identities = {
            new: min(candidates[new])[2] if new in candidates else (version, min(new))
            for new in set(clusters.groups.values())
        }
        for members, identity in identities.items():
            cluster_id = "cl-" + sha1("%d:%s" % identity)
            yield from (
                (version, entity_id, cluster_id, *identity) for entity_id in members
            )


def carry_cluster_ids(tables):
    versions = [tables.merges_at(datetime(year, 1, 1)) for year in (2023, 2024, 2025)]
    for excluded_analyst in (None, "analyst2"):
        versions.append(
            [
                (j.left_id, j.right_id)
                for j in tables.live("positive")
                if j.decided_by != excluded_analyst
            ]
        )
    return carried_ids(versions)
