"""Manually curated rules that correct or classify values, applied as column expressions.

The rules are configuration. They are loaded once per job and embedded in the query plan as
literals, so lookups need no join and are unaffected by data skew.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskgraph.functions.core import (
    ColumnOrName,
    as_column,
    nested_literal,
    let,
    map_lookup,
)
from riskgraph.functions.text import grams, normalize_whitespace

# Supported match kinds, in order of precedence.
MATCH_KINDS = ("match", "contains", "regex")

# Above SCANNED_PATTERNS, `contains` rules are indexed by n-grams of up to GRAM_LENGTH characters.
SCANNED_PATTERNS, GRAM_LENGTH = 32, 4

OUTCOME_TYPE = "struct<rule_id: bigint, results: array<string>, new_prop: string>"


class LookupRule(NamedTuple):
    """A lookup rule. A null `dataset` applies to all datasets; a null `match_text` matches blanks."""

    rule_id: int
    dataset: str | None
    lookup_name: str
    match_kind: str
    match_text: str | None
    lowercase: bool
    results: list[str | None]
    new_prop: str | None

    @property
    def is_exact(self) -> bool:
        return self.match_kind == "match" or self.match_text is None


class Lookups:
    """Named rule sets. Matching rules are prioritized by match kind, then by rule id."""

    def __init__(self, rules: Iterable[LookupRule]):
        valid_rules = [rule for rule in rules if rule.match_kind in MATCH_KINDS]
        valid_rules.sort(
            key=lambda rule: (MATCH_KINDS.index(rule.match_kind), rule.rule_id)
        )
        self._rules: dict[str, list[LookupRule]] = {}
        for rule in valid_rules:
            self._rules.setdefault(rule.lookup_name, []).append(rule)

    @property
    def names(self) -> list[str]:
        return sorted(self._rules)

    def winner(
        self, name: str, text: ColumnOrName, dataset: ColumnOrName | None = "dataset"
    ) -> Column:
        """Return the best matching rule as a struct of rule_id, results and new_prop, or null."""
        rules = [
            rule
            for rule in self._rules.get(name, [])
            if dataset is not None or rule.dataset is None
        ]
        if not rules:
            return F.lit(None).cast(OUTCOME_TYPE)
        outcomes = [
            {
                "rule_id": rule.rule_id,
                "results": rule.results,
                "new_prop": rule.new_prop,
            }
            for rule in rules
        ]
        rank = let(
            F.coalesce(normalize_whitespace(text), F.lit("")),
            lambda normalized: let(
                F.lower(normalized),
                lambda lowercased: _best_match_rank(
                    rules, {False: normalized, True: lowercased}, dataset
                ),
            ),
        )
        return F.get(nested_literal(outcomes, f"array<{OUTCOME_TYPE}>"), rank)

    def results(
        self, name: str, text: ColumnOrName, dataset: ColumnOrName | None = "dataset"
    ) -> Column:
        """Return the best matching rule's results (possibly empty), or null if no rule matches."""
        return self.winner(name, text, dataset)["results"]

    def first(
        self, name: str, text: ColumnOrName, dataset: ColumnOrName | None = "dataset"
    ) -> Column:
        """Return the first result of the best matching rule, or null."""
        return F.get(self.results(name, text, dataset), 0)


def _best_match_rank(
    rules: list[LookupRule],
    text_variants: dict[bool, Column],
    dataset: ColumnOrName | None,
) -> Column:
    """Return the index of the first matching rule, given the original and lowercased text."""
    groups = defaultdict(dict)
    for rank, rule in enumerate(rules):
        kind = "match" if rule.is_exact else rule.match_kind
        groups[rule.dataset, rule.lowercase, kind].setdefault(
            rule.match_text or "", rank
        )
    ranks = []
    for (rule_dataset, lowercase, kind), patterns in groups.items():
        rank = _first_match_rank(kind, patterns, text_variants[lowercase])
        ranks.append(
            rank
            if rule_dataset is None
            else F.when(as_column(dataset) == rule_dataset, rank)
        )
    return F.array_min(F.array(*ranks))


def _first_match_rank(kind: str, patterns: dict[str, int], text: Column) -> Column:
    if kind == "match":
        return map_lookup(text, patterns, "int")
    if kind == "contains" and len(patterns) > SCANNED_PATTERNS:
        return _first_contains_rank(patterns, text)
    if kind == "contains":
        entries = F.map_entries(nested_literal(patterns, "map<string, int>"))
        matches = F.filter(entries, lambda entry: F.contains(text, entry["key"]))
        # Most values contain none of the patterns, so prefilter with a single regex search.
        return F.when(
            text.rlike("|".join(map(re.escape, patterns))),
            F.array_min(matches["value"]),
        )
    return F.coalesce(
        *(F.when(text.rlike(regex), rank) for regex, rank in patterns.items())
    )


def _first_contains_rank(patterns: dict[str, int], text: Column) -> Column:
    """Return the lowest rank among the patterns contained in the text, using an inverted index.

    Each pattern is indexed by its rarest n-gram and checked only if the text contains that n-gram.
    """
    pattern_ngrams = {
        pattern: [
            pattern[i : i + GRAM_LENGTH] for i in range(len(pattern) - GRAM_LENGTH + 1)
        ]
        for pattern in patterns
    }
    counts = Counter(ngram for ngrams in pattern_ngrams.values() for ngram in ngrams)
    index = defaultdict(list)
    for pattern, rank in patterns.items():
        rarest = min(pattern_ngrams[pattern], key=counts.get, default=pattern)
        index[rarest].append({"pattern": pattern, "rank": rank})
    sizes = sorted(set(map(len, index)) - {0})
    postings = F.transform(
        F.concat(F.array(F.lit("")), *(grams(text, size) for size in sizes)),
        lambda ngram: map_lookup(
            ngram, index, "array<struct<pattern: string, rank: int>>"
        ),
    )
    candidates = F.flatten(F.array_compact(postings))
    return F.array_min(
        F.filter(candidates, lambda entry: F.contains(text, entry["pattern"]))["rank"]
    )
