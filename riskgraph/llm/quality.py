"""Quality filtering by weak supervision, in built-in expressions only.

Rules of thumb vote on each text or abstain. No labels are needed: from how the rules agree across
the corpus, expectation-maximisation estimates how each votes on good and on bad texts (Dawid and
Skene, 1979). A text is then judged by its posterior probability of being good, so that one
unreliable rule can't discard it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.functions.core import let
from riskgraph.llm.corpus import WORD_PATTERN, other_columns, sanitized_text

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

WINDOW_WORDS = 5

# The model is fitted on the count of each pattern of votes, of which the rules allow at most these.
MAX_PATTERNS = 100_000

MAX_ITERATIONS = 200
TOLERANCE = 1e-7

# Before any evidence, each rule is taken to have cast these many votes on texts of either class.
# This breaks the tie between the classes, and keeps the estimates sane on a handful of texts. A bad
# text usually has one defect, so most rules abstain on it.
PRIOR_RIGHT = 1.0
PRIOR_ABSTAINED = 3.0
PRIOR_WRONG = 0.02


@dataclass(frozen=True, eq=False)
class LabelingRule:
    """Conditions on the columns of `measure_texts`. If neither holds, the rule abstains."""

    name: str
    bad_if: Column | None = None
    good_if: Column | None = None

    def vote(self) -> Column:
        tests = (self.bad_if, self.good_if)
        is_bad, is_good = (F.lit(False) if test is None else test for test in tests)
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)

    @property
    def possible_votes(self) -> list[int]:
        tests = (self.bad_if, True, self.good_if)
        return [vote for vote, test in zip(VOTES, tests) if test is not None]


def usual_rules() -> list[LabelingRule]:
    """Rules of thumb for prose. Shares are compared in whole numbers, so their bounds are exact."""
    words = F.col("n_words")
    chars = F.col("word_chars")
    sentences = F.col("n_sentences")
    distinct = F.col("n_distinct_words")
    odd = F.col("n_odd_words")
    non_letters = F.col("n_non_letters")
    return [
        LabelingRule("too_short", bad_if=words < 10),
        LabelingRule(
            "word_length", bad_if=(2 * chars < 5 * words) | (chars > 12 * words)
        ),
        LabelingRule("symbols", bad_if=10 * F.col("n_symbols") > words),
        LabelingRule("shouting", bad_if=10 * F.col("n_capitals") > 3 * chars),
        LabelingRule(
            "repeated_lines", bad_if=10 * F.col("n_dup_lines") > 3 * F.col("n_lines")
        ),
        LabelingRule("repeated_windows", bad_if=5 * F.col("n_repeat_words") > words),
        LabelingRule("small_vocabulary", bad_if=distinct < F.pow(words, 0.7)),
        LabelingRule(
            "letters",
            bad_if=5 * non_letters > chars,
            good_if=100 * non_letters < 8 * chars,
        ),
        LabelingRule(
            "plain_words", bad_if=10 * odd > 3 * words, good_if=10 * odd < words
        ),
        LabelingRule(
            "sentences",
            bad_if=words > 100 * (sentences + 1),
            good_if=distinct.between(3 * sentences, 40 * sentences) & (words > 0),
        ),
    ]


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and per rule the probability of each vote given each class."""

    rules: Sequence[LabelingRule]
    good_share: float
    vote_rates: list[dict[int, dict[int, float]]]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def vote_weights(self) -> list[dict[int, float]]:
        """What each vote of each rule adds to the log odds of a text being good."""
        return [
            {
                vote: math.log(rates[GOOD][vote] / rates[BAD][vote])
                for vote in rates[GOOD]
            }
            for rates in self.vote_rates
        ]

    def accuracies(self) -> dict[str, float]:
        """How often each rule is right when it votes."""
        shares = {GOOD: self.good_share, BAD: 1 - self.good_share}
        found = {}
        for rule, rates in zip(self.rules, self.vote_rates):
            right = sum(
                share * rates[truth].get(truth, 0) for truth, share in shares.items()
            )
            wrong = sum(
                share * rates[truth].get(-truth, 0) for truth, share in shares.items()
            )
            found[rule.name] = right / (right + wrong)
        return found


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the counts that rules look at, taken over each whole text. All are 0 for a null text.

    `n_dup_lines` are lines with a word that equal an earlier line, and `n_repeat_words` the words
    within any window of five that occurs twice. An odd word holds more than letters and the usual
    punctuation. Every row is measured for itself, repeated or not.
    """

    def measures(parts: Column) -> dict[str, Column]:
        text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        plain_word = r"""^[("“¿¡]?[\p{L}\p{M}'’-]++[)"”]?[.,;:!?]?[)"”]?$"""
        return {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_odd_words": F.size(
                F.filter(words, lambda word: ~word.rlike(plain_word))
            ),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
            "n_sentences": F.regexp_count(text, F.lit(r"[.!?](?!\S)")),
        }

    def as_struct(parts: Column) -> Column:
        return F.struct(
            *(n.cast("bigint").alias(name) for name, n in measures(parts).items())
        )

    text = sanitized_text()
    parts = F.struct(
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    measured = F.inline(F.transform(F.array(parts), as_struct))
    return docs.select(*other_columns(docs, *measures(parts)), measured)


def _words_in_repeated_windows(words: Column) -> Column:
    """Windows are compared by a 64-bit hash, and sorted only in texts where some hash repeats."""

    def window_at(start: Column) -> Column:
        return F.xxhash64(*(F.get(words, start + step) for step in range(WINDOW_WORDS)))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before, after = (F.get(ordered, at + step)["hash"] for step in (-1, 1))
            return (window["hash"] == before) | (window["hash"] == after)

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        in_repeats = let(let(F.sort_array(windows), repeated_starts), covered)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), in_repeats
        ).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window_at)
    return F.when(F.size(words) > WINDOW_WORDS, let(hashes, count)).otherwise(0)


def fit_label_model(
    measured: DataFrame, rules: Sequence[LabelingRule] | None = None
) -> LabelModel:
    """Estimate how the rules vote from all rows. Without any, the prior belief remains."""
    rules = usual_rules() if rules is None else rules
    if math.prod(len(rule.possible_votes) for rule in rules) > MAX_PATTERNS:
        raise ValueError(f"These rules can vote in more than {MAX_PATTERNS} patterns.")
    votes = F.array(*(rule.vote() for rule in rules))
    patterns = sorted(map(tuple, measured.groupBy(votes).count().collect()))
    beliefs = [0.5 ** (2 * votes.count(BAD)) for votes, _ in patterns]
    for _ in range(MAX_ITERATIONS):
        model, before = _m_step(rules, patterns, beliefs), beliefs
        beliefs = _e_step(model, patterns)
        if all(abs(new - old) < TOLERANCE for new, old in zip(beliefs, before)):
            break
    return model


def _e_step(model: LabelModel, patterns: list[tuple]) -> list[float]:
    weights = model.vote_weights()
    evidence = (sum(map(dict.get, weights, votes)) for votes, _ in patterns)
    return [(1 + math.tanh((model.prior_log_odds + each) / 2)) / 2 for each in evidence]


def _m_step(
    rules: Sequence[LabelingRule], patterns: list[tuple], beliefs: list[float]
) -> LabelModel:
    rows = {
        GOOD: [count * belief for (_, count), belief in zip(patterns, beliefs)],
        BAD: [count * (1 - belief) for (_, count), belief in zip(patterns, beliefs)],
    }

    def rates(place: int, truth: int) -> dict[int, float]:
        prior = {truth: PRIOR_RIGHT, ABSTAIN: PRIOR_ABSTAINED, -truth: PRIOR_WRONG}
        cast = {vote: prior[vote] for vote in rules[place].possible_votes}
        for (votes, _), count in zip(patterns, rows[truth]):
            cast[votes[place]] += count
        return {vote: count / sum(cast.values()) for vote, count in cast.items()}

    good_share = (sum(rows[GOOD]) + 1) / (sum(rows[GOOD]) + sum(rows[BAD]) + 2)
    vote_rates = [
        {truth: rates(place, truth) for truth in rows} for place in range(len(rules))
    ]
    return LabelModel(rules, good_share, vote_rates)


def score_quality(measured: DataFrame, model: LabelModel) -> DataFrame:
    """Add each row's probability of being good as `quality`, and the rules' `objections`."""
    log_odds = F.lit(model.prior_log_odds)
    for rule, weights in zip(model.rules, model.vote_weights()):
        by_vote = F.array(*(F.lit(weights.get(vote, 0.0)) for vote in VOTES))
        log_odds += F.get(by_vote, rule.vote() - BAD)
    objections = F.array(
        *(F.when(rule.vote() == BAD, rule.name) for rule in model.rules)
    )
    return measured.select(
        *other_columns(measured, "quality", "objections"),
        (1 / (1 + F.exp(-log_odds))).alias("quality"),
        F.array_compact(objections).alias("objections"),
    )
