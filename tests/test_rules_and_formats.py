"""Test large `contains` rule sets against brute force, and date parsing against `strptime`."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskgraph.functions.dates import format_fault, read_formats
from riskgraph.functions.lookups import Lookups, LookupRule
from riskgraph.operators.substring_join import winning_rules
from riskgraph.plans.cleaning.cells import normalize_dates
from riskgraph.plans.workspace import Workspace
from tests.helpers import assert_same_rows, catalogued, rule, write_tables


@pytest.fixture(scope="module")
def rules_and_texts():
    rng = random.Random(1)

    def generate_text(min_length, max_length):
        return "".join(
            rng.choices("abcdeAB.*é😀", k=rng.randint(min_length, max_length))
        )

    texts = [generate_text(0, 40) for _ in range(300)] + [
        generate_text(150, 400) for _ in range(20)
    ]
    patterns = [generate_text(4, 9) for _ in range(3_000)] + [
        generate_text(1, 3) for _ in range(9)
    ]
    patterns += [
        text[start : start + 70] for text in texts[-20:] for start in (0, 63, 64)
    ]
    patterns += [text[60:130] + "?" for text in texts[-20:]] + patterns[:50]
    rng.shuffle(patterns)
    return [
        (rule_id, pattern, rng.random() < 0.3)
        for rule_id, pattern in enumerate(patterns)
    ], texts


def find_matching_rules(rules, text):
    return [
        rule_id
        for rule_id, pattern, lowercase in rules
        if pattern in (text.lower() if lowercase else text)
    ]


def test_large_contains_lookup_matches_brute_force(spark, rules_and_texts):
    rules, texts = rules_and_texts
    rules = [*rules, (10**6, "", True)]
    lookups = Lookups(
        LookupRule(rule_id, None, "l", "contains", *match_args, [], None)
        for rule_id, *match_args in rules
    )
    texts_df = spark.createDataFrame(list(zip([*texts, None])), "text string")
    result_df = texts_df.select("text", lookups.winner("l", "text", None)["rule_id"])
    assert_same_rows(
        result_df,
        [
            (text, min(find_matching_rules(rules, text or "")))
            for text in [*texts, None]
        ],
    )


def test_substring_join_returns_best_rule_per_distinct_text(
    like_a_cluster, rules_and_texts
):
    rules, texts = rules_and_texts
    empty_rules = [(-1, None, False), (-2, "", False)]
    rules_df = like_a_cluster.createDataFrame(
        rules + empty_rules, ["rule_id", "match_text", "lowercase"]
    )
    texts_df = like_a_cluster.createDataFrame(
        list(zip([*texts, *texts, None])), "text string"
    )
    expected = [
        (text, min(rule_ids), len(rule_ids))
        for text in set(texts)
        if (rule_ids := find_matching_rules(rules, text))
    ]
    assert_same_rows(winning_rules(texts_df, rules_df), expected)


def test_parse_with_formats_matches_strptime(spark):
    def parse_with_strptime(text):
        for date_format, length in formats.items():
            try:
                date = datetime.strptime(text, date_format)
            except ValueError:
                continue
            if 1000 <= date.year < 3000:
                return date.isoformat()[:length]
        return None

    full_date_formats = [
        "%d. %b %Y",
        "%d-%b-%y",
        "%A, %B %d, %Y",
        "%m/%d/%y %I:%M %p",
        "%Y-%m-%dT%H:%M:%S.%f",
    ]
    formats = dict.fromkeys([*full_date_formats, "%d.%m.%y", "%Y%m%d"], 10) | {
        "%B %Y": 7,
        "100%% (%y)": 4,
    }
    rng = random.Random(2)
    timestamps = [
        datetime(1930, 1, 1) + timedelta(days=rng.uniform(0, 55_000)) for _ in range(60)
    ]
    texts = [
        timestamp.strftime(date_format)
        for timestamp in timestamps
        for date_format in formats
    ]
    texts += [
        variant for text in texts for variant in (text.upper(), text.replace("1", "3"))
    ]
    texts += ["29.02.68", "29.02.69", "1. Mai 2001", "1. Jan 2001 and more"]
    texts_df = spark.createDataFrame(list(zip(texts)), "text string")
    date_col = read_formats("text", list(formats), lambda _: F.lit(None))
    assert_same_rows(
        texts_df.select("text", date_col),
        [(text, parse_with_strptime(text)) for text in texts],
    )


@pytest.mark.parametrize(
    "date_format", ["%d %b", "%Y %d", "%Y %y", "%Y %m %b", "%Y %", "%Y %Q", "Y"]
)
def test_rejects_invalid_date_formats(date_format):
    assert format_fault(date_format)


def test_invalid_date_format_is_logged_without_affecting_other_datasets(
    spark, tmp_path, out
):
    formats_by_dataset = {"good": ["%d. %b %y"], "bad": ["%d %Q", None]}
    base_row = {"file_name": "f", "row_no": 1, "birth_date": "5. Mär 70"}
    data_dir = write_tables(
        tmp_path,
        datasets=[
            catalogued(name, date_formats=formats)
            for name, formats in formats_by_dataset.items()
        ],
        list_rows=[
            base_row | {"row_id": n, "dataset": name}
            for n, name in enumerate(formats_by_dataset)
        ],
        lookup_rules=[rule(1, "month", "Mär", "3")],
    )
    assert_same_rows(
        normalize_dates(spark, data_dir, out), [(0, ["1970-03-05"]), (1, [])]
    )
    issues_df = Workspace(spark, data_dir, out).table("issues/unreadable_date").read()
    expected = [("bad", "bad_date_format"), ("bad", "unreadable_date")]
    assert_same_rows(issues_df.select("dataset", "code"), expected)
