"""Example-based tests for the column functions."""

import pytest
from pyspark.sql import functions as F

from riskgraph.functions.core import map_lookup
from riskgraph.functions.dates import parse_dates
from riskgraph.functions.identifiers import IDENTIFIER_VALIDATORS, normalize_identifier
from riskgraph.functions.lookups import Lookups, LookupRule
from riskgraph.functions.numbers import parse_amount
from riskgraph.functions.schemata import common_schema
from riskgraph.functions.text import max_similarity, nfc, split_on
from riskgraph.plans.cleaning.cells import with_parties


def apply_to_texts(spark, column_func, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_func(F.col("text"))).collect())


def test_parse_dates_preserves_precision(spark):
    month_lookups = Lookups(
        [LookupRule(1, None, "month", "match", "märz", True, ["3"], None)]
    )
    expected = {
        "2. März 2023": ["2023-03-02"],
        "MÄRZ 2023": ["2023-03"],
        "2023-1": ["2023-01"],
        "44876": ["2022-11-11"],
        "3999": [],
        "30.02.1970": ["1970"],
        "circa 2024 or 1999": ["1999", "2024"],
        "unknown": [],
    }

    def parse(text):
        return parse_dates(text, lambda name: month_lookups.first("month", name, None))

    assert apply_to_texts(spark, parse, expected) == expected


def test_parse_amount_formats_as_integer_or_two_decimals(spark):
    expected = {
        "1.000": ("1000", None),
        "999,791": ("999.79", None),
        "99,995kg": ("100.00", "kg"),
        "-0,004 t": ("0.00", "t"),
        "1,2,3": None,
    }
    assert (
        apply_to_texts(spark, lambda text: parse_amount(text, F.lit(",")), expected)
        == expected
    )


# These identifiers are synthetic test data.
@pytest.mark.parametrize(
    "prop, valid, invalid",
    [
        ("isin", "xazz 3codkp17", "XAZZ3CODKP18"),
        ("leiCode", "ZZZZ00ZZZZZN1GCNS165", "ZZZZ00ZZZZZN1GCNS166"),
        ("imoNumber", "IMO 1234567", "1234568"),
        ("innCode", "006344046068", "006344046078"),
        ("ogrnCode", "9903173617271", "9903173617272"),
        ("swiftBic", "ZZZZ XA 2Z", "ZZZZXA2"),
        ("wikidataId", "q42", "P42"),
    ],
)
def test_identifier_validation(spark, prop, valid, invalid):
    expected = {valid: True, invalid: False, "": False}
    actual = apply_to_texts(
        spark,
        lambda text: IDENTIFIER_VALIDATORS[prop](normalize_identifier(text)),
        expected,
    )
    assert actual == expected


def test_common_schema_returns_most_general_shared_subtype(spark):
    expected = {
        "LegalEntity Person": "Person",
        "Asset LegalEntity": "Company",
        "Thing Vehicle": "Vehicle",
        "Company Person": None,
        "Custom": "Custom",
        "Custom Thing": None,
    }
    assert (
        apply_to_texts(spark, lambda text: common_schema(F.split(text, " ")), expected)
        == expected
    )


def test_text_normalization_splitting_and_similarity(spark):
    assert apply_to_texts(spark, nfc, ["Rene\u0301", None]) == {
        "Rene\u0301": "René",
        None: None,
    }
    splits = {"a) first  one b) second": ["first one", "second"], None: []}
    assert (
        apply_to_texts(spark, lambda text: split_on(text, ["a)", "b)"]), splits)
        == splits
    )
    scores = {"dara": 1.0, "darä": 0.75, "milos": 0.8, "d": 0.0}
    names = F.lit(["dara", "milo"])
    assert (
        apply_to_texts(
            spark, lambda text: max_similarity(F.array(text), names, 0.5), scores
        )
        == scores
    )


def test_with_parties_does_not_split_on_commas_within_names(spark):
    expected = [
        (
            "Orrin Metals, Ltd., Kral Foods, Inc.",
            ["Orrin Metals Ltd.", "Kral Foods Inc."],
            False,
        ),
        ("Orrin, Dara", ["Orrin, Dara"], True),
        ("Orrin & Kral", ["Orrin & Kral"], False),
    ]
    input_df = spark.createDataFrame([row[:1] for row in expected], "text string")
    assert with_parties(input_df, Lookups([])).collect() == expected


def test_map_lookup_handles_large_mapping(spark):
    mapping = {f"é{number}": number for number in range(0, 20_000, 2)}
    keys_df = spark.range(20_000).selectExpr("id", "IF(id = 1, NULL, 'é' || id) AS key")
    result_df = keys_df.withColumn("value", map_lookup("key", mapping, "int"))
    assert result_df.where("value <=> IF(id % 2 = 0, id, NULL)").count() == 20_000
