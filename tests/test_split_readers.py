"""Test that reading a file in splits matches parsing it whole with the standard library.

All test data is synthetic, and malformed input is intentional.
"""

import csv
import gzip
import io
import json
import random
from xml.etree import ElementTree

import pytest

from riskgraph.plans.ingest.bulk_dumps import ingest_bulk_dumps
from riskgraph.plans.ingest.organizations import ingest_organization_array
from riskgraph.plans.workspace import Workspace
from tests.helpers import assert_same_rows, settings, write_tables

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "1k"}

CSV_FRAGMENTS = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "a", " b ", "é", "\\"]
JSON_FRAGMENTS = ['"', "\\", ",", "[", "]", "{", "}", "},{", "\n", "é😀"]
XML_DECOYS = [
    "<!-- <Rec>no</Rec> <![CDATA[ <? -->",
    "<![CDATA[ </Rec> <!-- <Rec> ]] ?> ]]>",
    "<?note <Rec> <!-- ]]> ?>",
    "<TechRec>x</TechRec>",
    "<Record/><Rec.b/>",
    "<i n='a/>' m=\"Rec> -->\"/>",
    " Rec> --> ?> é&amp; \n",
]


def random_csv(rng, num_fragments):
    return "".join(rng.choices(CSV_FRAGMENTS, k=num_fragments))


def random_xml(rng, num_fragments, depth=0):
    def random_record():
        tag = rng.choice(["Rec", "p:Rec"])
        attributes = rng.choice(["", f' n="{rng.random()}>"', "\n n='/>' "])
        if rng.random() < 0.2:
            return f"<{tag}{attributes}/>"
        inner = f"<v>{rng.random()}</v>{random_xml(rng, 2, depth + 1)}"
        return f"<{tag}{attributes}>{inner}</{tag}{rng.choice(['', ' '])}>"

    record_flags = (rng.random() < 0.5 - 0.3 * depth for _ in range(num_fragments))
    return "".join(
        random_record() if flag else rng.choice(XML_DECOYS) for flag in record_flags
    )


def random_json(rng, depth=0):
    kind = rng.randrange(4 if depth < 3 else 2)
    if kind < 2:
        return (
            "".join(rng.choices(JSON_FRAGMENTS, k=4))
            if kind
            else rng.choice([None, 1.5])
        )
    items = [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    return items if kind == 2 else {f'"{n},': item for n, item in enumerate(items)}


def wrap_in_document(content):
    return f'<doc xmlns:p="urn:p">{content}</doc>'


def whole_records(document):
    return [
        elem
        for elem in ElementTree.fromstring(document)
        if elem.tag in ("Rec", "{urn:p}Rec")
    ]


def test_bulk_dumps_ignore_quoted_newlines_and_decoy_tags_as_record_boundaries(
    spark, tmp_path
):
    bond = "<FinInstrmGnlAttrbts><Id>XA0000000017</Id><FullNm>%s</FullNm></FinInstrmGnlAttrbts>"
    contents = {
        "companies": 'CompanyName,CompanyNumber\n"Acme\nHoldings Ltd",1\n',
        "instruments": f"<r><RefData>{bond % 'A'}<TechRefData>x</TechRefData></RefData>"
        f"<RefData>{bond % 'B'}</RefData ><!-- <RefData>{bond % 'No'}</RefData> --></r>",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    paths = {f"{name}_path": str(tmp_path / name) for name in contents}
    names = ingest_bulk_dumps(spark, write_tables(tmp_path / "in"), **paths).where(
        "prop = 'name'"
    )
    assert_same_rows(
        names.select("prop_value"), [("Acme Holdings Ltd",), ("A",), ("B",)]
    )


def test_json_array_and_json_lines_produce_same_statements(spark, tmp_path, out):
    langs = {
        "a": "RU",
        "b": "ger",
        "c": "pt-BR",
        "d": " Français",
        "e": "Elvish",
        "f": "Local",
    }
    labels = [
        {"label": label, "language": language} for label, language in langs.items()
    ]
    relationships = [
        {"id": "Top", "type": kind} for kind in ("Parent", "Related", "Sibling")
    ]
    records = [{"id": "x", "labels": [*labels, {"label": "a", "language": "en"}]}]
    records += [
        {"id": "y", "relationships": relationships},
        {"id": "?", "name": "No id"},
        "no object",
    ]
    records += [{"id": f"o{n}", "name": f'"{n}"}},{{\\'} for n in range(150)]
    (tmp_path / "array").write_text(json.dumps(records))
    (tmp_path / "lines").write_text("\n".join(map(json.dumps, records)))

    def ingest(name):
        options = {
            "one_array": name == "array",
            "languages": {"local": "QAA"},
            "dataset": "r",
        }
        return ingest_organization_array(
            spark, "unread", out, path=f"{tmp_path}/{name}", **options
        )

    jsonl_rows = ingest("lines").collect()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert_same_rows(ingest("array"), jsonl_rows)
    alias_langs = {
        row.prop_value: row.lang for row in jsonl_rows if row.prop == "alias"
    }
    assert alias_langs == {
        "a": "eng",
        "b": "deu",
        "c": "por",
        "d": "fra",
        "e": None,
        "f": "qaa",
    }
    edge = {
        row.prop: row.prop_value for row in jsonl_rows if row.schema_name == "Ownership"
    }
    assert edge == {"owner": "r-top", "asset": "r-y", "role": "Parent"}
    issues = Workspace(spark, "unread", out).partitioned("issues/organizations").read()
    assert dict(issues.select("code", "value").collect()) == {
        "broken_record": ' "no object"',
        "missing_id": "No id",
        "unknown_language": "Elvish",
        "unknown_relationship": "Sibling",
    }
