"""Tests for file ingestion, per-source settings and entity timestamps across multiple runs."""

import hashlib

import pytest
from pyspark.sql import functions as F

from riskgraph.plans.exports.entities import date_published_entities
from riskgraph.plans.ingest.bulk_dumps import ingest_bulk_dumps, ingest_council_list
from riskgraph.plans.ingest.source_settings import apply_source_settings
from riskgraph.plans.workspace import Workspace
from tests.helpers import (
    JUNE,
    assert_same_rows,
    rule,
    settings,
    stated,
    write_table,
    write_tables,
)

# All parties below are fictional, and the malformed records are intentional.
ISIN = "XA0000000017"
INSTRUMENT_TEMPLATE = (
    f"<FinInstrmGnlAttrbts><Id>{ISIN}</Id><FullNm>%s</FullNm></FinInstrmGnlAttrbts>"
)


def read_issue_log(spark, output_dir, table_name):
    return Workspace(spark, "unread", output_dir).partitioned(table_name).read()


def test_applies_per_source_settings(spark, tmp_path, out):
    base_row = {
        "dataset": "us",
        "file_name": "f",
        "row_no": 1,
        "reference": "1",
        "entity_type": "P",
    }
    name_fields = {
        "first_name": "Zoe\N{COMBINING DIAERESIS}",
        "last_name": "Orrin",
        "parties": "Dara",
    }
    rows = [
        base_row | name_fields | {"birth_date": "03/04/1970", "notes": "See above"},
        base_row | {"birth_date": "25/04/1970"},
    ]
    rules = [rule(1, "schema", "P", "Person")]
    data_dir = write_tables(tmp_path, list_rows=rows, lookup_rules=rules)
    source_settings = {
        "date_formats": ["%m/%d/%Y"],
        "lang": "eng",
        "boilerplate": ["See above"],
    }
    source_settings["name_columns"] = {"maiden_name": "parties"}
    result_df = apply_source_settings(
        spark, data_dir, out, settings={"us": source_settings}
    )
    assert_same_rows(
        result_df.select("prop", "prop_value", "lang", "original_value"),
        [
            ("id", "us-1", "eng", None),
            ("name", "Zoë Orrin", "eng", f"{name_fields['first_name']} Orrin"),
            ("firstName", "Zoë", "eng", name_fields["first_name"]),
            ("lastName", "Orrin", "eng", None),
            ("lastName", "Dara", "eng", None),
            ("birthDate", "1970-03-04", "eng", "03/04/1970"),
        ],
    )
    issues_df = read_issue_log(spark, out, "issues/configured_parties")
    assert_same_rows(
        issues_df.select("code", "value"), [("unreadable_date", "25/04/1970")]
    )


def test_bulk_ingest_quarantines_rejected_records(spark, tmp_path, out):
    contents = {
        "ownership": '{"statementID": "e", "statementType": "entityStatement", "name": "E"}\n{"a',
        "companies": "CompanyName, CompanyNumber\nOrrin Ltd,007\nNo number,\nToo,wide,row\n",
        "instruments": f"<r><RefData>{INSTRUMENT_TEMPLATE % 'Bond'}</RefData>"
        f"<RefData>{INSTRUMENT_TEMPLATE % '<open>'}</RefData><RefData><Issr>x</Issr></RefData>"
        f"<RefData>{INSTRUMENT_TEMPLATE % 'Cut off'}",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    paths = {f"{name}_path": str(tmp_path / name) for name in contents}
    result_df = ingest_bulk_dumps(spark, write_tables(tmp_path / "in"), out, **paths)
    assert_same_rows(
        result_df.where(F.col("prop") == "name").select("entity_id", "prop_value"),
        [
            ("zz-ownership-feed-e", "E"),
            ("xv-company-dump-007", "Orrin Ltd"),
            (f"isin-{ISIN}", "Bond"),
        ],
    )
    issues_df = read_issue_log(spark, out, "issues/bulk_dumps").where(
        F.col("value").isNotNull()
    )
    assert_same_rows(
        issues_df.groupBy("origin", "code").count(),
        [
            ("ownership", "broken_line", 1),
            ("companies", "rejected_record", 2),
            ("instruments", "broken_record", 2),
            ("instruments", "invalid_isin", 1),
        ],
    )


def test_council_list_filters_by_regime_prefix(spark, tmp_path, out):
    path = tmp_path / "list.xml"
    path.write_text("""<CONSOLIDATED_LIST><INDIVIDUALS>
        <INDIVIDUAL><DATAID>1</DATAID><REFERENCE_NUMBER>XAi.1</REFERENCE_NUMBER>
          <FIRST_NAME>Dara</FIRST_NAME><THIRD_NAME>Orrin</THIRD_NAME>
          <INDIVIDUAL_ALIAS><QUALITY>Low</QUALITY><ALIAS_NAME>D; O</ALIAS_NAME></INDIVIDUAL_ALIAS>
        </INDIVIDUAL>
        <INDIVIDUAL><DATAID>2</DATAID><REFERENCE_NUMBER>XBi.1</REFERENCE_NUMBER></INDIVIDUAL>
        </INDIVIDUALS><ENTITIES><ENTITY><DATAID>3</DATAID></ENTITY></ENTITIES>
        </CONSOLIDATED_LIST>""")
    result_df = ingest_council_list(
        spark, "unread", out, path=str(path), prefixes=["XA"], dataset="c"
    )
    assert_same_rows(
        result_df.where(F.col("schema_name") != "Sanction").drop("schema_name"),
        [
            ("c-1", "topics", "sanction"),
            ("c-1", "name", "Dara Orrin"),
            ("c-1", "firstName", "Dara"),
            ("c-1", "lastName", "Orrin"),
            ("c-1", "weakAlias", "D"),
            ("c-1", "weakAlias", "O"),
            ("c-3", "topics", "sanction"),
        ],
    )
    issues_df = read_issue_log(spark, out, "issues/council_list")
    assert_same_rows(issues_df.select("code", "entity_id"), [("missing_name", "c-3")])


def test_entity_timestamps_persist_across_incremental_runs(spark, tmp_path, out):
    for day, name in ((2, "Dara"), (9, "Dara Orrin"), (16, "Dara Orrin")):
        rows = stated("a", "Person", day=day, name=name)
        data_dir = write_tables(tmp_path / str(day), statements=rows)
        dates_df = date_published_entities(spark, data_dir, out, scope="xa_sanctions")
    assert_same_rows(dates_df, [("a", JUNE[2], JUNE[9], JUNE[16])])
