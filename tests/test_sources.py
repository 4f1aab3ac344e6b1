"""Tests for reading runs, downloads, archives and dumps."""

import tarfile

from pyspark.sql import functions as F
from riskgraph.plans.workspace import Workspace
from riskgraph.sources import runs
from riskgraph.sources.files import (
    get_csv_cell,
    csv_records,
    json_records,
    read_source_files,
    text_lines,
    unpack_archives,
)
from riskgraph.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows
from tests.odd_tables import make_zip_archive


def test_join_and_filter_select_same_current_runs(spark, odd_dir, monkeypatch):
    statements_df = spark.read.schema(SCHEMAS["statements"]).parquet(
        f"{odd_dir}/statements.parquet"
    )
    filtered_df = runs.current(statements_df)
    monkeypatch.setattr(runs, "MAX_LISTED_RUNS", 2)
    assert_same_rows(runs.current(statements_df), filtered_df)


def test_scope_and_latest_run_predicates_are_pushed_down(spark, odd_dir, capsys):
    Workspace(spark, odd_dir).statements("peps").select("entity_id").explain(
        "formatted"
    )
    (pushed_filters,) = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert (
        "EqualTo(dataset,xp_house)" in pushed_filters
        and "EqualTo(run_at,2025-06-29" in pushed_filters
    )


def test_parse_json_records_requires_exactly_one_object_per_line(spark):
    # These malformed lines are synthetic test data.
    malformed_lines = [
        '{"a": "x"}}',
        '{"a": "x"}]}',
        '{"a": "x"}, {}',
        '[{"a": "x"}]',
        '{"a": "x',
        "null",
    ]
    body = "\r\n".join([' {"a": 1, "b": []} ', "", *malformed_lines])
    files_df = spark.createDataFrame(
        [("feed", 1, "url", body)], ["dataset", "file_id", "url", "body"]
    )
    parsed_df = json_records(text_lines(files_df), "a string").select(
        F.trim("line"), "record"
    )
    assert_same_rows(
        parsed_df,
        [('{"a": 1, "b": []}', ("1",)), *((line, None) for line in malformed_lines)],
    )


def test_extracts_text_files_from_zip_and_tar_archives(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        make_zip_archive({"in.CSV": "name\nDara", "notes.txt": "name\nno"})
    )
    (tmp_path / "in.csv").write_text("id,name\n1,Milo")
    with tarfile.open(tmp_path / "b.tgz", "w:gz") as archive:
        archive.add(tmp_path / "in.csv", "in.csv")
    records_df = csv_records(
        unpack_archives(read_source_files(spark, str(tmp_path), "dumps"), ".csv")
    )
    assert_same_rows(
        records_df.select(F.substring_index("url", "/", -2), get_csv_cell("name")),
        [("a.zip/in.CSV", "Dara"), ("b.tgz/in.csv", "Milo")],
    )
