"""Tests for publishing, serving and export outputs, including aborted releases and reruns."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from riskgraph.cli import main
from riskgraph.plans.exports.entities import (
    dump_statement_files,
    export_collection_entities,
    import_entity_files,
)
from riskgraph.plans.exports.flat_rows import export_flat_rows
from riskgraph.plans.release.reviews import PendingReviewsError, pending_reviews
from riskgraph.plans.reports.people import traverse_positions_held
from riskgraph.plans.reports.search import refresh_search_table, search_entities
from riskgraph.storage.exports import Export
from riskgraph.storage.tables import Table
from tests.helpers import (
    JUNE,
    assert_same_rows,
    rule,
    stated,
    write_table,
    write_tables,
)
from tests.plain.base import Tables


def test_search_refresh_preserves_rows_outside_scope(spark, tmp_path, out):
    rows = stated("a", "Person", "one", 23, name="Old") + stated(
        "b", "Person", "two", 23, name="Kept"
    )
    data_dir = write_tables(tmp_path, statements=rows)
    refresh_search_table(spark, data_dir, out)
    write_table(data_dir, "statements", stated("a", "Person", "one"), part=1)
    search_df = refresh_search_table(spark, data_dir, out, scope="one")
    assert_same_rows(
        search_df.select("entity_id", "name"), [("a", None), ("b", "Kept")]
    )
    assert search_entities(spark, data_dir, query=" ", page=1).isEmpty()
    assert (
        search_entities(spark, f"{data_dir}/unread", out, query="KEP", page=1).count()
        == 1
    )


def test_entity_export_import_round_trip(spark, odd_dir, out):
    exported_rows = export_collection_entities(
        spark, odd_dir, out, scope="sanctions"
    ).collect()
    export_path = f"{out}/exports/sanctions/entities"
    imported_df = import_entity_files(spark, odd_dir, out, files=export_path).where(
        "prop != 'id'"
    )
    assert_same_rows(
        imported_df.select("entity_id", "prop", "prop_value"),
        [
            (entity.entity_id, prop, value)
            for entity in exported_rows
            for prop, values in entity.props
            for value in values
            if value
        ],
    )


def test_csv_and_json_statement_exports_match(spark, odd_dir, out):
    csv_df = dump_statement_files(spark, odd_dir, out, external=False)
    assert_same_rows(
        Export(spark, f"{out}/exports/main/statements_json", "json").read(), csv_df
    )
    assert csv_df.where("is_external").isEmpty()


def test_custom_layout_infers_column_count_from_data(spark, odd_dir):
    fields = {
        "a name": {"props": ["name", "alias"], "spread": "columns"},
        "kind": {"expression": "array(schema_name)"},
    }
    result_df = export_flat_rows(
        spark, odd_dir, layout={"schemata": ["Vehicle"], "fields": fields}
    )
    names_by_entity = {
        e: e.get("name", "alias")
        for e in Tables(odd_dir).release().values()
        if e.is_a("Vehicle")
    }
    width = max(map(len, names_by_entity.values()))
    assert_same_rows(
        result_df,
        [
            (e.id, 1, *(names + [""] * width)[:width], e.schema)
            for e, names in names_by_entity.items()
        ],
    )


def test_traversal_supports_custom_link_schema(spark, odd_dir):
    traversal_options = {
        "start_schema": "Company",
        "link_schema": "Ownership",
        "from_prop": "asset",
        "to_prop": "owner",
    }
    paths_df = traverse_positions_held(
        spark, odd_dir, shown={"shares": "percentage"}, **traversal_options
    )
    release = Tables(odd_dir).release()
    complete_paths = paths_df.where("owner_id IS NOT NULL").collect()
    assert complete_paths and all(
        {("asset", path.company_id), ("owner", path.owner_id)}
        <= release[path.ownership_id].pairs()
        for path in complete_paths
    )


def test_pending_reviews_can_block_release(spark, odd_dir):
    with pytest.raises(PendingReviewsError, match="xl_watchlist"):
        pending_reviews(spark, odd_dir, stop=True)


def test_entity_export_includes_first_seen_last_change_and_last_seen(
    spark, tmp_path, out
):
    rows = stated("a", "Person", day=2, name="Dara")
    rows += [
        row for day in (9, 16) for row in stated("a", "Person", day=day, country="xa")
    ]
    data_dir = write_tables(tmp_path, statements=rows)
    export_collection_entities(spark, data_dir, out, scope="xa_sanctions")
    entity = (
        Export(spark, f"{out}/exports/xa_sanctions/entities", "json").read().first()
    )
    assert (entity.first_seen, entity.last_change, entity.last_seen) == (
        JUNE[2],
        JUNE[9],
        JUNE[16],
    )


def test_cli_runs_job_with_options(spark, odd_dir, out, capsys):
    main(
        [
            "search_entities",
            odd_dir,
            "--output-dir",
            out,
            "--query",
            "orrin",
            "--page",
            "1",
        ]
    )
    assert "Orrin" in capsys.readouterr().out
    assert (
        Table(spark, f"{out}/results/search_entities")
        .read()
        .agg(F.min("place"))
        .first()[0]
        == 1
    )
