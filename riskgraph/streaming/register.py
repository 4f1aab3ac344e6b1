"""Incremental maintenance of the company register from streamed dumps and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.lists import sorted_union
from riskgraph.plans.register.fold import fold, one_record_per_dump
from riskgraph.plans.workspace import Workspace
from riskgraph.storage.scratch import run_concurrently
from riskgraph.streaming.batches import no_rows, run_batches
from riskgraph.streaming.state import append_batch, newest, read_batches, with_keys


def company_summaries(register: DataFrame) -> DataFrame:
    """Flatten each merged company into one row with the IDs of its open and ended links."""
    links = F.concat(
        F.transform("ownerships", lambda link: F.struct(link["id"], link["end_date"])),
        F.transform(
            "directorships", lambda link: F.struct(link["id"], link["end_date"])
        ),
    )
    return register.withColumn("links", links).select(
        "company_id",
        "legal_entity.name",
        F.col("seen_date").alias("last_seen"),
        "dumps",
        sorted_union(
            F.filter("links", lambda link: link["end_date"].isNull())["id"]
        ).alias("open_links"),
        sorted_union(
            F.filter("links", lambda link: link["end_date"].isNotNull())["id"]
        ).alias("ended_links"),
        F.array_max("links.end_date").alias("last_end"),
    )


def stream_register_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge incoming register records into the stored register.

    A late record can change end dates anywhere in a company's history, so each company in a batch
    is recomputed from all of its stored records. Other companies are not rewritten.
    """
    ws = Workspace(spark, data_dir, output_dir)
    records_path, companies_path = (
        f"{ws.output_dir}/register/{name}" for name in ("arrived", "live")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = one_record_per_dump(batch_df)
        prior_records = with_keys(
            read_batches(records, records_path, before=batch_id), batch_df, "company_id"
        )
        history = one_record_per_dump(
            prior_records.select(*records.columns).unionByName(records)
        )
        run_concurrently(
            spark,
            lambda: append_batch(records, records_path, "company_id", batch_id),
            lambda: append_batch(fold(history), companies_path, "company_id", batch_id),
        )

    run_batches(ws, "register_records", process_batch, companies_path, files_per_batch)
    changelog = read_batches(
        fold(one_record_per_dump(no_rows(ws, "register_records"))), companies_path
    )
    return company_summaries(newest(changelog, "company_id"))
