"""Track manual reviews of automated extractions across runs.

A review's state depends on all of its earlier log entries. Each review's log is split into chunks of
bounded size; only outliers need more than one. The chunks of a long log are replayed in parallel
from a predicted start state, then replayed again wherever the prediction was wrong.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgraph.functions.core import let
from riskgraph.functions.lists import sorted_union
from riskgraph.functions.text import slugify
from riskgraph.operators.ordering import with_row_number
from riskgraph.plans.workspace import Workspace
from riskgraph.session import apply_defaults
from riskgraph.sources.config import config_rows
from riskgraph.sources.tables import SCHEMAS
from riskgraph.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

KEY_COLUMNS = ["dataset", "review_key"]
MAX_KEY_LENGTH = 255
CHUNK_ENTRIES = 256

REVISION_TYPE = """struct<is_accepted: boolean, crawler_version: int, source_value: string,
    source_slug: string, extraction: array<string>, created_at: timestamp_ntz>"""


class PendingReviewsError(RuntimeError):
    """Raised when pending reviews block a release."""


def review_key(text: str) -> Column:
    """Slugify a text column, truncating long slugs and appending a hash to avoid collisions."""

    def truncate_if_long(key: Column) -> Column:
        truncated = F.concat_ws(
            "-", F.substring(key, 1, 80), F.substring(F.sha1(key), 1, 10)
        )
        return F.when(F.length(key) > MAX_KEY_LENGTH, truncated).otherwise(key)

    return let(slugify(text), truncate_if_long)


def _apply_log_entry(revisions: Column, entry: Column) -> Column:
    """Apply a log entry to the revisions array. Only the latest revision can be modified."""
    latest = F.try_element_at(revisions, F.lit(-1))
    incoming = entry["revision"]

    def update_latest(field: str, value: Column) -> Column:
        previous = F.slice(revisions, 1, F.size(revisions) - 1)
        return F.concat(previous, F.array(latest.withField(field, value)))

    def differs(field: str) -> Column:
        return ~incoming[field].eqNullSafe(latest[field])

    is_upgrade = incoming["crawler_version"] > latest["crawler_version"]
    needs_review = (
        latest.isNull() | is_upgrade | (differs("source_slug") & differs("extraction"))
    )
    return (
        F.when(
            incoming.isNotNull() & needs_review, F.concat(revisions, F.array(incoming))
        )
        .when(latest.isNull() | latest["is_accepted"], revisions)
        .when(incoming.isNull(), update_latest("is_accepted", F.lit(True)))
        .otherwise(update_latest("extraction", incoming["extraction"]))
    )


def _replay_entries() -> Column:
    return F.aggregate(
        "entries",
        F.when(F.col("before").isNull(), F.array()).otherwise(F.array("before")),
        _apply_log_entry,
    )


def _chunks(review_log: DataFrame, chunk_entries: int) -> DataFrame:
    revision = F.struct(
        F.lit(False),
        F.coalesce("crawler_version", F.lit(1)),
        "source_value",
        slugify("source_value"),
        sorted_union("extraction"),
        "logged_at",
    ).cast(REVISION_TYPE)
    entries = review_log.where(F.col("log_kind").isin("extracted", "accepted")).select(
        "dataset",
        review_key("key_text").alias("review_key"),
        "logged_at",
        "log_id",
        F.when(F.col("log_kind") == "extracted", revision).alias("revision"),
    )
    entries = materialize(entries.distinct()).where(F.col("review_key").isNotNull())
    numbered = with_row_number(entries, KEY_COLUMNS, ["logged_at", "log_id"], "place")
    return numbered.groupBy(
        *KEY_COLUMNS,
        F.call_function("div", F.col("place") - 1, F.lit(chunk_entries)).alias("chunk"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("place", "revision"))).alias("entries"),
        F.max("revision.created_at").alias("last_seen"),
    )


def _predict_start_state() -> Column:
    """Predict a chunk's start state, assuming earlier chunks change the same fields as last replay.

    Predicting each field separately propagates an acceptance to all later chunks in one pass.
    """
    preceding_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_state = F.try_element_at("revisions", F.lit(-1))
    has_new_revision = F.size("revisions") > F.when(
        F.col("before").isNull(), 0
    ).otherwise(1)

    def last_state_where(condition: Column) -> Column:
        return F.last(F.when(condition, end_state), ignorenulls=True).over(
            preceding_window
        )

    state = last_state_where(has_new_revision)
    for field in ("is_accepted", "extraction"):
        has_changed = has_new_revision | (end_state[field] != F.col("before")[field])
        state = state.withField(field, last_state_where(has_changed)[field])
    return state


def _replay_until_converged(chunks: DataFrame) -> DataFrame:
    """Replay the chunks of long logs until each starts from the previous chunk's end state."""
    expected = _predict_start_state().alias("expected")
    is_stale = F.col("revisions").isNull() | ~F.col("before").eqNullSafe(
        F.col("expected")
    )
    revisions = F.when(F.col("is_stale"), _replay_entries()).otherwise(
        F.col("revisions")
    )
    while True:
        chunks, metrics = materialize_with_metrics(
            chunks.join(
                chunks.select(*KEY_COLUMNS, "chunk", expected), [*KEY_COLUMNS, "chunk"]
            )
            .withColumns({"is_stale": is_stale, "before": F.col("expected")})
            .withColumn("revisions", revisions)
            .drop("expected"),
            stale=F.count_if("is_stale"),
        )
        if not metrics["stale"]:
            return chunks.drop("is_stale")


def review_history(
    review_log: DataFrame, chunk_entries: int = CHUNK_ENTRIES
) -> DataFrame:
    """Return all revisions of each review. Only the latest has `is_live` and `last_seen` set."""
    chunk = F.col("chunk")
    chunks, metrics = materialize_with_metrics(
        _chunks(review_log, chunk_entries)
        .withColumn("before", F.lit(None).cast(REVISION_TYPE))
        .withColumn("revisions", F.when(chunk == 0, _replay_entries())),
        later_chunks=F.count_if(chunk > 0),
    )
    if metrics["later_chunks"]:
        multi_chunk_keys = chunks.where(chunk == 1).select(*KEY_COLUMNS)
        converged = _replay_until_converged(
            chunks.join(multi_chunk_keys, KEY_COLUMNS, "left_semi")
        )
        chunks = chunks.join(multi_chunk_keys, KEY_COLUMNS, "left_anti").unionByName(
            converged
        )

    # A chunk's last revision carries over into the next chunk, so it is emitted from there.
    chunk_window = Window.partitionBy(*KEY_COLUMNS).orderBy("chunk")
    closed_count = F.greatest(F.size("revisions") - 1, F.lit(0))
    summaries = chunks.select(
        *KEY_COLUMNS, "chunk", "last_seen", closed_count.alias("closed")
    ).select(
        *KEY_COLUMNS,
        "chunk",
        (F.sum("closed").over(chunk_window) - F.col("closed")).alias("closed_before"),
        F.max("last_seen").over(chunk_window).alias("seen_so_far"),
        F.lead("chunk").over(chunk_window).isNull().alias("is_last_chunk"),
    )
    return (
        chunks.join(summaries, [*KEY_COLUMNS, "chunk"])
        .select(
            "*",
            F.size("revisions").alias("size"),
            F.posexplode("revisions").alias("index", "state"),
        )
        .withColumn("is_live", F.col("index") == F.col("size") - 1)
        .where(F.col("is_last_chunk") | ~F.col("is_live"))
        .select(
            *KEY_COLUMNS,
            (F.col("closed_before") + F.col("index") + 1).cast("int").alias("revision"),
            "state.*",
            F.when(F.col("is_live"), F.col("seen_so_far")).alias("last_seen"),
            "is_live",
        )
        .drop("source_slug")
    )


def pending_by_dataset(reviews: DataFrame) -> DataFrame:
    """Count the total and `pending` reviews seen in each dataset's latest run."""
    runs = reviews.groupBy("dataset", F.col("last_seen").alias("run_at")).agg(
        F.count("*").alias("reviews"),
        F.count_if(~F.col("is_accepted")).alias("pending"),
    )
    latest_runs = runs.groupBy("dataset").agg(
        F.max(F.struct("run_at", "reviews", "pending")).alias("run")
    )
    return latest_runs.select(
        "dataset", "run.*", (F.col("run.pending") > 0).alias("blocks_release")
    )


def reconcile_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the review table with full history and return the current revision of each review.

    An acceptance lasts until the crawler is upgraded or both the source and the extraction change.
    """
    ws = Workspace(spark, data_dir, output_dir)
    review_log = spark.read.schema(SCHEMAS["review_log"]).parquet(
        f"{data_dir}/review_log.parquet"
    )
    history = ws.table("reviews").write(review_history(review_log))
    return history.where(F.col("is_live")).drop("created_at", "is_live")


def pending_reviews(
    spark: SparkSession, data_dir: str, *, stop: bool = False
) -> DataFrame:
    """Summarize pending reviews per dataset. If there are any, warn, or raise if `stop` is set."""
    apply_defaults(spark)
    review_log = spark.read.schema(SCHEMAS["review_log"]).parquet(
        f"{data_dir}/review_log.parquet"
    )
    history = review_history(review_log)
    summary = materialize(pending_by_dataset(history.where(F.col("is_live"))))
    blocked_datasets = sorted(
        row["dataset"] for row in config_rows(summary.where(F.col("blocks_release")))
    )
    if blocked_datasets and stop:
        raise PendingReviewsError(
            f"Extractions are waiting for review in {', '.join(blocked_datasets)}."
        )
    if blocked_datasets:
        log.warning(
            "Extractions are waiting for review in %s.", ", ".join(blocked_datasets)
        )
    return summary
