"""Comparing the members of groups with each other inside tasks, however large a group is.

A group is cut into blocks of bounded load, and a *tile* is one block or two side by side. Tiles
are spread over the tasks, and no pair of members ever becomes a row. Members that are known to
belong together are *settled* and not compared with each other, so a crowd of near copies costs
time in proportion to its size; only the *open* members meet everybody.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.operators.components import connected_components, merge_roots
from riskgraph.operators.joins import skew_aware_join, over_all_tasks, relabel
from riskgraph.storage.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20

# One in so many members of a large group also visits another block, which ties the blocks together.
CROSS_BLOCK_SAMPLE_RATE = 8

PAIR_BATCH_SIZE = 1 << 16
EDGES_PER_TASK = 1_000_000

# Given the rows of some tiles, a function that tells which pairs of row numbers are linked.
LinkPredicate = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Given the rows of some tiles, those that may have a link within their tile.
Prefilter = Callable[[pa.Table], pa.Table]


def block_load(payload_bytes: Column) -> Column:
    """The `load` of a member: how much of a block it fills."""
    return F.greatest(F.lit(1 / BLOCK_ROWS), payload_bytes / BLOCK_BYTES)


def link_components(links: DataFrame) -> DataFrame:
    return connected_components(links, edges_per_task=EDGES_PER_TASK)


def star_links(members: DataFrame) -> DataFrame:
    """Links that connect each `group` as a whole, from every `node` to its smallest."""
    centres = members.groupBy("group").agg(
        F.min("node").alias("first"), F.max("node").alias("last")
    )
    stars = skew_aware_join(
        members, centres.where(F.col("first") != F.col("last")), ["group"]
    )
    return stars.where(F.col("node") != F.col("first")).select("node", "first")


def _in_shared_groups(members: DataFrame) -> DataFrame:
    """The members that are not alone in their group, with its number of `blocks`."""
    sizes = members.groupBy("group").agg(
        F.count("*").alias("count"), F.ceil(F.sum("load")).alias("blocks")
    )
    return skew_aware_join(
        members, sizes.where(F.col("count") > 1).drop("count"), ["group"]
    )


def rough_components(
    members: DataFrame, payloads: DataFrame, test: LinkPredicate
) -> DataFrame:
    """As `components_within_groups`, but a group of several blocks is connected without a test.

    No link is lost, and the cost is linear whatever the groups hold.
    """
    members = materialize(_in_shared_groups(members))
    tiles = members.where(F.col("blocks") == 1).select(
        F.col("group").alias("tile"),
        F.lit(0).alias("side"),
        "node",
        F.col("node").alias("label"),
    )
    untested = star_links(members.where(F.col("blocks") > 1))
    return link_components(_spanning_links(tiles, payloads, test).union(untested))


def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    test: LinkPredicate,
    known: DataFrame | None = None,
    screen: Prefilter | None = None,
) -> DataFrame:
    """The connected components of all links between nodes that share a group.

    `members` has `group`, `node` and `load`. `payloads` has `node` and what the test reads. `known`
    pairs of nodes count as links too. Returns each linked `node` and its smallest as `component`.
    A `screen` spares the test the rows that it can rule out in bulk.

    Links are first sought within each block. In a group of several blocks, the largest part that
    this connects is settled, and the other members are then compared with all.
    """
    members, largest = materialize_with_metrics(
        _in_shared_groups(members), blocks=F.max("blocks")
    )

    own, other = (
        F.pmod(F.xxhash64(F.lit(salt), "group", "node"), "blocks") for salt in (0, 1)
    )
    visits = (
        F.pmod(F.xxhash64("node", "group"), F.lit(CROSS_BLOCK_SAMPLE_RATE)) == 0
    ) & (own != other)
    blocks = members.withColumn(
        "block", F.explode(F.when(visits, F.array(own, other)).otherwise(F.array(own)))
    ).select(
        F.xxhash64("group", "block").alias("tile"),
        F.lit(0).alias("side"),
        "node",
        F.col("node").alias("label"),
    )
    links = _spanning_links(blocks, payloads, test, screen)
    components = link_components(links if known is None else links.union(known))
    if (largest["blocks"] or 0) <= 1:
        return components

    large = materialize(
        relabel(members.where(F.col("blocks") > 1), components, "node", into="label")
    )
    main_parts = (
        large.groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max_by("label", F.struct("load", "label")).alias("main"),
            F.ceil(F.max("load")).alias("settled_blocks"),
            F.when(
                F.count("*") > 1,
                F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1)),
            )
            .otherwise(0)
            .alias("open_blocks"),
        )
    )
    rest = skew_aware_join(large, main_parts, ["group"]).withColumn(
        "is_open", F.col("label") != F.col("main")
    )
    tiles = open_tiles(rest, "node", "label")
    merges = link_components(_spanning_links(tiles, payloads, test, screen))
    newcomers = merges.join(components, "node", "left_anti")
    return materialize(relabel(components, merges, "component").union(newcomers))


def open_tiles(members: DataFrame, *columns: str) -> DataFrame:
    """Copy members into tiles, such that each pair of a group with an open member meets once.

    Needs `group`, `node`, `is_open`, and the group's `open_blocks` and `settled_blocks`. Rows get a
    `side`: 0 in a tile of one block, otherwise -1 or 1.
    """
    open_blocks = F.col("open_blocks")
    block = F.when(F.col("is_open"), F.pmod("draw", "open_blocks")).otherwise(
        open_blocks + F.pmod("draw", "settled_blocks")
    )
    partners = F.sequence(
        F.lit(0),
        open_blocks
        - 1
        + F.when(F.col("is_open"), F.col("settled_blocks")).otherwise(0),
    )
    return (
        members.where(open_blocks > 0)
        .withColumn("draw", F.xxhash64("group", "node"))
        .select(
            "group",
            *columns,
            block.alias("block"),
            F.explode(partners).alias("partner"),
        )
        .select(
            F.xxhash64(
                "group", F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
            F.signum(F.col("block") - F.col("partner")).cast("int").alias("side"),
            *columns,
        )
    )


def map_tiles(
    tiled: DataFrame, compare: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Run a function on tables of whole tiles, whose rows are ordered by tile and side."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            rows = pa.Table.from_batches([*waiting, batch])
            unfinished = tile_bounds(rows)[-2]
            if unfinished:
                yield compare(rows[:unfinished].combine_chunks())
            waiting = rows[unfinished:].to_batches()
        if waiting:
            yield compare(pa.Table.from_batches(waiting).combine_chunks())

    ordered = over_all_tasks(tiled, "tile").sortWithinPartitions("tile", "side")
    return ordered.mapInArrow(run, schema)


def tile_bounds(rows: pa.Table) -> np.ndarray:
    """The first row of each tile, and the number of rows."""
    tiles = rows["tile"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))


def _spanning_links(
    tiled: DataFrame,
    payloads: DataFrame,
    test: LinkPredicate,
    screen: Prefilter | None = None,
) -> DataFrame:
    def span(rows: pa.Table) -> pa.RecordBatch:
        hopeful = screen(rows) if screen else rows
        return _spanning_forest(hopeful if len(hopeful) else rows[:1], test)

    return map_tiles(tiled.join(payloads, "node"), span, "a long, b long")


def _spanning_forest(rows: pa.Table, test: LinkPredicate) -> pa.RecordBatch:
    """A spanning forest of the links in some tiles, as pairs of their rows' labels.

    Each row meets one of its partners, then two more, then four, and so on, in all tiles at once.
    Pairs that earlier links have connected are not tested.
    """
    are_linked = test(rows)
    sides = rows["side"].to_numpy()
    bounds = tile_bounds(rows)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    opposite = np.repeat(
        np.add.reduceat(sides > 0, bounds[:-1], dtype=int), np.diff(bounds)
    )
    later = ends - np.arange(len(rows)) - 1
    # A row's partners are this many rows at the end of its tile.
    partners = np.select([sides == 0, sides < 0], [later, opposite], 0)
    labels, label_of = np.unique(rows["label"].to_numpy(), return_inverse=True)
    root, met = np.arange(len(labels)), 0
    while len(active := np.flatnonzero(partners > met)):
        turns = met + np.arange(np.clip(PAIR_BATCH_SIZE // len(active), 1, met + 1))
        met += len(turns)
        who, turn = np.nonzero(turns < partners[active, None])
        left = active[who]
        right = ends[left] - 1 - (left + turns[turn]) % partners[left]
        apart = root[label_of[left]] != root[label_of[right]]
        left, right = left[apart], right[apart]
        if len(left):
            linked = are_linked(left, right)
            root = merge_roots(root, label_of[left[linked]], label_of[right[linked]])
    moved = root != np.arange(len(labels))
    return pa.record_batch([labels[moved], labels[root[moved]]], names=["a", "b"])
