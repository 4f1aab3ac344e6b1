"""Resolve the exits reached by simple-path traversals that start inside a cycle.

A traversal follows all edges of the best rank that reaches an exit. That rank depends on the
current path, and therefore on the start node. A *cycle group* (the `tangle` column) is a set of
nodes that fully contains its cycles. The strategy depends on the group's structure and size:

- If no node has a fallback edge, all edges are kept and no traversal is needed.
- In a large group, every chain of nodes with in-degree and out-degree one is first contracted to
  three nodes. A ring of any length shrinks to a few nodes in a logarithmic number of passes.
- Groups that are small after contraction are traversed inside tasks, with pruning. The rest are
  traversed by iteratively joining a frontier of paths to the edges, so no task holds a whole group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgraph.operators.joins import (
    anti_join,
    skew_aware_join,
    semi_join,
    over_all_tasks,
)
from riskgraph.operators.reachability import spread
from riskgraph.storage.scratch import materialize, materialize_with_metrics

# ID prefix of virtual nodes, which do not represent an item.
VIRTUAL_NODE_MARKER = "\0"

# Target number of start nodes per task. Cycle groups with more nodes are contracted first.
STARTS_PER_TASK = 256

# Maximum number of edges in a cycle group that is traversed inside a task.
STEPS_PER_TASK = 50_000

# Only contract chains that are longer than their three-node replacement.
MIN_CHAIN_LENGTH = 4

Steps = dict[str, list[tuple[str, bool]]]


def cycle_handovers(edges: DataFrame) -> DataFrame:
    """Map each `node` in the cycle groups to the `next` nodes whose results it inherits.

    `edges` has the columns tangle, node, next and rank (an array starting with 0 for a direct
    claim). Each node has at most one exit edge from its group. That edge must point to a virtual
    node, and no other edge of the node may rank after it.
    """
    edges = materialize(edges)
    groups, max_sizes = _walked_tangles(edges)
    successors = anti_join(edges, groups, "tangle").select("node", "next")
    if max_sizes["nodes"] <= STARTS_PER_TASK:
        return successors.union(
            _traverse_cycle_groups(edges, groups, max_sizes["steps"])
        )

    edges = semi_join(edges, groups, "tangle")
    large_groups = groups.where(F.col("nodes") > STARTS_PER_TASK)
    links = _chain_links(
        skew_aware_join(edges, large_groups.select("tangle", "smallest"), ["tangle"])
    )
    contracted = materialize(
        edges.join(links, "node", "left_anti").unionByName(_chain_steps(links))
    )
    groups, max_sizes = _walked_tangles(contracted, only_with_fallbacks=False)
    exits = materialize(_traverse_cycle_groups(contracted, groups, max_sizes["steps"]))
    return successors.union(_chain_handovers(links, exits))


def _walked_tangles(
    edges: DataFrame, only_with_fallbacks: bool = True
) -> tuple[DataFrame, dict]:
    """Return each group's `smallest` node and `nodes`/`steps` counts, plus the maximum counts."""
    has_fallback = (F.count("*") > 1) & (F.max(F.col("rank")[0]) > 0)
    groups = (
        edges.groupBy("tangle", "node")
        .agg(has_fallback.alias("may_fall_back"), F.count("*").alias("steps"))
        .groupBy("tangle")
        .agg(
            F.bool_or("may_fall_back").alias("may_fall_back"),
            F.min("node").alias("smallest"),
            F.count("*").alias("nodes"),
            F.sum("steps").alias("steps"),
        )
    )
    max_metrics = {
        name: F.coalesce(F.max(name), F.lit(0)) for name in ("nodes", "steps")
    }
    selected_groups = (
        groups.where(F.col("may_fall_back")) if only_with_fallbacks else groups
    )
    return materialize_with_metrics(selected_groups, **max_metrics)


def _traverse_cycle_groups(
    edges: DataFrame, groups: DataFrame, max_edge_count: int
) -> DataFrame:
    """Return the exits reached from each node in the given cycle groups."""
    is_small = F.col("steps") <= STEPS_PER_TASK
    num_tasks = F.ceil(F.col("nodes") / STARTS_PER_TASK).alias("tasks")
    replicated = (
        skew_aware_join(
            edges, groups.where(is_small).select("tangle", num_tasks), ["tangle"]
        )
        .withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
        .withColumn("is_start", F.pmod(F.xxhash64("node"), "tasks") == F.col("task"))
    )
    grouped = over_all_tasks(replicated, "tangle", "task").groupBy("tangle", "task")
    exits = grouped.applyInArrow(_traverse_cycle_group, "node string, next string")
    if max_edge_count <= STEPS_PER_TASK:
        return exits
    large_group_edges = materialize(semi_join(edges, groups.where(~is_small), "tangle"))
    return exits.union(_walk_by_joins(large_group_edges))


def _walk_by_joins(edges: DataFrame) -> DataFrame:
    """Expand all paths breadth-first, then propagate the best-ranked exits back to each start."""
    members = edges.select(
        F.col("node").alias("next"), F.lit(True).alias("is_inside")
    ).distinct()
    edges = materialize(
        skew_aware_join(edges, members, ["next"], "left").fillna({"is_inside": False})
    )
    next_path = F.array_append("path", F.col("next"))
    is_inside = F.col("is_inside")
    frontier = members.select(F.array("next").alias("path"))
    levels = []
    while frontier is not None:
        level, metrics = materialize_with_metrics(
            frontier.join(edges, F.element_at("path", -1) == F.col("node"))
            .where(~F.array_contains("path", F.col("next")))
            .select("path", "next", "rank", "is_inside"),
            onward=F.count_if(is_inside),
        )
        levels.append(level)
        frontier = (
            level.where(is_inside).select(next_path.alias("path"))
            if metrics["onward"]
            else None
        )

    exits = None
    for level in reversed(levels):
        candidates = level.where(~is_inside).select(
            "path", "rank", F.col("next").alias("end")
        )
        if exits is not None:
            inherited = level.where(is_inside).join(
                exits.toDF("on", "end"), next_path == F.col("on")
            )
            candidates = candidates.union(inherited.select("path", "rank", "end"))
        best_ranks = candidates.groupBy("path").agg(F.min("rank").alias("rank"))
        selected = skew_aware_join(
            candidates, best_ranks, ["path", "rank"], "left_semi"
        )
        exits = materialize(selected.select("path", "end").distinct())
    return exits.select(F.col("path")[0].alias("node"), F.col("end").alias("next"))


def _chain_links(edges: DataFrame) -> DataFrame:
    """Return each chain `node` with its `next` node, zero-based `place` and optional `exit`.

    A `chain` is identified by its head node, and chain-level aggregates are repeated on every row.
    The smallest node of each cycle group is excluded so that a ring is broken into a chain.
    """
    is_exit = F.startswith("next", F.lit(VIRTUAL_NODE_MARKER))
    position = F.col("place")
    in_degrees = edges.where(~is_exit).groupBy(F.col("next").alias("node")).count()
    links = materialize(
        edges.where(F.col("node") != F.col("smallest"))
        .groupBy("tangle", "node")
        .agg(
            F.count_if(~is_exit).alias("onward"),
            F.max(F.when(~is_exit, F.col("next"))).alias("next"),
            F.max(F.when(is_exit, F.col("next"))).alias("exit"),
            F.bool_or(is_exit & (F.col("rank")[0] == 0)).alias("is_direct"),
        )
        .where(F.col("onward") == 1)
        .join(in_degrees.where(F.col("count") == 1), "node", "left_semi")
    )
    heads = anti_join(links, links.select(F.col("next").alias("node")), "node")
    chain_edges = semi_join(links, links.select(F.col("node").alias("next")), "next")
    positions = spread(
        heads.select("node", F.col("node").alias("label"), F.lit(0).alias("cost")),
        chain_edges.select("node", "next", F.lit(1)).toDF("source", "target", "step"),
    )
    links = links.join(
        positions.withColumnsRenamed({"label": "chain", "cost": "place"}), "node"
    )
    exit_position = F.when(F.col("exit").isNotNull(), position)
    chains = links.groupBy("chain").agg(
        F.max(position).alias("last_place"),
        F.max_by("next", position).alias("successor"),
        F.min(exit_position).alias("first_exit_place"),
        F.max_by("exit", exit_position).alias("last_exit"),
        F.bool_or("is_direct").alias("has_direct"),
    )
    long_chains = chains.where(F.col("last_place") + 1 >= MIN_CHAIN_LENGTH)
    return materialize(skew_aware_join(links, long_chains, ["chain"]))


def _virtual_node(role: str, id_col: str = "chain") -> Column:
    """Build the ID of the virtual node with the given role for a node or chain."""
    return F.concat(F.lit(f"{VIRTUAL_NODE_MARKER * 2}{role} "), id_col)


def _chain_steps(links: DataFrame) -> DataFrame:
    """Contract each chain to three nodes that are equivalent for a traversal passing through it.

    Such a traversal takes all direct exits, and falls back to the last exit if it finds nothing
    beyond the chain.
    """

    def make_edge(source: Column, target: Column, rank: int) -> Column:
        rank_array = F.array(F.lit(rank), F.lit(0)).cast("array<bigint>")
        return F.struct(
            source.alias("node"), target.alias("next"), rank_array.alias("rank")
        )

    head = F.col("chain")
    middle = _virtual_node("middle")
    tail = _virtual_node("end")
    edges = F.array(
        make_edge(
            head, F.when(F.col("has_direct"), _virtual_node("direct exits from")), 0
        ),
        make_edge(head, middle, 0),
        make_edge(middle, tail, 0),
        make_edge(
            middle,
            F.when(F.col("last_exit").isNotNull(), _virtual_node("last exit")),
            1,
        ),
        make_edge(tail, F.col("successor"), 0),
    )
    return links.where(F.col("place") == 0).select("tangle", F.inline(edges)).dropna()


def _chain_handovers(links: DataFrame, exits: DataFrame) -> DataFrame:
    """Extend the `exits` found in contracted cycle groups to the original chain nodes.

    A node with no exit before it resolves like the chain's head. Any other node gets the direct
    exits ahead of it plus the results of the traversal from the chain's tail. If that traversal
    loops back into the chain, it stops at the node itself and falls back to the last exit before it.
    """
    node = F.col("node")
    position = F.col("place")
    exit_ = F.col("exit")
    loopback_edges = links.where(position == 0).select(
        "chain",
        _virtual_node("end").alias("node"),
        _virtual_node("last exit").alias("next"),
    )
    looping_chains = loopback_edges.join(exits, ["node", "next"], "left_semi")
    looping_chains = looping_chains.select("chain", F.lit(True).alias("comes_round"))
    is_past_exit = (position > F.col("first_exit_place")).eqNullSafe(True)
    has_next = position < F.col("last_place")
    exits_ahead = _virtual_node("direct exits from", "node")
    prev_exit = _virtual_node("last exit before", "node")
    successors = [
        (node, F.when(~is_past_exit, F.col("chain"))),
        (node, F.when(is_past_exit, exits_ahead)),
        (node, F.when(is_past_exit, _virtual_node("end"))),
        (node, F.when(is_past_exit & F.col("comes_round"), prev_exit)),
        (exits_ahead, F.when(F.col("is_direct"), exit_)),
        (
            exits_ahead,
            F.when(
                has_next & F.col("has_direct"),
                _virtual_node("direct exits from", "next"),
            ),
        ),
        (
            _virtual_node("last exit before", "next"),
            F.when(has_next, F.coalesce(exit_, prev_exit)),
        ),
        (_virtual_node("last exit"), F.when(position == 0, F.col("last_exit"))),
    ]
    pairs = F.array(
        *(F.struct(src.alias("node"), dst.alias("next")) for src, dst in successors)
    )
    chain_edges = (
        skew_aware_join(links, looping_chains, ["chain"], "left")
        .select(F.inline(pairs))
        .dropna()
    )
    return exits.join(loopback_edges, ["node", "next"], "left_anti").union(chain_edges)


def _traverse_cycle_group(table: pa.Table) -> pa.Table:
    adjacency: Steps = defaultdict(list)
    for row in sorted(table.to_pylist(), key=lambda row: row["rank"]):
        adjacency[row["node"]].append((row["next"], row["rank"][0] == 0))
    edges = [
        (node, target)
        for node, out_edges in adjacency.items()
        for target, _ in out_edges
    ]
    cyclic_nodes = _behind_cycles(edges) & _behind_cycles(
        [edge[::-1] for edge in edges]
    )
    cyclic_search = _ExitSearch(adjacency, cyclic_nodes)
    acyclic_search = _ExitSearch(adjacency, set())
    rows = [
        {"node": node, "next": exit_node}
        for node in set(table["node"].filter(table["is_start"]).to_pylist())
        for exit_node in (
            cyclic_search if node in cyclic_nodes else acyclic_search
        ).ends_from(node)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({"node": pa.string(), "next": pa.string()})
    )


def _behind_cycles(edges: list[tuple[str, str]]) -> set[str]:
    """Return the nodes from which a cycle is reachable."""
    sorter = TopologicalSorter()
    for node, target in edges:
        sorter.add(node, target)
    remaining = {node for node, _ in edges}
    try:
        sorter.prepare()
    except CycleError:
        while ready := sorter.get_ready():
            remaining.difference_update(ready)
            sorter.done(*ready)
        return remaining
    return set()


class _ExitSearch:
    """Depth-first search for the first nodes that a traversal reaches outside a node set.

    An edge yields a result if and only if an exit is reachable from it without revisiting the
    current path. A reachability check therefore determines which edges a node selects, and branches
    that cannot reach a new exit are pruned.
    """

    def __init__(self, adjacency: Steps, nodes: set[str]):
        self.steps, self.within = adjacency, nodes
        self.ways_out = {
            target for node in nodes for target, _ in adjacency[node]
        } - nodes
        self.fallbacks = {
            node: {target for target, is_direct in adjacency[node] if not is_direct}
            for node in nodes
        }

    def ends_from(self, start: str) -> set[str]:
        exits, path = set(), {start: []}
        path[start] = self._taken(start, path)
        while path and not (exits and exits == self.ways_out):
            pending = next(reversed(path.values()))
            exits.update(target for target in pending if target not in self.within)
            pending[:] = [node for node in pending if node in self.within]
            if not pending or (exits and not self._leads_out(pending, path, exits)):
                path.popitem()
                continue
            # A node only falls back once its neighbours are on the path, so visit nodes with
            # unreached fallback targets last.
            node = min(
                pending, key=lambda candidate: not self.fallbacks[candidate] <= exits
            )
            pending.remove(node)
            path[node] = []
            path[node] = self._taken(node, path)
        return exits

    def _taken(self, node: str, path: Container[str]) -> list[str]:
        edges = [edge for edge in self.steps[node] if edge[0] not in path]
        direct = [target for target, is_direct in edges if is_direct]
        *preferred, last = direct, *(
            [target] for target, is_direct in edges if not is_direct
        )
        return next(
            (targets for targets in preferred if self._leads_out(targets, path, set())),
            last,
        )

    def _leads_out(
        self, start_nodes: list[str], path: Container[str], known_exits: set[str]
    ) -> bool:
        queue = list(start_nodes)
        visited = set(start_nodes)
        for node in queue:
            targets = (
                [target for target, _ in self.steps[node]]
                if node in self.within
                else [node]
            )
            if any(
                target not in self.within and target not in known_exits
                for target in targets
            ):
                return True
            queue += [
                target
                for target in targets
                if target not in visited and target not in path
            ]
            visited.update(targets)
        return False
