"""Graph algorithms implemented as iterative joins over an edge list with `source` and `target` columns.

Each iteration is checkpointed to shared storage, so losing an executor costs at most one iteration. A checkpoint is
deleted once the next one is written. Incoming messages use partial aggregation and outgoing messages use salted
joins, so the edges of a high-degree node never end up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.operators.combining import union_all
from castline.operators.skew import SaltPlan, KeyAggregates
from castline.session import shuffle_partitions
from castline.sources.scratch import (
    Workspace,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    release,
)

# BFS compacts the visited nodes into one table at this hop interval to keep query plans small.
_HOPS_PER_REWRITE = 16


@dataclass(frozen=True)
class Adjacency:
    """Edges pre-partitioned by `source`, so each iteration shuffles only node values, not edges."""

    edges: DataFrame
    hubs: SaltPlan

    def send(self, node_values: DataFrame) -> DataFrame:
        """Return the outgoing edges of each `node` in `node_values`, joined with that node's other columns."""
        return self.edges.join(
            self.hubs.copy(node_values.withColumnRenamed("node", "source")),
            self.hubs.columns,
        )


@contextmanager
def adjacency(edges: DataFrame) -> Iterator[Adjacency]:
    """Salt, partition and cache edges for reuse across iterations."""
    with Workspace() as workspace:
        edges = workspace.table(edges)
        salt_plan = SaltPlan.of(edges, "source")
        salted = salt_plan.deal(edges).repartition(
            shuffle_partitions(edges.sparkSession), *salt_plan.columns
        )
        # Caching is enough here: lost partitions are recomputed from the materialized table.
        cached = salted.sortWithinPartitions(salt_plan.columns).persist()
        try:
            yield Adjacency(cached, salt_plan)
        finally:
            cached.unpersist()


def with_edge_weights(edges: DataFrame) -> DataFrame:
    """Add the edge weight `share`, equal to 1 / out-degree of the source node."""
    return (
        KeyAggregates.of(edges, "source", "degree")
        .attach(edges)
        .withColumn("share", F.expr("1D / degree"))
        .drop("degree")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each `node` and its PageRank `score` after exactly `iterations` iterations from uniform scores.

    Edges must be distinct. A score is a common base score plus `damping` times the node's incoming contributions.
    The base is chosen so that scores sum to 1, which also redistributes the score of dangling nodes. Only the
    contributions are iterated, so nodes with no incoming edges (usually the vast majority) and their outgoing
    edges are excluded from the loop.
    """
    num_nodes = max(nodes.count(), 1)
    with Workspace() as workspace:
        weighted_edges = workspace.table(with_edge_weights(workspace.table(edges)))
        in_weights = materialize(
            weighted_edges.groupBy("target")
            .agg(F.expr("sum(share) AS share"))
            .toDF("node", "share")
        )

        base_score, received = 1 / num_nodes, in_weights.selectExpr(
            "node", "0D AS received"
        )
        with adjacency(
            weighted_edges.join(
                in_weights.selectExpr("node AS source"), "source", "left_semi"
            )
        ) as graph:
            for _ in range(iterations):
                previous = received
                messages = graph.send(previous).selectExpr(
                    "target AS node", f"share * received * {damping!r}D AS gift"
                )
                contributions = in_weights.selectExpr(
                    "node", f"share * {base_score!r}D AS gift"
                ).union(messages)
                received, metrics = materialize_with_metrics(
                    contributions.groupBy("node").agg(F.expr("sum(gift) AS received")),
                    total="coalesce(sum(received), 0D)",
                )
                release(previous)
                base_score = (1 - damping * metrics["total"]) / num_nodes
    score_sql = f"{base_score!r}D + {damping!r}D * coalesce(received, 0D) AS score"
    return nodes.join(received, "node", "left").selectExpr("node", score_sql)


def _to_undirected_edges(links: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return links.filter("source <> target").selectExpr(*endpoints).distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-isolated `node` to the `root` of its connected component.

    Each node is merged into its neighbour with the lowest random rank, shrinking the graph by a constant factor.
    The number of iterations is therefore logarithmic even for a long chain (randomised contraction; Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). Ranks are reused for two iterations,
    which is enough to contract a star of any size.
    """
    with Workspace() as workspace:
        active_edges, edge_count = workspace.counted(
            edges.filter("source <> target").select("source", "target")
        )
        contractions = []
        while edge_count:
            source_rank, target_rank = (
                f"xxhash64({len(contractions) // 2}, {endpoint})"
                for endpoint in ("source", "target")
            )
            min_neighbours = KeyAggregates.of(
                _symmetrize_edges(active_edges),
                "source",
                "degree",
                target=f"min_by(target, {target_rank})",
            )
            leader_sql = f"if({target_rank} < {source_rank}, target, source) AS leader"
            leaders = workspace.adopt(min_neighbours.table).selectExpr(
                "source AS node", leader_sql
            )
            contracted = previous = active_edges
            for endpoint in ("source", "target"):
                contracted = min_neighbours.lanes.on(endpoint).join(
                    contracted, leaders.withColumnRenamed("node", endpoint)
                )
                contracted = contracted.drop(endpoint).withColumnRenamed(
                    "leader", endpoint
                )
            active_edges, edge_count = workspace.counted(
                _to_undirected_edges(contracted)
            )
            release(previous)
            contractions.append((leaders, min_neighbours.lanes.on("leader")))

        roots = (
            active_edges.toDF("node", "root")
            if not contractions
            else contractions.pop()[0].toDF("node", "root")
        )
        for leaders, salt_plan in reversed(contractions):
            joined = salt_plan.join(
                leaders, roots.withColumnRenamed("node", "leader"), "left"
            )
            roots = joined.selectExpr("node", "coalesce(root, leader) AS root")
        return materialize(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component` (the minimum node ID) and the component's `size`."""
    roots = find_component_roots(edges)
    return (
        KeyAggregates.of(roots, "root", "size", component="min(node)")
        .attach(roots)
        .select("node", "component", "size")
    )


def breadth_first_search(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `starts`, with `hops` and `via` (its lowest shortest-path predecessor)."""
    frontier, frontier_size = materialize_counted(
        starts.distinct().selectExpr("node", "0 AS hops", "bigint(NULL) AS via")
    )
    visited_dfs = [frontier]
    with adjacency(edges.distinct()) as graph:
        for hops in count(1):
            visited = union_all(visited_dfs)
            if not frontier_size:
                return visited
            neighbours = (
                graph.send(frontier.select("node"))
                .groupBy("target")
                .agg(F.expr("min(source) AS via"))
            )
            frontier, frontier_size = materialize_counted(
                neighbours.selectExpr("target AS node", f"{hops} AS hops", "via").join(
                    visited, "node", "left_anti"
                )
            )
            if hops % _HOPS_PER_REWRITE == 0:
                compacted = materialize(visited)
                release(*visited_dfs)
                visited_dfs = [compacted]
            visited_dfs.append(frontier)


def find_bipartite_core(
    pairs: DataFrame, left: str, right: str, min_degree: int
) -> DataFrame:
    """Find the k-core of a bipartite graph: the largest subgraph where every degree is at least `min_degree`.

    Pairs must be distinct. Returns `side` (the node's column name), `node` and `degree` within the core. Nodes below
    the threshold are pruned iteratively, and each iteration subtracts only the edges of newly pruned nodes.
    """
    edges = pairs.selectExpr(
        f"stack(2, true, {left}, {right}, false, {right}, {left}) AS (from_left, source, target)"
    )
    key_cols = ["node", "is_left"]
    below_min_degree = f"degree < {min_degree:d}"
    with adjacency(edges) as graph:
        initial_degrees = (
            graph.edges.groupBy("source", "from_left").count().toDF(*key_cols, "degree")
        )
        degrees, num_to_prune = materialize_counted(initial_degrees, below_min_degree)
        while num_to_prune:
            previous = degrees
            pruned_edges = graph.send(
                previous.filter(below_min_degree).select(key_cols)
            ).filter("is_left = from_left")
            # Drop already pruned nodes (only negative deltas) and zero-degree nodes (no neighbours left to update).
            updated = (
                previous.filter(f"NOT {below_min_degree}")
                .union(pruned_edges.selectExpr("target", "NOT is_left", "-1L"))
                .groupBy(key_cols)
                .agg(F.expr("sum(degree) AS degree"))
                .filter("degree > 0")
            )
            degrees, num_to_prune = materialize_counted(updated, below_min_degree)
            release(previous)
    return degrees.selectExpr(
        f"if(is_left, '{left}', '{right}') AS side", "node", "degree"
    )
