"""Community detection for overlapping sets, using label propagation on the bipartite set-member graph.

Each iteration materializes two tables: the label weights per member, then the best label per set. A set reads only
each member's top labels, so a member that belongs to every set causes no pairwise explosion. Each set tracks the
`margin` by which its best label leads after allowing for unread labels, and only sets without a positive margin read
further. Once few labels change, updates become incremental: only sets whose margin may have been exhausted are
re-evaluated, and weights are computed only for their members. The result is the same as counting every vote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castline.operators.graphs import Adjacency, adjacency
from castline.operators.ranking import top_per_group
from castline.operators.skew import KeyAggregates
from castline.sources.scratch import (
    Workspace,
    materialize_counted,
    materialize_with_metrics,
    release,
)

# Initial number of labels read per member, and the growth factor applied while an unread label could still win.
_FIRST_LABELS, _DEEPER = 32, 8

# Minimum number of unchanged sets, in total and per changed set, for incremental updates to be worthwhile.
_RESTING_SETS, _RESTING_PER_MOVED = 10_000, 2

# Votes are scaled to integers so that their sums are deterministic.
_VOTE_SCALE = 10**8

# Share of sets, in tenths, that may change label per iteration. Updating all at once could oscillate forever.
_MOVING_TENTHS = 7

_SET_COLUMNS = ["node", "label", "echo"]
_VOTE_RESULT_COLUMNS = [*_SET_COLUMNS, "best", "margin", "is_open"]


@dataclass(frozen=True)
class _MembershipGraph:
    """Set-member edges in both directions, each weighted by its set's `vote`."""

    to_members: Adjacency
    to_sets: Adjacency

    def weights(self, sets: DataFrame) -> DataFrame:
        """Return each member as `node`, with the total `weight` of each `label` among its sets."""
        votes = self.to_members.send(sets.select("node", "label")).groupBy(
            F.expr("target AS node"), "label"
        )
        return votes.agg(F.expr("sum(vote) AS weight"))

    def to_some(self, sets: DataFrame) -> Adjacency:
        """Return the member-to-set edges restricted to `sets`."""
        edges = self.to_members.send(sets.select("node")).selectExpr(
            "target AS source", "source AS target"
        )
        return Adjacency(self.to_sets.hubs.deal(edges), self.to_sets.hubs)

    def weights_along(self, edges: Adjacency, sets: DataFrame) -> DataFrame:
        """Compute `weights` only for the members that are source nodes of `edges`."""
        votes = self.to_sets.send(_get_source_nodes(edges)).selectExpr(
            "source AS member", "target AS node", "vote"
        )
        labelled_votes = self.to_members.hubs.on("node").join(
            votes, sets.select("node", "label")
        )
        return labelled_votes.groupBy(F.expr("member AS node"), "label").agg(
            F.expr("sum(vote) AS weight")
        )

    def worn(self, sets: DataFrame) -> DataFrame:
        """Reduce `margin` to its lower bound after the latest label changes. `is_due` flags sets to re-evaluate."""
        by_target = F.expr("target AS node")
        changed_votes = self.to_members.send(sets.filter("has_moved").select("node"))
        member_drift = changed_votes.groupBy(by_target).agg(
            F.expr("sum(vote) AS drift")
        )
        set_drift = (
            self.to_sets.send(member_drift)
            .groupBy(by_target)
            .agg(F.expr("sum(drift) AS drift"))
        )
        # Exclude the set's own vote. Other changed votes count twice: they can leave the best label and boost another.
        return (
            sets.join(set_drift, "node", "left")
            .withColumn("drift", F.expr("coalesce(drift, 0) - if(has_moved, echo, 0)"))
            .withColumn("margin", F.expr("margin - 2 * drift"))
            .withColumn("is_due", F.expr("drift > 0 AND margin <= 0"))
        )


def _get_source_nodes(edges: Adjacency) -> DataFrame:
    """Return the distinct source nodes of `edges` as `node`."""
    return edges.edges.selectExpr("source AS node").distinct()


def _written(edges: Adjacency, work: Workspace) -> Adjacency:
    return Adjacency(work.table(edges.edges), edges.hubs)


def _is_small_subset(subset_size: int, total: int) -> bool:
    """Return whether the subset is small enough to be worth processing separately."""
    return total - subset_size >= max(_RESTING_SETS, _RESTING_PER_MOVED * subset_size)


def _get_top_member_labels(
    weights: DataFrame, edges: Adjacency, depth: int
) -> DataFrame:
    """Return each member's top `depth` labels for each of its sets, plus the next as an upper bound on the rest."""
    ranked = top_per_group(weights, ["node"], [F.desc("weight"), "label"], depth + 1)
    return edges.send(ranked).selectExpr(
        "source", "target AS node", "label", "weight", "place"
    )


def _first_answers(
    asking: DataFrame, weights: DataFrame, edges: Adjacency
) -> DataFrame:
    """Estimate each set's `best` label and `margin` from its members' top labels. `is_open` flags unresolved sets."""
    # Upper bounds on the unread labels are summed under a null label.
    top_labels = _get_top_member_labels(weights, edges, _FIRST_LABELS).selectExpr(
        "node",
        f"if(place <= {_FIRST_LABELS}, label, NULL) AS label",
        "-weight AS rank",
        "bigint(NULL) AS echo",
    )
    scores = (
        top_labels.union(asking.selectExpr("node", "label", "echo", "echo"))
        .groupBy("node", "label")
        .agg(F.expr("sum(rank) AS rank"), F.expr("max(echo) AS echo"))
        .selectExpr("*", "echo IS NULL AS is_other", "label IS NULL AS is_bound")
    )
    # Each set needs only four rows: the upper bound, its current label and the top two other labels.
    ranking_sql = "sort_array(collect_list(struct(rank, is_other, label)) FILTER (WHERE NOT is_bound)) AS standings"
    return (
        top_per_group(
            scores, ["node"], [F.desc("is_bound"), "is_other", "rank", "label"], 4
        )
        .groupBy("node")
        .agg(
            F.expr("max(label) FILTER (WHERE NOT is_other) AS label"),
            F.expr("max(echo) AS echo"),
            F.expr("-coalesce(min(rank) FILTER (WHERE is_bound), 0) AS slack"),
            F.expr(ranking_sql),
        )
        .withColumn(
            "margin",
            F.expr("least(get(standings, 1).rank, 0) - slack - standings[0].rank"),
        )
        .selectExpr(
            *_SET_COLUMNS,
            "standings[0].label AS best",
            "margin",
            "slack > 0 AND margin <= 0 AS is_open",
        )
    )


def _tally_candidate_votes(
    asking: DataFrame,
    weights: DataFrame,
    edges: Adjacency,
    graph: _MembershipGraph,
    depth: int,
    work: Workspace,
) -> DataFrame:
    """Select each set's `best` label by exact vote total, from the top `depth` labels of each of its members.

    `is_open` indicates whether a label outside those candidates could still win.
    """
    salt_plan = graph.to_members.hubs.on("node")
    top_labels = work.table(_get_top_member_labels(weights, edges, depth))
    cutoffs = top_labels.filter(f"place > {depth}").selectExpr(
        "source", "node", "label AS next", "weight AS rest"
    )
    scores = work.table(
        top_labels.filter(f"place <= {depth}")
        .selectExpr("node", "label", "-weight AS rank", "true AS is_other")
        .union(asking.selectExpr("node", "label", "echo", "false"))
        .groupBy("node", "label")
        .agg(F.expr("sum(rank) AS rank"), F.expr("min(is_other) AS is_other"))
    )
    bounds = work.table(
        scores.unionByName(cutoffs, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.expr("min(rank) AS lead"),
            F.expr("sum(rest) AS slack"),
            F.expr("max(next) AS first_tie"),
        )
    )
    candidates = (
        salt_plan.join(scores, bounds)
        .filter("rank - coalesce(slack, 0) <= lead")
        .select(scores.columns)
    )
    uncounted_votes = graph.to_sets.hubs.join(
        salt_plan.join(cutoffs, candidates),
        weights.withColumnRenamed("node", "source"),
        also=["label"],
    ).filter("weight < rest OR weight = rest AND label >= next")
    winners = (
        candidates.union(
            uncounted_votes.selectExpr("node", "label", "-weight", "is_other")
        )
        .groupBy("node", "label", "is_other")
        .agg(F.expr("sum(rank) AS rank"))
        .groupBy("node")
        .agg(F.expr("min(struct(rank, is_other, label)) AS winner"))
    )
    unresolved_sql = "slack IS NOT NULL AND named_struct('rank', -slack, 'is_other', true, 'label', first_tie) < winner"
    return (
        asking.select(_SET_COLUMNS)
        .join(winners, "node")
        .join(bounds, "node")
        .selectExpr(
            *_SET_COLUMNS,
            "winner.label AS best",
            "0L AS margin",
            f"{unresolved_sql} AS is_open",
        )
    )


def _find_best_labels(
    sets: DataFrame, graph: _MembershipGraph, incremental: bool
) -> tuple[DataFrame, int]:
    """Return the materialized sets with their `best` label, and the number whose current label differs from it."""
    with Workspace() as work:
        if incremental:
            adjusted_sets = work.table(graph.worn(sets))
            active_sets = adjusted_sets.filter("is_due")
            stable_sets = adjusted_sets.filter("NOT is_due")
            edges = _written(graph.to_some(active_sets), work)
            weights = work.table(graph.weights_along(edges, sets))
            results = _first_answers(active_sets, weights, edges).union(
                stable_sets.select(_VOTE_RESULT_COLUMNS)
            )
        else:
            weights = work.table(graph.weights(sets))
            results = _first_answers(sets, weights, graph.to_sets)
        depth = _FIRST_LABELS
        while True:
            results, metrics = materialize_with_metrics(
                results,
                total="count(*)",
                open="count_if(is_open)",
                restless="count_if(best <> label)",
            )
            if not metrics["open"]:
                return results, metrics["restless"]
            resolved, unresolved = work.adopt(results).filter(
                "NOT is_open"
            ), results.filter("is_open")
            edges = graph.to_some(unresolved)
            if not incremental and _is_small_subset(metrics["open"], metrics["total"]):
                edges = _written(edges, work)
                weights = work.table(
                    edges.hubs.on("node").join(
                        weights, _get_source_nodes(edges), "left_semi"
                    )
                )
            results, depth = (
                resolved.union(
                    _tally_candidate_votes(
                        unresolved, weights, edges, graph, depth, work
                    )
                ),
                depth * _DEEPER,
            )


def propagate_labels(
    memberships: DataFrame, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Return each set as `node` with its community `label`, and whether the labels converged.

    The (`set_id`, `member`) pairs must be distinct. Each member averages the votes of its sets, with larger sets
    weighted less. A set adopts the label with the highest total weight among its members, excluding its own
    contribution (`echo`). Sets that share no members are omitted.
    """
    with Workspace() as work:
        set_sizes = KeyAggregates.of(memberships, "set_id", "size")
        member_degrees = KeyAggregates.of(memberships, "member", "spread", "spread > 1")
        work.adopt(set_sizes.table)
        work.adopt(member_degrees.table)
        edges = work.table(
            member_degrees.attach(set_sizes.attach(memberships)).selectExpr(
                "set_id AS source",
                "member AS target",
                f"ceil({_VOTE_SCALE} / sqrt(size) / (spread - 1)) AS vote",
            )
        )
        self_votes = edges.groupBy("source").agg(F.expr("sum(vote) AS echo"))
        results, total = materialize_counted(
            self_votes.selectExpr("source AS node", "source AS label", "echo")
        )
        sets, n_unstable = results, total
        with adjacency(edges) as to_members, adjacency(
            edges.toDF("target", "source", "vote")
        ) as to_sets:
            for iteration in range(max_iterations):
                if not n_unstable:
                    break
                previous_results, incremental = results, _is_small_subset(
                    n_unstable, total
                )
                results, n_unstable = _find_best_labels(
                    sets, _MembershipGraph(to_members, to_sets), incremental
                )
                release(previous_results)
                relabel = F.expr(
                    f"best <> label AND pmod(xxhash64({iteration}, node), 10) < {_MOVING_TENTHS}"
                )
                sets = results.withColumn("has_moved", relabel).withColumn(
                    "label", F.expr("if(has_moved, best, label)")
                )
    return sets.select("node", "label"), not n_unstable
