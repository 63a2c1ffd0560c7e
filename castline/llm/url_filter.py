"""URL filtering with allow and block rules, falling back to link graph scores when no rule matches.

Reputable sites rarely link to spam. Trust therefore propagates from allowed hosts along their links, as personalised
PageRank (Gyöngyi, Garcia-Molina and Pedersen, "Combating web spam with TrustRank", 2004), and distrust propagates
backward from blocked hosts to their referrers (Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006).

Page HTML is read once and never shuffled; the iteration runs on distinct host pairs. Only built-in Spark functions
are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castline.llm.expressions import ascii_lower, matches, with_columns_evaluated_once
from castline.operators.combining import union_all
from castline.operators.graphs import adjacency, with_edge_weights
from castline.operators.skew import salted_join
from castline.sources.scratch import Workspace, materialize, materialize_with_metrics

# Group 1 captures an absolute link's URL from `//` onward. Comments, scripts and `nofollow` links are skipped because
# they are not endorsements.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\srel\s*=\s*["']?[\w ]*nofollow)[^<>]*?\shref\s*=\s*["']?\s*(?:https?:)?(//[^\s"'<>]+))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host and all its subdomains by `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Trust and distrust propagation settings. Hosts are seeded with the fraction of their URLs allowed or blocked."""

    damping: float = 0.85
    tolerance: float = 1e-4
    """Iteration stops once the residual score falls to this fraction of the total seed score."""

    threshold: float = 1 / 3
    """A host is blocked if its distrust exceeds its trust by at least this much. A fully blocked host is seeded with 1."""


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse each `url` into `host`, `path` and `site` (the host without userinfo or port) and add the matching `rule`."""
    url_pattern = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    parsed_df = with_columns_evaluated_once(
        urls,
        host=ascii_lower(F.regexp_extract(url, url_pattern, 1)),
        path=F.regexp_extract(url, url_pattern, 2),
    )
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    match_exprs = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules_by_priority
    ]
    null_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return parsed_df.withColumns(
        {
            "site": F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", ""),
            "rule": F.coalesce(*match_exprs, null_rule),
        }
    )


def _count_site_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Count seen, allowed and blocked URLs per `site` and referrer (`linker`, which is null for the site's own pages)."""
    parsed_df = _with_matching_rule(
        pages.select(
            "url", F.array_remove(matches("html", _LINK_PATTERN, 1), "").alias("links")
        ),
        [],
    )
    urls = parsed_df.selectExpr(
        "inline(array_append(transform(links, link -> named_struct('linker', site, 'url', concat(':', link))), "
        "named_struct('linker', string(NULL), 'url', url)))"
    )
    return (
        _with_matching_rule(urls, rules)
        .filter("site <> '' AND (linker IS NULL OR linker NOT IN ('', site))")
        .groupBy("linker", "site")
        .agg(
            F.expr("count(*) AS seen"),
            F.expr("count_if(rule.verdict = 'allow') AS allowed"),
            F.expr("count_if(rule.verdict = 'block') AS blocked"),
        )
    )


def _seed_score(count_col: str) -> Column:
    """Return the fraction of a site's pages counted in `count_col`, or of its inbound links if it has no pages."""
    page_fraction = f"sum({count_col}) FILTER (WHERE linker IS NULL) / sum(seen) FILTER (WHERE linker IS NULL)"
    return F.expr(f"coalesce({page_fraction}, sum({count_col}) / sum(seen))")


def propagate_trust(
    seeds: DataFrame, links: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Propagate seed scores over distinct (`source`, `target`) links and return a materialized table.

    Both `seeds` and the result have the columns `node`, `trust` and `distrust`. Each node distributes a `damping`
    fraction of its trust evenly over its outbound links, and of its distrust over its inbound links. Each total is
    proportional to the PageRank personalised to its seeds. Only residual scores are propagated and written, so parts of
    the graph that are unreachable from the seeds add no cost.
    """
    if not 0 <= config.damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    score_cols = ("trust", "distrust")
    total_exprs = {name: f"coalesce(sum({name}), 0D)" for name in score_cols}
    forward_edges = with_edge_weights(links).selectExpr(
        "source", "target", "share AS trust_share", "0D AS distrust_share"
    )
    reverse_edges = with_edge_weights(
        links.selectExpr("target AS source", "source AS target")
    )
    contribution_exprs = [
        f"{config.damping!r}D * {name}_share * {name} AS {name}" for name in score_cols
    ]

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(*(F.sum(name).alias(name) for name in score_cols))

    with adjacency(
        forward_edges.union(reverse_edges.selectExpr("source", "target", "0D", "share"))
    ) as graph, Workspace() as workspace:
        delta_df, seed_totals = materialize_with_metrics(
            seeds.select("node", *score_cols).filter("trust + distrust > 0"),
            **total_exprs,
        )
        deltas, residuals = [workspace.adopt(delta_df)], seed_totals
        while any(
            residuals[name] > config.tolerance * seed_totals[name]
            for name in score_cols
        ):
            contributions = (
                graph.send(deltas[-1])
                .selectExpr("target AS node", *contribution_exprs)
                .filter("trust + distrust > 0")
            )
            delta_df, residuals = materialize_with_metrics(
                sum_by_node(contributions), **total_exprs
            )
            deltas.append(workspace.adopt(delta_df))
        # Round away floating-point differences caused by summation order, so that verdicts are reproducible.
        return materialize(
            sum_by_node(union_all(deltas)).select(
                "node", *(F.round(name, 9).alias(name) for name in score_cols)
            )
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each (`page_id`, `url`, `html`) row as allowed or blocked, including duplicates and null IDs.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the host's `trust` and `distrust`. The longest matching rule
    takes precedence, and block rules win ties. If no rule matches, `config.threshold` determines the verdict.

    A URL that is null or lacks `://` has an empty host and path and is allowed. Hosts with no distrust are also allowed.
    Null HTML has no links, and HTML is never truncated. Links between the same two hosts are deduplicated. Empty input
    produces an empty result.
    """
    with Workspace() as workspace:
        url_counts = workspace.table(_count_site_urls(pages, rules))
        seeds = url_counts.groupBy(F.col("site").alias("node")).agg(
            _seed_score("allowed").alias("trust"),
            _seed_score("blocked").alias("distrust"),
        )
        links = url_counts.dropna(subset="linker").selectExpr(
            "linker AS source", "site AS target"
        )
        scores = propagate_trust(seeds, links, config).withColumnRenamed("node", "site")
    pages_with_rules = _with_matching_rule(pages.select("page_id", "url"), rules).drop(
        "url"
    )
    graph_verdict = f"if(distrust - trust >= {config.threshold!r}D, 'block', 'allow')"
    return (
        salted_join(pages_with_rules, scores, "site", "left")
        .fillna(0.0, ["trust", "distrust"])
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule.name AS rule",
            f"coalesce(rule.verdict, {graph_verdict}) AS verdict",
            "trust",
            "distrust",
        )
    )
