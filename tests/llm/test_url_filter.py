"""Test URL rules on hand-computed cases, and trust propagation against the exact solution. All sites are fictional."""

from random import Random

import numpy as np
import pytest

from castline.llm.queries import URL_RULES, url_verdicts
from castline.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    classify_urls,
    propagate_trust,
)
from castline.operators import skew
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, frame, read_stored_rows


def pages(spark, rows):
    return with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/A?x=/fr/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://wwww.example.com/en/1": (
            "wwww.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://bare.com?to=http://net/es/": ("bare.com", "", None, "allow"),
        "x://net/es/\nb": ("net", "/es/\nb", "net/es/", "block"),
        "://É.NET/fr/://x": ("É.net", "/fr/://x", "net/fr/", "block"),
        "http://port.net:80/fr/": ("port.net:80", "/fr/", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(cases)),
        (None, "", "<a " * 50_000),
        (None, "", ""),
    ]
    result_df = classify_urls(pages(spark, rows), URL_RULES).drop("trust", "distrust")
    assert to_multiset(result_df) == to_multiset(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )


def test_distrust_propagates_to_linking_hosts_and_is_offset_by_trust(spread, native):
    html_by_host = {
        "spam.test": '<a href="http://victim.test/">',
        "victim.test": '<a href="/about">',
        "farm.test": "<A class=x\nHREF = 'HTTPS://me@SPAM.test:8080/buy'>" * 3,
        "feeder.test": "<a href=//farm.test>",
        "good.test": '<a href="https://press.test/">',
        "press.test": '<a href="https://uncrawled.scam.test/story">',
        "careful.test": '<a rel="ugc nofollow" href="//spam.test/"><!-- <a href="//spam.test/"> -->'
        '<script>"<a href=//spam.test/>"</script><abbr href="//spam.test/">',
    }
    rules = [
        UrlRule("block", "spam.test"),
        UrlRule("block", "scam.test"),
        UrlRule("allow", "good.test"),
    ]
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    assert to_multiset(
        classify_urls(pages(spread, rows), rules).select(
            "host", "verdict", "trust", "distrust"
        )
    ) == to_multiset(
        [
            ("spam.test", "block", 0.0, 1.0),
            ("victim.test", "allow", 0.0, 0.0),
            ("farm.test", "block", 0.0, 0.85),
            ("feeder.test", "block", 0.0, 0.85**2),
            ("good.test", "allow", 1.0, 0.85**2),
            ("press.test", "allow", 0.85, 0.85),
            ("careful.test", "allow", 0.0, 0.0),
        ]
    )


def test_scores_match_exact_pagerank_solution(spark, monkeypatch):
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 5)
    rng = Random(1)
    config = PropagationConfig(damping=0.4, tolerance=1e-4)
    links = {tuple(rng.sample(range(30), 2)) for _ in range(50)} | {
        (node, 0) for node in range(1, 25)
    }
    seeds = np.zeros((30, 2))
    adjacency = np.zeros((30, 30))
    seeds[[1, 2, 0, 2], [0, 0, 1, 1]] = 1, 0.5, 1, 0.5
    adjacency[*zip(*links, strict=True)] = 1
    scores_df = propagate_trust(
        spark.createDataFrame(
            [(node, *seeds[node].tolist()) for node in range(3)],
            ["node", "trust", "distrust"],
        ),
        frame(spark, "source bigint, target bigint", links),
        config,
    )
    actual = np.zeros((30, 2))
    for node, *values in scores_df.collect():
        actual[node] = values
    for score_index, edges in enumerate((adjacency, adjacency.T)):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        assert actual[:, score_index] == pytest.approx(
            np.linalg.solve(
                np.eye(30) - 0.4 * transition_matrix.T, seeds[:, score_index]
            ),
            abs=2e-4,
        )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), []).isEmpty()


def test_query_classifies_every_sample_page(spark, sample_dir):
    rows_by_id = {row.page_id: row for row in url_verdicts(spark, sample_dir).collect()}
    for page in read_stored_rows(sample_dir, "pages"):
        row = rows_by_id.pop(page.page_id)
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        assert f"://{row.host}{row.path}" in page.url and row.verdict in (
            "allow",
            "block",
        )
        if matching_rules:
            verdict, host, path = max(
                matching_rules, key=lambda rule: len(rule.host + rule.path)
            )
            assert (row.rule, row.verdict) == (host + path, verdict)
        else:
            assert row.rule is None
    assert not rows_by_id
