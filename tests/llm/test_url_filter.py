"""Tests for URL filtering. All hosts and links are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from shoptrail.llm import queries
from shoptrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    extract_host_links,
    classify_urls,
    propagate_reputation,
    create_rule_table,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import lower, read_stored_rows
from tests.shops import create_df

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, verdict string"


def reference_rule_match(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = lower(host_and_path.split("/")[0])
    path = host_and_path[len(host_and_path.split("/")[0]) :]
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_matching_rules_determine_verdict_without_python_udfs(
    spark, corpus, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    verdicts_df = queries.url_verdicts(spark, corpus)
    actual = verdicts_df.collect()
    expected = [
        (page_id, *reference_rule_match(url))
        for page_id, url in read_stored_rows(corpus, "pages", "page_id", "url")
    ]
    assert Counter((*row[:4], row.rule and row.verdict) for row in actual) == Counter(
        expected
    )
    assert {row.verdict for row in actual} <= {ALLOW, BLOCK}
    for df in [*written_dfs, verdicts_df]:
        assert not re.search(
            "Python|Arrow|Pandas|RDD|NestedLoop",
            df._jdf.queryExecution().sparkPlan().toString(),
        )


def test_extracts_distinct_links_between_hosts(spark):
    html = """<A class=x HREF = "HTTPS://B.test/p"> <a href='//c.test?q'> <a href=http://d.test> <a href="/local">
              <a href="http://a.test/self"> <link href="http://style.test"> <a data-href="http://no.test">
              <a href=//d.test>"""
    pages_df = create_df(
        spark,
        [(1, "http://a.test/", html), (2, None, html), (3, "http://e.test", None)],
        PAGES_SCHEMA,
    )
    assert_rows_equal(
        extract_host_links(pages_df),
        [("a.test", "b.test"), ("a.test", "c.test"), ("a.test", "d.test")],
    )


def test_reputation_matches_dense_linear_system_solution(spark):
    rng, num_hosts = random.Random(0), 60
    links = {
        (rng.randrange(50), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(150)
    }
    seeds = [
        ("1", ALLOW),
        ("2", ALLOW),
        ("2", ALLOW),
        ("0", BLOCK),
        ("59", BLOCK),
        (None, BLOCK),
        ("3", None),
    ]
    edges_df = create_df(
        spark, [(str(a), str(b)) for a, b in links], "source string, target string"
    )
    actual = np.zeros((2, num_hosts))
    for host, *scores in propagate_reputation(
        edges_df, create_df(spark, seeds, SEEDS_SCHEMA), damping=0.5, tolerance=1e-4
    ).collect():
        actual[:, int(host)] = scores

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for scores, matrix, seed_hosts in zip(
        actual, (adjacency, adjacency.T), ([1, 2], [0, 59])
    ):
        damped_transitions = (
            0.5 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        expected = np.linalg.solve(
            np.eye(num_hosts) - damped_transitions.T,
            np.isin(np.arange(num_hosts), seed_hosts),
        )
        assert scores == pytest.approx(expected, abs=4e-4)


def test_distrust_propagates_to_linking_hosts_unless_overridden_by_trust_or_rule(spark):
    links = {
        "good.org": ["vouched.net"],
        "vouched.net": ["casino.net"],
        "feeder.net": ["casino.net"],
        "outer.net": ["feeder.net"],
        "casino.net": ["victim.net"],
        "victim.net": [],
        "listed.net": [],
        "casino.org": [],
    }
    pages = [
        (0, f"http://{host}/", "".join(f'<a href="//{target}">' for target in targets))
        for host, targets in links.items()
    ]
    rules_df = create_rule_table(spark, [(ALLOW, "org", "/")])
    seeds_df = create_df(spark, [("Listed.net", BLOCK)], SEEDS_SCHEMA)
    verdicts_df = classify_urls(
        create_df(spark, pages, PAGES_SCHEMA),
        rules_df,
        seeds=seeds_df,
        blocked_words=["casino"],
    )
    blocked_hosts = {row.host for row in verdicts_df.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"casino.net", "feeder.net", "outer.net", "listed.net"}


def test_handles_tied_rules_null_fields_and_empty_rule_table(spark):
    pages_df = create_df(
        spark, [(1, "x://a.test/p", None), (2, "x://b.test", None)], PAGES_SCHEMA
    )
    tied_rules = [(ALLOW, "a.test", "/"), (BLOCK, "A.test", "/")]
    rules_df = create_rule_table(
        spark,
        [
            *tied_rules,
            (BLOCK, "b.test", None),
            (None, "a.test", "/p"),
            (ALLOW, None, ""),
        ],
    )
    assert_rows_equal(
        classify_urls(pages_df, rules_df).select("rule", "verdict"),
        [("a.test/", BLOCK), ("b.test", BLOCK)],
    )
    assert_rows_equal(
        classify_urls(pages_df, create_rule_table(spark, [])).select("rule", "verdict"),
        [(None, ALLOW)] * 2,
    )
