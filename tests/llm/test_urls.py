"""Tests for URL rule matching against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from gpumeter.llm import urls
from gpumeter.llm.urls import ALLOW, BLOCK, Rule, classify_urls, create_rule_table
from tests.builders import collect_sorted
from tests.llm.corpora import sort_nulls_first, table, with_conflicting_columns


def make_url_df(spark, url_strings):
    return table(spark, zip(url_strings), "url string")


def test_url_parsing_and_rule_precedence(spark):
    rules = [
        Rule(BLOCK, "NET"),
        *[Rule(ALLOW, "example.net", "/en/")] * 2,
        Rule(None, "org"),
    ]
    rules += [
        Rule(BLOCK, "a.io", "/ad"),
        Rule(ALLOW, "a.io", "/ad"),
        Rule(BLOCK, "b.io", None),
    ]
    expected = [
        (None, "", "", None, ALLOW),
        ("example.net/x", "", "", None, ALLOW),
        ("http://example.net", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("http://myexample.net/en/#/x", "myexample.net", "/en/", "net/", BLOCK),
        *[
            (
                "s://É.Example.NET/en/X?x://y",
                "É.example.net",
                "/en/X",
                "example.net/en/",
                ALLOW,
            )
        ]
        * 2,
        (
            "http://x.a.io/ads\n" + "y" * 99_999,
            "x.a.io",
            "/ads\n" + "y" * 99_999,
            "a.io/ad",
            BLOCK,
        ),
        ("http://b.io?/", "b.io", "", "b.io", BLOCK),
        ("http://c.org/", "c.org", "/", None, ALLOW),
    ]
    input_df = with_conflicting_columns(
        make_url_df(spark, [row[0] for row in expected])
    )
    result_df = classify_urls(input_df, create_rule_table(spark, rules))
    assert collect_sorted(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_nulls_first(expected)
    assert result_df.columns == input_df.columns


@pytest.mark.parametrize(("prefix_bytes", "broadcast_limit"), [(4, 1 << 20), (1, 0)])
def test_verdicts_match_brute_force(spark, monkeypatch, prefix_bytes, broadcast_limit):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(4)

    def make_host_and_path(depth):
        labels = [
            *rng.choices(["a", "b", "ab", ""], k=rng.randrange(depth)),
            rng.choice("abc"),
        ]
        return ".".join(labels), "/" + "".join(
            rng.choices("x/.", k=rng.randrange(depth))
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *make_host_and_path(4)) for _ in range(150)
    ]
    url_parts = [make_host_and_path(7) for _ in range(1000)] + [("b.a", "/x/")] * 500
    expected = []
    for host, path in url_parts:
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        candidates = [
            (len(r.host + r.path), len(r.host), r.verdict, r.host + r.path)
            for r in matching_rules
        ]
        expected.append((host, path, *max(candidates, default=(0, 0, "ask", None))[2:]))
    input_df = make_url_df(spark, [f"http://{host}{path}" for host, path in url_parts])
    result_df = classify_urls(
        input_df,
        create_rule_table(spark, rules),
        default="ask",
        prefix_bytes=prefix_bytes,
    )
    assert collect_sorted(
        result_df, "host", "path", "verdict", "rule"
    ) == sort_nulls_first(expected)


def test_handles_empty_url_and_rule_tables(spark):
    assert classify_urls(
        make_url_df(spark, []), create_rule_table(spark, [Rule(BLOCK, "net")])
    ).isEmpty()
    unmatched_df = classify_urls(
        make_url_df(spark, ["http://a.net/"]), create_rule_table(spark, [])
    )
    assert collect_sorted(unmatched_df, "rule", "verdict") == [(None, ALLOW)]
