"""Tests for URL rules and block propagation through redirects and canonical links.

All URLs are synthetic.
"""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import queries, sql, urls
from staylens.llm.url_filter import extract_aliases, apply_url_rules
from staylens.sources import lookup
from tests.llm.corpus import pages, with_clashing_columns
from tests.support import table

RULE_SCHEMA = {"verdict": "string", "host": "string", "path": "string"}
REDIRECT_SCHEMA = {"url": "string", "target": "string"}


def make_canonical_link_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_query_matches_same_rules_as_sql(spark, sample_dir, natively):
    connection = duckdb.connect()
    connection.register(
        "pages", queries.read_table(spark, sample_dir, "pages").toArrow()
    )
    connection.register(
        "rules", pa.table(list(zip(*queries.URL_RULES)), names=list(RULE_SCHEMA))
    )
    actual = sorted(natively(queries.url_verdicts(spark, sample_dir)))
    assert [row[:4] for row in actual] == sorted(
        connection.sql(sql.LONGEST_URL_RULE).fetchall()
    )
    verdicts = {host + path: verdict for verdict, host, path in queries.URL_RULES}
    assert all(row[4] == verdicts.get(row[3], "allow") for row in actual)


@pytest.mark.parametrize("broadcast_bytes", [-1, lookup.BROADCAST_BYTES])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, natively, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rules_df = table(
        spark, RULE_SCHEMA, [("block", "bad.test", "/"), ("allow", "good.test", "/")]
    )
    hops = [(f"http://hop{n}.test/", f"https://hop{n + 1}.test") for n in range(6)]
    redirects_df = table(
        spark, REDIRECT_SCHEMA, [*hops, ("http://hop6.test", "http://www.bad.test/x")]
    )
    cases = [
        ("http://hop0.test/?utm_source=feed#top", None, "block"),
        ("http://mirror.test/a", make_canonical_link_html("//hop3.test:443"), "block"),
        (
            "http://mirror.test/b/c",
            "<META content='0; URL=../a' http-equiv=Refresh>",
            "block",
        ),
        ("http://good.test/a", make_canonical_link_html("http://bad.test/y"), "allow"),
        (
            "http://bad.test/y",
            make_canonical_link_html("http://source.test/y"),
            "block",
        ),
        ("http://source.test/y/", "", "block"),
        ("http://loop.test/1", make_canonical_link_html("/2"), "allow"),
        ("http://loop.test/2", make_canonical_link_html("1"), "allow"),
        (
            "http://quiet.test/",
            f"<!-- {make_canonical_link_html('http://bad.test/')} -->",
            "allow",
        ),
        (
            "http://notbad.test/",
            '<link rel="stylesheet" href="http://bad.test/">',
            "allow",
        ),
    ]
    pages_df = pages(spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)])
    actual = sorted(natively(apply_url_rules(pages_df, rules_df, redirects_df)))
    assert [row[4] for row in actual] == [verdict for *_, verdict in cases]
    assert [row[5] for row in actual] == [
        {"block": "bad.test/"}.get(v) for *_, v in cases
    ]
    assert [row[0] for row in actual if row[3]] == [3, 4]


def test_handles_edge_case_rows_and_conflicting_rules(spark, natively):
    rules = [
        ("block", "A.test", "/x"),
        ("allow", "a.test", "/x"),
        ("block", "b.test", None),
    ]
    rules_df = table(
        spark,
        RULE_SCHEMA,
        [*rules, *rules, (None, "c.test", "/"), ("block", None, "/")],
    )
    records = [
        (1, None),
        (2, "b.test/x"),
        (3, "HTTP://A.Test/xy?q=/z"),
        (4, "x://c.test/"),
    ]
    records += [(None, "://b.test#/a")] * 2
    pages_df = pages(spark, [(*record, "<link " * 20_000) for record in records])
    actual = natively(
        apply_url_rules(
            with_clashing_columns(pages_df, "host", "rule", "node"), rules_df
        )
    )
    assert Counter(row[:5] for row in actual) == {
        (1, "", "", None, "allow"): 1,
        (2, "", "", None, "allow"): 1,
        (3, "a.test", "/xy", "a.test/x", "allow"): 1,
        (4, "c.test", "/", None, "allow"): 1,
        (None, "b.test", "", "b.test", "block"): 2,
    }
    assert natively(apply_url_rules(pages(spark, []), rules_df.limit(0))) == []


def test_links_resolve_to_normalized_target_urls(spark):
    expected = {
        "d?b=2&amp;a=1&amp;gclid=9": "site.test/a/b/d?a=1&b=2",
        "../../../d/./e/": "site.test/d/e?",
        "?page=2": "site.test/a/b/c?page=2",
        "#part": "site.test/a/b/c?x=1",
        "HTTPS://user@Other.Test.:80": "other.test/?",
    }
    pages_df = pages(
        spark,
        [
            (0, "http://site.test/a/b/c?x=1", make_canonical_link_html(link))
            for link in expected
        ],
    )
    target = extract_aliases(F.col("url"), F.col("html"))[0]
    actual = pages_df.select(urls.normalize_url(target)).collect()
    assert [row[0] for row in actual] == [*expected.values()]
