"""Tests for URL rule matching and propagation to aliases. All pages and URLs are synthetic."""

import duckdb
import pyarrow.parquet as pq

from blotter.llm import queries
from blotter.llm.queries_sql import URL_RULE_VERDICTS
from blotter.llm.url_filter import filter_urls
from tests.comparing import assert_tables_equal
from tests.llm.samples import table

RULES = [
    ("block", "Bad.test", "/"),
    ("allow", "ok.bad.test", "/"),
    ("block", "ok.bad.test", "/private/"),
    ("allow", "good.test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", None, "/"),
    (None, "free.test", "/"),
]


def run_url_filter(
    spark, pages: list[tuple], redirects: list[tuple] = (), rules: list[tuple] = RULES
) -> list:
    pages_df = table(
        spark,
        [(i, *page[:2]) for i, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    rules_df = table(spark, rules, "verdict string, host string, path string")
    redirects_df = table(spark, redirects, "url string, target string")
    return filter_urls(pages_df, rules_df, redirects_df).sort("page_id").collect()


def canonical(target: str) -> str:
    return f"<head><LINK href='{target}' rel=Canonical></head>"


def test_sample_pages_match_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{medium_data}/pages.parquet"))
        expected = connection.sql(URL_RULE_VERDICTS).to_arrow_table()
    assert_tables_equal(
        queries.url_verdicts(spark, medium_data).select(*expected.schema.names),
        expected,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("http://A.b.BAD.test/X?y#z", None, "a.b.bad.test", "/X", "bad.test/", "block"),
        ("http://A.b.BAD.test/X?y#z", "", "a.b.bad.test", "/X", "bad.test/", "block"),
        ("http://notbad.test/", "x" * 300_000, "notbad.test", "/", None, "allow"),
        (
            "http://ok.bad.test/private",
            "",
            "ok.bad.test",
            "/private",
            "ok.bad.test/",
            "allow",
        ),
        (
            "http://ok.bad.test/private/a",
            "",
            "ok.bad.test",
            "/private/a",
            "ok.bad.test/private/",
            "block",
        ),
        (
            "http://good.test?u=http://bad.test/",
            "",
            "good.test",
            "",
            "good.test",
            "allow",
        ),
        ("http://tie.test/", "", "tie.test", "/", "tie.test/", "allow"),
        ("http://É.free.test/", "<!--" * 50_000, "É.free.test", "/", None, "allow"),
        (
            "http://me@bad.test.:443/hidden",
            "",
            "me@bad.test.:443",
            "/hidden",
            None,
            "block",
        ),
        ("bad.test/no-scheme", canonical("http://bad.test/"), "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
    ]
    assert [row[1:5] for row in run_url_filter(spark, cases)] == [
        case[2:] for case in cases
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = (
        '<meta http-equiv="Refresh" content="0; URL=\'//hop.test/1?a=1&amp;b=2\'">'
    )
    ignored_links = f"<!-- {canonical('http://bad.test/x')} --><script>{canonical('http://bad.test/x')}</script>"
    cases = [
        ("http://mirror.test/a/b", canonical("https://bad.test/x#top"), "block"),
        ("http://mirror.test/a/c/d", canonical("../b"), "block"),
        (
            "http://other.test/",
            '<base href="http://mirror.test/a/">' + canonical("b"),
            "block",
        ),
        ("http://short.test/", meta_refresh, "block"),
        ("http://good.test/copy", canonical("http://bad.test/x"), "allow"),
        ("http://bad.test/moved", canonical("http://new-home.test"), "block"),
        ("https://new-home.test/", None, "block"),
        ("http://mirror.test/a/b?page=2", None, "allow"),
        ("http://quoting.test/", ignored_links, "allow"),
        ("http://loop.test/1", canonical("/2") + canonical("http://[broken"), "allow"),
        ("http://loop.test/2", canonical("/1"), "allow"),
    ]
    hops = [
        "http://hop.test/1?a=1&b=2",
        "http://hop.test/2",
        "http://hop.test/3",
        "http://bad.test/end",
        None,
    ]
    result = run_url_filter(spark, cases, list(zip(hops, hops[1:])))
    assert [row.verdict for row in result] == [case[2] for case in cases]
    assert result[3].blocked_through == "http://bad.test/end"
    assert result[9].alias_class == result[10].alias_class


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], rules=[]) == []
