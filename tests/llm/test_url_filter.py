"""All sites in this module are synthetic test data."""

import re
import tracemalloc
from itertools import product

import pytest

from roadledger.llm.queries import URL_RULES, page_verdicts
from roadledger.llm.url_filter import filter_urls
from roadledger.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    Url,
    find_best_rule,
    index_rules,
)
from tests.llm.support import table_rows
from tests.support.compare import assert_rows

RULES = [Rule(BLOCK, "bad.example", "/"), Rule(ALLOW, "good.example", "/")]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/no-scheme",
    "http://",
    "https://example.com",
    "https://example.com?next=/en/",
    "HTTPS://WWW.Example.COM/en/Page#/fr/",
    "https://a.www.example.com/en/",
    "https://awww.example.com/en/",
    "https://notexample.com/en/",
    "https://example.com/EN/",
    "https://É.net/fr/x?u=http://example.com/en/",
    "https://a.net/es/\nline" + "x" * 100_000,
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns({"node": df.url, "verdict": df.url})


def canonical(target):
    return f'<head><LINK href="{target}" rel="Canonical"></head>'


def reference_filter_decision(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    for rule in sorted(URL_RULES, key=lambda rule: -len(rule.host + rule.path)):
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path):
            return host, path, rule.host + rule.path, rule.verdict, "rule"
    return host, path, None, ALLOW, "default"


def test_page_verdicts_match_reference(spark, sample_dir):
    urls = table_rows(sample_dir, "pages", ["page_id", "url"])
    assert_rows(
        page_verdicts(spark, sample_dir),
        [(n, *reference_filter_decision(url)) for n, url in urls],
    )


def test_handles_edge_case_and_duplicate_urls(spark):
    rows = [(None, url, None) for url in EDGE_CASE_URLS * 2]
    expected = [(None, *reference_filter_decision(url)) for url in EDGE_CASE_URLS * 2]
    assert_rows(filter_urls(pages(spark, rows), URL_RULES), expected)


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(spark, as_if_large):
    meta_refresh = "<meta content='0; URL=//a.example/1' http-equiv=refresh>"
    blocked_link = canonical("http://bad.example/1")
    cases = [
        (
            "http://a.example/1",
            "x" * 200_000 + canonical("http://bad.example/uncrawled"),
            "alias",
        ),
        ("https://A.example:443/1?utm_source=feed#top", "", "alias"),
        ("http://a.example/1?page=2", None, "default"),
        ("http://b.example/1", meta_refresh, "alias"),
        ("http://b.example/deep/2", canonical("../1"), "alias"),
        ("http://bad.example/1", canonical("http://c.example/1"), "rule"),
        ("http://c.example/1", canonical("http://c.example/1"), "alias"),
        ("http://bad.example/2", canonical("http://d.example/1"), "rule"),
        ("http://d.example/1", canonical("http://good.example/1"), "default"),
        ("http://good.example/2", canonical("http://bad.example/3"), "rule"),
        (
            "http://e.example/1",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script>",
            "default",
        ),
        ("http://e.example/2", canonical("http://[broken"), "default"),
        (None, blocked_link, "default"),
        ("http://chain.example/0", "", "alias"),
    ]
    redirect_chain = [(f"http://chain.example/{n}", f"/{n + 1}") for n in range(200)]
    redirect_rows = redirect_chain + [
        ("http://chain.example/200", "http://bad.example/end"),
        (None, "x"),
        ("x", None),
    ]
    redirects_df = spark.createDataFrame(redirect_rows, "url string, target string")
    pages_df = pages(spark, [(n, url, html) for n, (url, html, _) in enumerate(cases)])
    expected = [
        (
            n,
            BLOCK if decided_by == "alias" or "bad." in (url or "") else ALLOW,
            decided_by,
        )
        for n, (url, _, decided_by) in enumerate(cases)
    ]
    verdicts_df = filter_urls(pages_df, RULES, redirects_df)
    assert_rows(verdicts_df.select("page_id", "verdict", "decided_by"), expected)


def test_ties_resolve_to_allow_and_unknown_verdicts_raise():
    index = index_rules([Rule(BLOCK, "a.example", "/"), Rule(ALLOW, "A.example", "/")])
    assert find_best_rule(Url.parse("http://a.example/"), index).verdict == ALLOW
    with pytest.raises(ValueError, match="allow or block"):
        index_rules([Rule("maybe", "a.example", "/")])


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), []).count() == 0


def test_rule_lookup_matches_reference_for_all_short_hosts():
    index = index_rules(URL_RULES)
    labels = ["", "www", "example", "com", "net", "x"]
    hosts = [
        ".".join(host_labels)
        for size in range(5)
        for host_labels in product(labels, repeat=size)
    ]
    for host, path in product(hosts, ["", "/", "/en/", "/fr/x"]):
        url = f"https://{host}{path}"
        rule = find_best_rule(Url.parse(url), index)
        assert (rule and rule.host + rule.path) == reference_filter_decision(url)[
            2
        ], url


def test_lookup_memory_is_bounded_by_host_length_with_many_labels():
    url = Url("a." * 10_000 + "bad.example", "/")
    index = index_rules(RULES)
    tracemalloc.start()
    rule, (_, peak_bytes) = find_best_rule(url, index), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rule.verdict == BLOCK and peak_bytes < len(url.host)
