"""Tests for URL filter rules and path templates. The URLs are made up for the tests."""

import re

import pytest

from tests.llm.corpora import (
    sort_rows,
    generate_text,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples
from tickwright.llm import queries
from tickwright.llm.url_filter import Rule, TreeSettings, filter_urls

URL_RULE_CASES = {
    None: ("", "", None),
    "example.net/en/": ("", "", None),
    "http://A.Example.NET/en/X?next=http://b.org/fr/": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://notexample.net/en/1#top": ("notexample.net", "/en/1", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?a=/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "://net/": ("net", "/", "net/"),
    "http://planet/": ("planet", "/", None),
    "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/"),
    "http://example.com/de": ("example.com", "/de", None),
    "http://example.com/de/"
    + "deep/" * 20_000: ("example.com", "/de/" + "deep/" * 20_000, "example.com/de/"),
}
RULE_VERDICTS = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
    None: "allow",
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, bad bigint", rows)
    )


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_RULE_CASES)] + [
        (None, "://net/", None),
        (0, None, None),
    ]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), queries.URL_RULES, TreeSettings(depth=2)
    )
    expected = sort_rows(
        (page_id, *URL_RULE_CASES[url], RULE_VERDICTS[URL_RULE_CASES[url][2]])
        for page_id, url, _ in rows
    )
    assert (
        collect_sorted_tuples(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_templates_generalise_merge_and_block_paths(spark):
    labels_by_path = {f"/tag/{word}": 1 for word in generate_text(1, 20).split()}
    labels_by_path |= {
        f"/{section}/{i}.html": 1 for section in ("pills", "casino") for i in range(7)
    }
    labels_by_path |= {f"/news/{i}": int(i == 0) for i in range(12)}
    expected = {
        "a.com/tag/unseen": ("/*/*", "block", 21 / 24),
        "a.com/casino/999.html": ("/*/{n}.html", "block", 15 / 18),
        "a.com/news/77": ("/news/{n}", "allow", 2 / 16),
        "a.com/about/123e4567-e89b-12d3-a456-426614174000/x/y": (
            "/about/{id}/**",
            "allow",
            1 / 4,
        ),
        "b.com/tag/unseen": ("/tag/unseen", "allow", 2 / 5),
        "c.com/x": ("/x", "block", 2 / 5),
    }
    rows = [
        (0, f"http://a.com{path}", label) for path, label in labels_by_path.items()
    ] + [(0, "http://b.com/tag/unseen", 1)]
    rows += [
        (page_id, f"http://{url}", None) for page_id, url in enumerate(expected, 1)
    ]
    rules = [Rule("allow", "c.com", "/"), Rule("block", "c.com", "/")]
    verdicts_df = filter_urls(
        create_pages_df(spark, rows), rules, TreeSettings(depth=2)
    ).where("page_id > 0")
    assert collect_sorted_tuples(
        verdicts_df, "page_id", "template", "verdict", "purity"
    ) == [
        (page_id, *outcome, pytest.approx(purity))
        for page_id, (*outcome, purity) in enumerate(expected.values(), 1)
    ]


def test_distinguishes_path_branches_at_any_depth(spark):
    path_prefixes = {"a.com": "/a/b/c/d/e/f", "b.com": "/deep" * 2000}
    branches = {
        "/spam/old": (1, "block", 21 / 24),
        "/spam/new": (None, "allow", 1 / 4),
        "/news": (0, "allow", 1 / 24),
        "": (None, "allow", 1 / 4),
    }
    cases = [
        (host, prefix + branch, *outcome)
        for host, prefix in path_prefixes.items()
        for branch, outcome in branches.items()
    ]
    rows = [
        (page_id, f"http://{host}{path}", label)
        for page_id, (host, path, label, _, _) in enumerate(cases)
    ]
    verdicts_df = filter_urls(create_pages_df(spark, rows * 20)).distinct()
    assert collect_sorted_tuples(
        verdicts_df, "page_id", "verdict", "purity", "template"
    ) == [
        (page_id, verdict, pytest.approx(purity), path)
        for page_id, (_, path, _, verdict, purity) in enumerate(cases)
    ]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(create_pages_df(spark, [])).isEmpty()


def test_url_verdicts_query_applies_predefined_rules_to_every_page(
    spark, medium_tables
):
    expected = []
    for page_id, url in read_pandas_table(medium_tables, "pages")[
        ["page_id", "url"]
    ].itertuples(index=False):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            name
            for name in RULE_VERDICTS
            if name and re.match(rf"([^/]*\.)?{re.escape(name)}", host.lower() + path)
        ]
        rule = max(matching_rules, key=len, default=None)
        expected.append((page_id, host.lower(), path, rule, RULE_VERDICTS[rule]))
    assert (
        collect_sorted_tuples(
            queries.url_verdicts(spark, medium_tables),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )
