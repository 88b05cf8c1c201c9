"""Test the wildcard automaton against regular expressions, and the production rules against SQL."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from waybill.llm import queries
from waybill.llm.statements import URL_VERDICTS_SQL
from waybill.llm.url_filter import (
    ALLOW,
    BLOCK,
    WildcardAutomaton,
    filter_urls,
    glob_rule,
    sort_by_specificity,
    site_rule,
)


def glob_to_regex(glob):
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    return "".join(
        wildcards.get(t) or re.escape(t[-1]) for t in re.findall(r"\\.|\*\*|.", glob)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abé/*?\\", max_size=7), min_size=20, max_size=40),
    st.lists(st.text("abé/*🙂", max_size=7), max_size=20),
)
def test_automaton_finds_first_matching_glob(globs, urls):
    matches = WildcardAutomaton(
        [glob_rule(BLOCK, glob) for glob in globs]
    ).first_matches(urls)
    assert list(matches) == [
        next(
            (
                n
                for n, glob in enumerate(globs)
                if re.fullmatch(glob_to_regex(glob), url)
            ),
            -1,
        )
        for url in urls
    ]


def test_long_glob_spans_multiple_state_words():
    automaton = WildcardAutomaton([glob_rule(BLOCK, "a" * 200 + "*z")])
    assert list(automaton.first_matches(["a" * 199 + "z", "a" * 230 + "z"])) == [-1, 0]


def test_parses_host_and_path_and_assigns_verdict(spark):
    # All of these URLs are synthetic.
    long_path = "/es/" + "x" * 20_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://org", "org", "", None, ALLOW),
        ("http://org/", "org", "/", "org/", ALLOW),
        ("http://org/", "org", "/", "org/", ALLOW),
        (
            "x://É.EXAMPLE.org/es/A?b#c",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://example.net/a.com/de/", "example.net", "/a.com/de/", None, ALLOW),
        ("http://example.net?u=http://example.com/de/", "example.net", "", None, ALLOW),
        ("http://pills.example.com/fr/", "pills.example.com", "/fr/", "com/fr/", ALLOW),
        ("http://pills.example.com#/fr/", "pills.example.com", "", "*pills**", BLOCK),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
    ]
    pages = spark.createDataFrame(
        [(case[0], 1, 2, None) for case in cases],
        "url string, Host int, rule int, _fields int",
    )
    verdicts = filter_urls(pages, queries.SITE_RULES + queries.WILDCARD_RULES)
    assert "_fields" in verdicts.columns
    assert_same_rows(verdicts.select("url", "host", "path", "rule", "verdict"), cases)
    assert filter_urls(pages.limit(0), queries.SITE_RULES).isEmpty()
    assert {row.verdict for row in filter_urls(pages, [], default=BLOCK).collect()} == {
        BLOCK
    }


def test_resolve_normalises_obfuscated_urls(spark):
    # All of these URLs and credentials are synthetic.
    blocked = [
        "http://name:secret@EXAMPLE.org.:8080/es/",
        "http://%45xample.org/%65s/page",
        "http://example.org//en/%2e%2E/./es/",
        "http://example.org/../es/page/..",
        "http://spam.example:80",
    ]
    allowed = [
        None,
        "http://example.org/es",
        "http://example.org/es%2F",
        "http://example.org/es/../en/",
        "http://spam.example@example.net/",
    ]
    cases = [(url, BLOCK) for url in blocked] + [(url, ALLOW) for url in allowed]
    pages = spark.createDataFrame(cases, "url string, expected string")
    rules = [site_rule(BLOCK, "example.org", "/es/"), site_rule(BLOCK, "spam.example")]
    assert_same_rows(
        filter_urls(pages, rules, resolve=True).select("url", "verdict"), cases
    )


def test_block_rule_takes_precedence_at_equal_length():
    rules = sort_by_specificity(
        [site_rule(ALLOW, "a.example"), site_rule(BLOCK, "example", "/ab")]
    )
    assert (
        rules[WildcardAutomaton(rules).first_matches(["a.example/abc"])[0]].verdict
        == BLOCK
    )


def test_query_matches_reference_sql(spark, large_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, large_dir), URL_VERDICTS_SQL, large_dir
    )
