"""Tests for URL filtering, checked against a brute-force match of every rule on every URL."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from macropanel.llm.queries import URL_RULES
from macropanel.llm.url_filter import index_rules, apply_url_rules
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_tuples

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


@pytest.fixture
def standard_rules(spark):
    return create_df(spark, (rule.values() for rule in URL_RULES), RULES)


def match_rules_brute_force(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    host = lower_ascii(host)
    matches = [
        (len(domain + path_prefix), verdict == "block", domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if fnmatchcase("." + host, "*." + domain)
        and fnmatchcase(path, path_prefix + "*")
    ]
    return (host, path, *(max(matches)[2:] if matches else (None, "allow")))


def test_indexed_lookup_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def join_random_segments(separator, choices):
        return separator.join(rng.choices(choices, k=rng.randint(1, 3)))

    segments = ["a", "ab", "b-a", "c", "x1", "a+"]
    patterns = [*segments, "*", "a*", "*b"]
    rules = [
        (
            join_random_segments(".", patterns),
            "/" + join_random_segments("/", patterns),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    urls = [
        f"http://{join_random_segments('.', [*segments, 'AB'])}/{join_random_segments('/', segments)}?q=/a"
        for _ in range(600)
    ]
    result_df = apply_url_rules(
        create_df(spark, enumerate(urls), PAGES), create_df(spark, rules, RULES)
    )
    expected = [
        (n, url, *match_rules_brute_force(url, rules)) for n, url in enumerate(urls)
    ]
    assert len({row[4] for row in expected}) > 30
    assert_same_rows(result_df, expected)


def test_handles_edge_case_urls(spark, standard_rules):
    long_path = "/de/" + "x/" * 100_000
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.Example.ORG/en/17#a": (
            "É.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.net/b.com/de/": ("a.net", "/b.com/de/", None, "allow"),
        "http://a\n.com" + long_path: ("a\n.com", long_path, "com/de/", "block"),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, url) for url in [*cases, *cases]], PAGES)
    )
    actual = assert_conflicting_columns_preserved(
        apply_url_rules(pages_df, standard_rules)
    )
    assert len(actual) == 2 * len(cases)
    for row in actual:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[
            row["url"]
        ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    pages_df = create_df(
        spark, enumerate(["h://shop.com/en/1", "h://news.com/en/2"]), PAGES
    )
    rules = [
        ("shop.com", "/en/rare", "block"),
        (None, "/*ads", "block"),
        ("com", "/fr/", "allow"),
    ]
    token_by_rule = dict(
        to_tuples(
            index_rules(pages_df, create_df(spark, rules, RULES)).select(
                "rule", "token"
            )
        )
    )
    assert token_by_rule == {"shop.com/en/rare": "shop", "*/*ads": "", "com/fr/": "fr"}


def test_accepts_empty_inputs_but_rejects_invalid_verdicts(spark, standard_rules):
    pages_df = create_df(spark, [(1, "h://a.org/")], PAGES)
    assert apply_url_rules(create_df(spark, [], PAGES), standard_rules).count() == 0
    assert (
        apply_url_rules(pages_df, create_df(spark, [], RULES), default="block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(pages_df, create_df(spark, [("org", "/", None)], RULES))
