"""Tests for URL rules and the term blocklist, using synthetic URLs with hand-computed results."""

import re
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from faultboard.llm.queries import url_verdicts
from faultboard.llm.urls import DEFAULT_BLOCKLIST, Rule, TermBlocklist, classify_urls
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import create_corpus_df, write_corpus

EXPECTED_BY_URL = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "http://Example.COM/en/a?b=/c#d": (
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "x://É.example.net/fr/\n://b#c": (
        "É.example.net",
        "/fr/\n://b",
        "net/fr/",
        "block",
    ),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "http://xxx.example.com/de/": ("xxx.example.com", "/de/", "com/", "allow"),
    "http://XXX.example.org": ("xxx.example.org", "", None, "block"),
    "http://example.org/online%20casino": (
        "example.org",
        "/online%20casino",
        None,
        "block",
    ),
    "http://example.org/free_bets24": ("example.org", "/free_bets24", None, "block"),
    "http://example.org/bets/bets": ("example.org", "/bets/bets", None, "allow"),
    "http://example.org/free-download": (
        "example.org",
        "/free-download",
        None,
        "allow",
    ),
    "http://essex.example.org/alphabet": (
        "essex.example.org",
        "/alphabet",
        None,
        "allow",
    ),
    f"http://example.org?{'a' * 10**6}=warez": ("example.org", "", None, "block"),
}


def test_rules_take_precedence_over_blocklist(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[*enumerate(EXPECTED_BY_URL)] * 2)
    actual = collect_sorted_rows(
        url_verdicts(spark, data_dir), "page_id", "host", "path", "rule", "verdict"
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [(n, *row) for n, row in enumerate(EXPECTED_BY_URL.values())]
    )


def test_blocks_multiple_distinct_soft_terms_but_not_one_repeated_term(spark):
    paths = [
        "free-crack-download",
        *map("-".join, combinations(DEFAULT_BLOCKLIST.soft, 3)),
    ]
    blocked_urls = [
        "http://ads-track.example.org/",
        *(f"http://example.org/{path}" for path in paths),
    ]
    allowed_urls = [
        f"http://{term}.example.org/{term}/{term}" for term in DEFAULT_BLOCKLIST.soft
    ]
    classified_df = classify_urls(
        create_corpus_df(spark, "pages", enumerate(blocked_urls + allowed_urls))
    )
    actual = {
        url
        for (url,) in collect_sorted_rows(
            classified_df.filter(F.col("verdict") == "allow"), "url"
        )
    }
    assert len(actual) == len(allowed_urls) and actual == set(allowed_urls)


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = Random(1)
    terms = ["a", "ab", "b a", "bab", "a b a"]
    urls = ["".join(rng.choices("aabb-/7", k=size % 15)) for size in range(300)]
    pages_df = create_corpus_df(spark, "pages", enumerate(urls))
    classified_df = classify_urls(
        pages_df, vocabulary=TermBlocklist(terms[:1], dict.fromkeys(terms[1:], 0.5))
    )

    def occurs_in(term: str, url: str) -> bool:
        return bool(re.search(f"(?<![ab]){term.replace(' ', '[^ab]+')}(?![ab])", url))

    expected = [sorted(term for term in terms if occurs_in(term, url)) for url in urls]
    assert collect_sorted_rows(classified_df, "page_id", "terms") == list(
        enumerate(expected)
    )


def test_block_rule_wins_ties_and_conflicting_columns_are_overwritten(spark):
    column_names = ("host", "Path", "rule", "verdict", "terms", "soft_hits", "_spare")
    pages_df = create_corpus_df(spark, "pages", [(None, "http://example.org/a")])
    rules = [Rule("allow", "org", "/a"), Rule("block", "org", "/a")]
    conflicting_df = pages_df.withColumns(dict.fromkeys(column_names, F.lit(1)))
    classified_df = classify_urls(conflicting_df, rules, TermBlocklist([], {}))
    assert collect_sorted_rows(
        classified_df, "page_id", "rule", "verdict", "_spare"
    ) == [(None, "org/a", "block", 1)]


def test_large_rule_set_matches_linear_scan(spark):
    rng = Random(2)

    def generate_host() -> str:
        return ".".join(rng.choices([*"abcdefghij", "ab", "ba"], k=rng.randint(2, 4)))

    paths = ["", "/", "/a", "/a/", "/a/b", "/b/a/"]
    verdicts = rng.choices(["allow", "block"], k=2000)
    rules = [Rule(verdict, generate_host(), rng.choice(paths)) for verdict in verdicts]
    host_path_pairs = [(generate_host(), rng.choice(paths)) for _ in range(400)]

    def find_best_rule(host: str, path: str) -> tuple:
        matches = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        *_, verdict, rule_name = max(matches, default=("allow", None))
        return rule_name, verdict

    pages_df = create_corpus_df(
        spark, "pages", enumerate(f"http://{''.join(pair)}" for pair in host_path_pairs)
    )
    actual = collect_sorted_rows(
        classify_urls(pages_df, rules), "page_id", "rule", "verdict"
    )
    assert actual == [
        (n, *find_best_rule(*pair)) for n, pair in enumerate(host_path_pairs)
    ]
