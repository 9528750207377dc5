"""URL filtering by explicit host and path rules, with a weighted term blocklist as the fallback."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.llm.columns import (
    BatchFunction,
    map_batches_with_init,
    sanitize_text,
    expand_struct,
)
from faultboard.llm.stretches import iter_strings

ALLOW = "allow"
BLOCK = "block"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: str
    host: str
    path: str


class TermBlocklist(NamedTuple):
    """Lowercase blocklist terms; a space in a term matches any run of non-letters.

    A single ``strict`` term blocks a URL. ``soft`` terms block it only if at least
    ``min_soft_terms`` distinct ones occur and their weights sum to at least ``soft_limit``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    soft_limit: float = 1.0


# Terms found in the URLs of adult, gambling, pharmacy, piracy and spam sites.
STRICT_TERMS = (
    "porn, porno, xxx, hentai, x rated, adult x, adult video, sex cam, live sex, "
    "online casino, no deposit bonus, buy viagra, buy cialis, warez, link farm"
).split(", ")
STRONG_SIGNAL_TERMS = (
    "adult sex sexy nude nudes naked erotic escort escorts fetish "
    "casino casinos bet bets betting poker slots jackpot roulette "
    "pills viagra cialis steroids payday replica keygen torrent spam"
).split()
MEDIUM_SIGNAL_TERMS = (
    "cheap win bonus buy discount cash loans hot girls dating cams pharmacy crack ads click track"
).split()
WEAK_SIGNAL_TERMS = "free download farm".split()

# Any three soft terms block a URL. So do any two, unless one is weak and the other is not strong.
DEFAULT_BLOCKLIST = TermBlocklist(
    STRICT_TERMS,
    dict.fromkeys(STRONG_SIGNAL_TERMS, 0.75)
    | dict.fromkeys(MEDIUM_SIGNAL_TERMS, 0.5)
    | dict.fromkeys(WEAK_SIGNAL_TERMS, 0.375),
)

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_RULE_MATCH_SCHEMA = "struct<chars: int, host_chars: int, blocks: boolean, rule: string, verdict: string>"
_TERM_HITS_SCHEMA = "struct<strict_hits: int, soft_hits: int, soft_weight: double, terms: array<string>>"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: TermBlocklist = DEFAULT_BLOCKLIST,
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the term hits and a ``verdict`` to ``pages``.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule. If
    no rule matches, ``vocabulary`` determines the verdict from the ``strict_hits``, ``soft_hits``
    and ``soft_weight`` of the distinct ``terms`` in the full, percent-decoded URL. Terms match only
    between non-letters, so "essex" and "alphabet" are not flagged. There is no shuffle, and the
    running time is linear in the URL length.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule; null and
    empty URLs are allowed. Duplicate rows are preserved, empty input gives an empty result, and
    existing columns with the output names are overwritten.
    """
    url_expr = sanitize_text(url)
    host, path = (
        F.regexp_extract(url_expr, _HOST_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {
            "host": F.translate(host, ascii_uppercase, ascii_lowercase),
            "path": path,
            "terms": map_batches_with_init(
                partial(_make_term_counter, vocabulary), url_expr, _TERM_HITS_SCHEMA
            ),
        }
    )
    meets_min_terms = F.col("soft_hits") >= vocabulary.min_soft_terms
    meets_min_weight = F.col("soft_weight") >= vocabulary.soft_limit
    term_verdict = F.when(
        (F.col("strict_hits") > 0) | (meets_min_terms & meets_min_weight), BLOCK
    ).otherwise(ALLOW)
    best_rule = _best_matching_rule(rules)
    return expand_struct(parsed_df, F.col("terms")).withColumns(
        {
            "rule": best_rule["rule"],
            "verdict": F.coalesce(best_rule["verdict"], term_verdict),
        }
    )


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the best matching rule as the maximum of structs with fields in precedence order.

    Rules with the same host label count, path length and verdict share a hash set, so a list of
    thousands of domains costs only a few lookups per URL.
    """
    rule_groups = defaultdict(set)
    for rule in rules:
        rule_groups[rule.host.count(".") + 1, len(rule.path), rule.verdict].add(
            rule.host + rule.path
        )

    def match_rule_group(n_labels: int, path_chars: int, verdict: str) -> Column:
        host_suffix = F.substring_index("host", ".", -n_labels)
        rule_key = F.concat(host_suffix, F.substring("path", 1, path_chars))
        is_listed = rule_key.isin(sorted(rule_groups[n_labels, path_chars, verdict]))
        fields = (
            F.length(rule_key),
            F.length(host_suffix),
            F.lit(verdict == BLOCK),
            rule_key,
            F.lit(verdict),
        )
        return F.when(
            (F.length("path") >= path_chars) & is_listed,
            F.struct(*fields).cast(_RULE_MATCH_SCHEMA),
        )

    return F.array_max(
        F.array(
            F.lit(None).cast(_RULE_MATCH_SCHEMA),
            *starmap(match_rule_group, rule_groups),
        )
    )


def _make_term_counter(vocabulary: TermBlocklist) -> BatchFunction:
    strict_terms = frozenset(vocabulary.strict)
    automaton = ahocorasick.Automaton()
    for term in strict_terms.union(vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def count_hits(url: str) -> tuple[int, int, float, list[str]]:
        normalized = f" {_NON_LETTER_PATTERN.sub(' ', unquote(url).lower())} "
        matches = automaton.iter(normalized) if len(automaton) else ()
        hits = {
            term
            for end, term in matches
            if normalized[end - len(term)] == normalized[end + 1] == " "
        }
        soft_hits = sorted(hits - strict_terms)
        return (
            len(hits & strict_terms),
            len(soft_hits),
            sum(map(vocabulary.soft.get, soft_hits)),
            sorted(hits),
        )

    field_types = {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
    }
    result_type = pa.struct({**field_types, "terms": pa.list_(pa.string())})
    return lambda urls: pa.array(list(map(count_hits, iter_strings(urls))), result_type)
