"""Quality filtering with weak supervision, using only built-in Spark functions.

When every rule must pass, a single noisy rule can reject a good text. Here each rule instead votes
for or against a text, or abstains. Expectation-maximisation estimates each rule's accuracy from
agreement between rules, without labels (Dawid and Skene, 1979; Ratner et al., "Data Programming",
2016). Each text is then scored by its posterior probability of being good.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultboard.llm.columns import unique_column_name, sanitize_text, expand_struct
from faultboard.sinks.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
TERMINAL_PUNCT_PATTERN = "[.!?\N{DEVANAGARI DANDA}\N{ARABIC QUESTION MARK}。！？]"
TERMINAL_PUNCT_END_PATTERN = TERMINAL_PUNCT_PATTERN + "[\"')»’”\\s]*$"
REPEAT_NGRAM_SIZE = 3

# Texts that are shorter or more repetitive than these limits fail regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios over fewer words are mostly noise and would make good rules look inaccurate.
MIN_VOTING_WORDS = 20

# The label model is fitted on the driver from the counts of at most 3 ** MAX_RULES vote patterns.
MAX_RULES = 12

# Estimates are smoothed with this many pseudo-observations at the prior, then clamped to the bounds.
PRIOR_PSEUDOCOUNT = 20
PRIOR_ACCURACY = 0.8
ACCURACY_BOUNDS = (0.5, 0.99)
CLASS_PRIOR_BOUNDS = (0.05, 0.95)
MAX_EM_ITERATIONS = 200
EM_TOLERANCE = 1e-9


class QualityRule(NamedTuple):
    """A labelling function on ``part / whole``: negative outside ``fair``, positive within ``good``."""

    name: str
    part: str
    whole: str
    fair: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self, signals: Column) -> Column:
        """Return -1, 1, or 0 to abstain. Also abstain on short texts and undefined ratios."""
        has_enough_words = signals["n_words"] >= MIN_VOTING_WORDS
        ratio = F.when(
            has_enough_words, F.try_divide(signals[self.part], signals[self.whole])
        )
        is_good = ratio.between(*self.good) if self.good else F.lit(False)
        return F.when(~ratio.between(*self.fair), -1).when(is_good, 1).otherwise(0)


# Rules that detect prose vote both ways. Rules that detect a rare defect abstain when it is absent,
# since that is weak evidence of quality. The model assumes independent votes, so only one of the
# punctuation rules casts positive votes.
RULES = (
    QualityRule("letters", "n_letters", "word_chars", fair=(0.8, 1), good=(0.92, 1)),
    QualityRule(
        "function_words", "n_short_words", "n_words", fair=(0.03, 0.8), good=(0.12, 0.6)
    ),
    QualityRule(
        "finished_lines", "n_finished_lines", "n_lines", fair=(0.3, 1), good=(0.9, 1)
    ),
    QualityRule("symbols", "n_symbols", "n_words", fair=(0, 0.1), good=(0, 0.01)),
    QualityRule("sentences", "n_stops", "n_words", fair=(0.01, 0.4)),
    QualityRule("non_words", "n_non_words", "n_words", fair=(0, 0.2)),
    QualityRule("word_length", "word_chars", "n_words", fair=(3, 10)),
    QualityRule("capitals", "n_capitals", "n_letters", fair=(0, 0.3)),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", fair=(0, 0.3)),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", fair=(0, 0.3)),
)


class LabelModel(NamedTuple):
    """The prior probability of a good text, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the posterior log-odds that a text is good, given votes as integers or columns."""
        weighted_votes = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def evaluate_quality(
    docs: DataFrame,
    key_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's keys, text signals, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    Signals come from ``compute_text_signals``, and rule accuracies are estimated over all rows. A
    text is kept if ``p_good >= threshold`` and it passes the base length and repetition checks.
    Null and empty texts have no words, so they fail those checks. Duplicate rows are all counted
    and preserved, empty input gives empty output, and other columns are ignored.
    """
    signals_col = unique_column_name(docs)
    signals_df = materialize(
        docs.select(
            *key_cols, compute_text_signals(sanitize_text(text_col)).alias(signals_col)
        )
    )
    verdict = _build_verdict(signals_df, F.col(signals_col), rules, threshold)
    return expand_struct(expand_struct(signals_df, F.col(signals_col)), verdict).drop(
        signals_col
    )


def filter_by_quality(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, preserving all columns regardless of name.

    Rows are materialized with their signals, which is cheaper than recomputing or joining them.
    """
    signals_col = unique_column_name(docs)
    signals_df = materialize(
        docs.withColumn(signals_col, compute_text_signals(sanitize_text(text_col)))
    )
    return signals_df.filter(
        _build_verdict(signals_df, F.col(signals_col), rules, threshold)["kept"]
    ).drop(signals_col)


def _build_verdict(
    df: DataFrame, signals: Column, rules: Sequence[QualityRule], threshold: float
) -> Column:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    votes = [rule.vote(signals).alias(rule.name) for rule in rules]
    pattern_counts = df.groupBy(*votes).count().collect()
    model = fit_label_model(
        {tuple(pattern): count for *pattern, count in sorted(pattern_counts)}
    )
    p_good = 1 / (1 + F.exp(-model.log_odds(votes)))
    is_repetitive = (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * signals["n_words"]
    )
    base_failed = (signals["n_words"] < MIN_WORDS) | is_repetitive
    return F.struct(
        base_failed.alias("base_failed"),
        (~base_failed & (p_good >= threshold)).alias("kept"),
        p_good.alias("p_good"),
        F.struct(*votes).alias("votes"),
    )


def fit_label_model(pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
    """Fit the label model by expectation-maximisation from the number of texts per vote pattern."""
    model = LabelModel(
        0.5, (PRIOR_ACCURACY,) * max(map(len, pattern_counts), default=MAX_RULES)
    )
    for _ in range(MAX_EM_ITERATIONS):
        prev_model, model = model, _em_step(model, pattern_counts)
        old_params, new_params = (
            [m.good_share, *m.accuracies] for m in (prev_model, model)
        )
        if math.dist(old_params, new_params) < EM_TOLERANCE:
            break
    return model


def _em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    total_count = PRIOR_PSEUDOCOUNT
    good_count = PRIOR_PSEUDOCOUNT / 2
    vote_counts = [PRIOR_PSEUDOCOUNT] * len(model.accuracies)
    correct_counts = [PRIOR_PSEUDOCOUNT * PRIOR_ACCURACY] * len(model.accuracies)
    for votes, count in pattern_counts.items():
        p_good = 1 / (1 + math.exp(-model.log_odds(votes)))
        total_count = total_count + count
        good_count = good_count + count * p_good
        for rule_idx, vote in enumerate(votes):
            if vote:
                vote_counts[rule_idx] += count
                correct_counts[rule_idx] += count * (p_good if vote > 0 else 1 - p_good)
    accuracies = (
        _clamp(ACCURACY_BOUNDS, correct / total)
        for correct, total in zip(correct_counts, vote_counts)
    )
    return LabelModel(
        _clamp(CLASS_PRIOR_BOUNDS, good_count / total_count), tuple(accuracies)
    )


def _clamp(bounds: tuple[float, float], value: float) -> float:
    return min(max(value, bounds[0]), bounds[1])


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def compute_text_signals(text: Column) -> Column:
    """Return the counts used by the rules as a struct of longs, computed per row on the full text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by word trigrams that occur more than once. ``n_short_words`` counts words of up
    to three letters, which are mostly function words in languages that have them. ``n_non_words``
    counts words with no letters. Runtime is dominated by sorting the words, so this scales to very
    long texts.
    """

    def build_counts(
        padded_text: Column, words: Column, lines: Column, other_chars: Column
    ) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        terminated_lines = F.filter(
            lines,
            lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(
                TERMINAL_PUNCT_END_PATTERN
            ),
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_matches(other_chars, SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": word_chars - _count_matches(other_chars, r"\P{L}"),
            "n_capitals": _count_matches(other_chars, r"\p{Lu}"),
            "n_stops": _count_matches(other_chars, TERMINAL_PUNCT_PATTERN),
            "n_short_words": _count_matches(padded_text, r"\s\p{L}{1,3}+(?!\S)"),
            "n_non_words": _count_matches(padded_text, r"\s[^\s\p{L}]++(?!\S)"),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(terminated_lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(padded_text: Column) -> Column:
        words = F.regexp_extract_all(padded_text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(
            F.split(padded_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        # Several counts only need the few characters that are not lowercase letters or whitespace.
        other_chars = F.regexp_replace(padded_text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]++", "")
        return _let(
            [words, lines, other_chars],
            lambda *parts: build_counts(padded_text, *parts),
        )

    # Prepend a newline so that every word is preceded by whitespace.
    return _let([F.concat(F.lit("\n"), text)], split_and_count)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _let(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Apply ``body`` to ``values``, evaluating each once per row even if used inside a lambda."""
    bindings = {f"value{i}": value for i, value in enumerate(values)}
    struct_array = F.array(
        F.struct(*(value.alias(name) for name, value in bindings.items()))
    )
    return F.transform(
        struct_array, lambda struct: body(*(struct[name] for name in bindings))
    )[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""

    def hash_ngram(word: Column, start: Column) -> Column:
        ngram_hash = F.hash(
            word, *(words[start + offset] for offset in range(1, REPEAT_NGRAM_SIZE))
        )
        return F.shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("window"), start.alias("start"))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    candidates = _filter_duplicate_entries(
        F.transform(first_words, hash_ngram), lambda entry: F.shiftright(entry, 32)
    )
    starts = _filter_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda entry: entry["window"]
    )["start"]
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by ``key`` first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, idx - 1)), key(F.get(sorted_entries, idx + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let([F.sort_array(entries)], keep_duplicates)
