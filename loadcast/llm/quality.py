"""Document quality scoring with weak supervision, using only built-in Spark functions.

Each rule votes a document good or bad, or abstains. No labels are needed: expectation-
maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and on bad documents
from the agreement between rules across the corpus. Each document is then scored by its posterior
probability of being good, so a single unreliable rule cannot reject it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from loadcast.execution import materialize
from loadcast.functions.expressions import let
from loadcast.llm.text import WORD, to_keyed_rows, row_key, text_or_empty, extract_words

GOOD, ABSTAIN, BAD = 1, 0, -1
# Fitting collects one count per vote pattern, so this caps it at 3 ** 12 small rows.
MAX_RULES = 12
REPEAT_WINDOW = 3

_INF = math.inf
_START_BITS = 31
# Priors, expressed as (success, failure) pseudo-counts.
_PRIOR_GOOD_SHARE = (8.0, 2.0)
_PRIOR_ACCURACY_ON_GOOD = (49.0, 1.0)
_PRIOR_ACCURACY_ON_BAD = (2.0, 2.0)


@dataclass(frozen=True)
class Rule:
    """A labelling function based on the ratio ``signal / per``.

    Votes GOOD inside the ``good`` range and BAD outside ``tolerated``. Abstains in between, or if
    ``per`` is below ``min_per``, where the sample is too small. Both ranges are inclusive.
    """

    name: str
    signal: str
    per: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_per: int = 1

    def vote(self) -> Column:
        ratio = when(col(self.per) >= self.min_per, try_divide(self.signal, self.per))
        bad_vote = when(~ratio.between(*self.tolerated), BAD)
        return bad_vote.when(ratio.between(*self.good), GOOD).otherwise(ABSTAIN)


# The thresholds follow published web-corpus filters (Rae et al., 2021; Penedo et al., 2024).
RULES = (
    Rule("word_length", "word_chars", "n_words", (4, 7), (3, 10)),
    Rule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("letterless_words", "n_letterless_words", "n_words", (0, 0.1), (0, 0.2)),
    Rule("non_letters", "n_non_letters", "word_chars", (0, 0.08), (0, 0.25)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), min_per=5),
    Rule("repeated_phrases", "n_repeat_words", "n_words", (0, 0.15), (0, 0.35)),
    Rule("vocabulary", "n_distinct_words", "n_words", (0.6, 1), (0.1, 1)),
    Rule("finished_lines", "n_finished_lines", "n_lines", (0.95, 1), (0.12, 1)),
    Rule("line_length", "n_words", "n_lines", (10, _INF), (4, _INF)),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def weights(self) -> list[dict[int, float]]:
        """Return, per rule, each vote's contribution to the log odds that a document is good."""
        return [
            {
                GOOD: math.log(tpr / (1 - tnr)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - tpr) / tnr),
            }
            for tpr, tnr in zip(self.on_good, self.on_bad)
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        log_odds = lit(self.prior_log_odds())
        for rule_idx, weight in enumerate(self.weights()):
            good_weight = when(votes[rule_idx] == GOOD, weight[GOOD])
            log_odds += good_weight.when(votes[rule_idx] == BAD, weight[BAD]).otherwise(
                0.0
            )
        return 1 / (1 + exp(-log_odds))


def text_signals(text: Column) -> Column:
    """Return a struct of the counts available to rules, computed per row over the full text."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_finished_lines": size(F.filter(lines, _has_terminal_punctuation)),
            "n_distinct_words": size(array_distinct(tokens)),
            "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        extract_words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_signals(tokens, lines)),
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(1)).isin(*".!?\"'”’»…。！？")


def _find_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items that share a key with another. Sorting the items must order them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_fn(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key_fn(item) == prev_key) | (key_fn(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Each n-gram is sorted as an integer, with its hash in the high bits and its start index in the
    low bits. Only n-grams with the same hash are compared as strings.
    """

    def encode_ngram(first_token: Column, start: Column) -> Column:
        next_tokens = (tokens[start + offset] for offset in range(1, REPEAT_WINDOW))
        return shiftleft(xxhash64(first_token, *next_tokens), _START_BITS) + start

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**_START_BITS - 1).cast("int")
        ngram = concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    first_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - REPEAT_WINDOW + 1, lit(0))
    )
    candidates = _find_duplicates_by_key(
        transform(first_tokens, encode_ngram), lambda n: shiftright(n, _START_BITS)
    )
    starts = _find_duplicates_by_key(
        transform(candidates, decode_ngram), lambda item: item["window"]
    )["start"]
    positions = transform(
        starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(positions)))


def fit_label_model(
    votes_df: DataFrame, rule_count: int, max_iterations: int = 200
) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` array of every row.

    Spark counts the documents per vote pattern. These counts are sufficient statistics, and their
    number is bounded by the rule count. EM starts by labelling a document good only if no rule
    votes against it.
    """
    if not 0 < rule_count <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    count_rows = votes_df.groupBy("votes").count().collect()
    counts = dict(sorted((tuple(votes), count) for votes, count in count_rows))
    posteriors = {votes: float(BAD not in votes) for votes in counts}
    for _ in range(max_iterations):
        previous, posteriors = posteriors, _e_step(
            _m_step(counts, posteriors, rule_count), counts
        )
        if all(abs(posteriors[votes] - previous[votes]) < 1e-9 for votes in counts):
            break
    return _m_step(counts, posteriors, rule_count)


def _e_step(model: LabelModel, counts: Mapping[tuple, int]) -> dict[tuple, float]:
    """Return the posterior probability that a document is good for each vote pattern."""
    weights = model.weights()
    prior = model.prior_log_odds()
    return {
        votes: 1 / (1 + math.exp(-prior - sum(map(dict.get, weights, votes))))
        for votes in counts
    }


def _m_step(
    counts: Mapping[tuple, int], posteriors: Mapping[tuple, float], rule_count: int
) -> LabelModel:
    def estimate_rate(
        successes: float, failures: float, prior: tuple[float, float]
    ) -> float:
        return (successes + prior[0]) / (successes + failures + sum(prior))

    def count_votes(
        expected_counts: Mapping[tuple, float], rule: int, vote: int
    ) -> float:
        return sum(
            count for votes, count in expected_counts.items() if votes[rule] == vote
        )

    n_good = {votes: count * posteriors[votes] for votes, count in counts.items()}
    n_bad = {votes: count - n_good[votes] for votes, count in counts.items()}
    accuracy_on_good, accuracy_on_bad = [], []
    for rule in range(rule_count):
        accuracy_on_good.append(
            estimate_rate(
                count_votes(n_good, rule, GOOD),
                count_votes(n_good, rule, BAD),
                _PRIOR_ACCURACY_ON_GOOD,
            )
        )
        tnr = estimate_rate(
            count_votes(n_bad, rule, BAD),
            count_votes(n_bad, rule, GOOD),
            _PRIOR_ACCURACY_ON_BAD,
        )
        # Clamp at chance level: a rule may be uninformative, but its vote is never inverted.
        accuracy_on_bad.append(max(tnr, 1 - accuracy_on_good[rule]))
    good_share = estimate_rate(
        sum(n_good.values()), sum(n_bad.values()), _PRIOR_GOOD_SHARE
    )
    return LabelModel(good_share, tuple(accuracy_on_good), tuple(accuracy_on_bad))


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, signals, ``votes``, ``base_failed``, ``p_good`` and ``kept`` for each row.

    A document fails outright if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise it is kept if ``p_good`` is
    at least ``min_probability``. Null text is treated as empty, so it fails and all rules abstain.
    Texts are not truncated. Duplicate rows are each counted and returned; ids may be null. Other
    columns are ignored, and empty input returns no rows.
    """
    signals_df = docs.select(
        id_col, inline(array(text_signals(text_or_empty(text_col))))
    )
    votes_df = materialize(signals_df).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(votes_df, len(rules))
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        votes_df.withColumn(
            "base_failed", (col("n_words") < min_words) | too_repetitive
        )
        .withColumn("p_good", model.posterior(col("votes")))
        .withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))
    )


def drop_low_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **criteria
) -> DataFrame:
    """Return the rows that pass ``score_quality`` with the given ``criteria``, with all columns."""
    keyed_df = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    rejected_df = score_quality(keyed_df, id_col="key", **criteria).filter(~col("kept"))
    rejected_keys = materialize(rejected_df.select("key").distinct())
    return (
        to_keyed_rows(docs, id_col, text_col)
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )
