"""Quality of documents from simple rules that vote or abstain, weighed by weak supervision.

No single rule decides. Each rule passes a text, fails it or abstains; expectation-
maximisation over all documents estimates how often each rule passes and fails good and bad
texts, without labels, and the votes of a document then give the probability that it is good.
Everything that touches documents is a built-in expression. The estimation works on counts of
vote patterns, of which there are at most three to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.lake import shared_root

WHITE_SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"

# For each rule: when it fails a text, and when it passes one; otherwise it abstains.
RULES = {
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "repeated_windows": ("10 * n_repeat_words > 3 * n_words", "10 * n_repeat_words <= n_words"),
    "repeated_lines": ("2 * n_dup_lines > n_lines", "n_lines >= 3 AND 10 * n_dup_lines <= n_lines"),
    "word_length": (
        "word_chars < 2 * n_words OR word_chars > 15 * n_words",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
    ),
    "capitals": ("2 * n_capitals > word_chars", "5 * n_capitals <= word_chars"),
    "exclamations": ("5 * n_exclamations > n_words", "50 * n_exclamations <= n_words"),
}

# Documents with fewer words, or with more than half of them in repeated windows, always fail.
LEAST_WORDS = 50


def text_signals(docs: DataFrame, kept: list[str], text_column: str = "text") -> DataFrame:
    """Counts the rules look at, beside the columns `kept` in a struct named `row`.

    A null text counts as empty. Words are runs of other characters than white space; a
    3-word window counts as repeated if it occurs twice or more in the text.
    """
    def without(characters: str) -> Column:
        found = F.lit(0)
        for character in characters:
            found += F.octet_length("text") - F.octet_length(F.replace("text", F.lit(character)))
        return found.cast("long")

    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = texts.withColumn("trimmed", F.btrim("text", F.lit(WHITE_SPACE))).withColumn(
        "words", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[ \t-\r]+"))
    )
    counted = words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).alias("n_symbols"),
        without("!").alias("n_exclamations"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.expr(r"filter(split(text, '\n'), line -> line RLIKE '[^ \\t-\\r]')").alias("lines"),
        F.expr("""zip_with(
            slice(zip_with(words, slice(words, 2, size(words)), (a, b) -> xxhash64(a, b)), 1, greatest(size(words) - 2, 0)),
            slice(words, 3, size(words)),
            (ab, c) -> xxhash64(ab, c))""").alias("windows"),
    )
    # Windows beside an equal one in sorted order are repeated; most texts have none and skip the sorting.
    ordered = counted.withColumn(
        "ordered",
        F.expr("""CASE WHEN size(array_distinct(windows)) < size(windows)
                  THEN sort_array(transform(windows, (hash, at) -> struct(hash, at))) END"""),
    )
    repeated = ordered.withColumn(
        "repeated",
        F.expr("""sort_array(array_distinct(flatten(filter(
            zip_with(ordered, slice(ordered, 2, size(ordered)), (a, b) -> IF(a.hash = b.hash, array(a.at, b.at), NULL)),
            pair -> pair IS NOT NULL))))"""),
    )
    return repeated.select(
        "row", "n_words", "word_chars", "n_symbols", "n_exclamations", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # A repeated window adds as many words as it reaches beyond the one before.
        F.expr("""coalesce(aggregate(
            zip_with(repeated, slice(repeated, 2, size(repeated)), (a, b) -> least(3, coalesce(b - a, 3))),
            0L, (total, words) -> total + words), 0L)""").alias("n_repeat_words"),
    )


def votes() -> list[Column]:
    """One column per rule: 1 passes, -1 fails, 0 abstains."""
    return [
        F.expr(f"CASE WHEN n_words = 0 THEN 0 WHEN {fails} THEN -1 WHEN {passes} THEN 1 ELSE 0 END").alias(name)
        for name, (fails, passes) in RULES.items()
    ]


def _base_failed() -> Column:
    return F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 50 * n_words")


@dataclass(frozen=True)
class RuleWeights:
    """What votes say: log odds of a good text before any vote, and what each rule's fail and pass add."""

    prior: float
    by_vote: dict[str, tuple[float, float]]

    def probability(self) -> Column:
        """Probability that a text is good, from the rules' votes on its signals."""
        odds = F.lit(self.prior)
        for vote, (fails, passes) in zip(votes(), self.by_vote.values()):
            odds += F.when(vote == -1, fails).when(vote == 1, passes).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rule_weights(signals: DataFrame, turns: int = 50) -> RuleWeights:
    """Estimates the rules' accuracies by expectation-maximisation over all texts that pass the base test.

    A rule has a chance to fail a bad text and one to fail a good text, given that it votes;
    the first is never the smaller one, so a fail never speaks for a text. An abstention says
    nothing. The driver receives one count for each pattern of votes that occurs. Without any
    text the starting values stay.
    """
    names = list(RULES)
    patterns = [
        (tuple(row[name] for name in names), row["count"])
        for row in signals.filter(~_base_failed()).select(votes()).groupBy(*names).count().collect()
    ]
    fails = {name: (0.15, 0.005) for name in names}  # of bad texts, of good ones
    good_share = 0.9
    for _ in range(turns if patterns else 0):
        failed, voted = {name: [0.0, 0.0] for name in names}, {name: [0.0, 0.0] for name in names}
        mass = [0.0, 0.0]
        for pattern, count in patterns:
            odds = math.log(good_share / (1 - good_share))
            for name, vote in zip(names, pattern):
                bad, good = fails[name]
                odds += math.log(good / bad) if vote == -1 else math.log((1 - good) / (1 - bad)) if vote == 1 else 0
            p_good = 1 / (1 + math.exp(-odds))
            for side, weight in ((0, count * (1 - p_good)), (1, count * p_good)):
                mass[side] += weight
                for name, vote in zip(names, pattern):
                    voted[name][side] += weight * (vote != 0)
                    failed[name][side] += weight * (vote == -1)
        # Rules are written to spare good texts. That belief weighs as much as all texts together,
        # since votes of a single rule could not tell its mistakes from bad texts.
        for name in names:
            bad = (failed[name][0] + 0.15) / (voted[name][0] + 1)
            good = (failed[name][1] + 0.005 * (sum(mass) + 1)) / (voted[name][1] + sum(mass) + 1)
            fails[name] = (max(bad, good), good)
        good_share = (mass[1] + 0.9) / (sum(mass) + 1)
    weights = {name: (math.log(good / bad), math.log((1 - good) / (1 - bad))) for name, (bad, good) in fails.items()}
    return RuleWeights(math.log(good_share / (1 - good_share)), weights)


def judge_documents(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its counts, `base_failed`, `quality` (probability of a good text) and `kept`.

    A document is kept if it doesn't fail the base test and is more likely good than bad.
    Null and empty texts have no words and so fail. An empty table gives no rows.
    """
    shared_root(spark)
    signals = text_signals(docs, [id_column], text_column).checkpoint()
    weights = fit_rule_weights(signals)
    return signals.select(
        "row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _base_failed().alias("base_failed"),
        weights.probability().alias("quality"),
        (~_base_failed() & (weights.probability() >= 0.5)).alias("kept"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that `judge_documents` keeps, with all their columns; those without an id stay.

    Counts are written before they are compared, since a filter on them would be planned with
    every count worked out anew for each comparison.
    """
    dropped = judge_documents(spark, docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
