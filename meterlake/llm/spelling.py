"""Spelling variants: frequent words and the rarer words one character away from them.

Two words that differ by one character agree in the first or in the second half of either. So
every word is searched for twice, in an index of the words that share its first half, read
forwards, and in one of those that share its second half, read backwards (`fm_index`). The
halves also deal the vocabulary out to the indexes, so each index holds a bounded number of
words however many there are. What comes back is one row for each word and index, not pairs.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.batches import starts_of
from meterlake.llm.fm_index import WordIndex, near_words
from meterlake.sources.lake import shared_root

LETTERS = "[A-Za-zÀ-ÿ]"

# Shorter words have so many neighbours that one error says little.
LEAST_LENGTH = 7

# Words that one index holds.
INDEX_WORDS = 50_000

# Times a word must be as frequent as another to be its form.
LEAD = 10


def letter_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """doc_id and `word` of every run of Latin letters in `docs` (doc_id, text); only A-Z are lower-cased. Shorter runs are left out."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 2) -> DataFrame:
    """`word` and `n`, how often it occurs; shorter and rarer words are left out."""
    counted = words.select("word").filter(F.length("word") >= least_length).groupBy("word")
    return counted.agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _search(part: pa.Table) -> pa.Table:
    """For each word that asks: how many words of the index are near it, and the most frequent of them."""
    asks = part["asks"].to_numpy()
    backward = part["backward"][0].as_py()

    def spelled(words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        words = words.to_pylist()
        text = "".join(word[::-1] if backward else word for word in words)
        return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64), starts_of([len(word) for word in words])

    # By frequency, ties in the order of the words, so that the smallest number is the best.
    members = part.filter(pa.array(~asks)).sort_by([("n", "descending"), ("word", "ascending")])
    queries = part.filter(pa.array(asks))
    codes, starts = spelled(queries["word"])
    halves = (np.diff(starts) + backward) // 2
    query, word = near_words(WordIndex(*spelled(members["word"])), codes, starts, halves, strict=backward)
    n_near = np.bincount(query, minlength=len(queries))
    best = np.full(len(queries), len(members))
    np.minimum.at(best, query, word)
    best = pa.array(best, mask=n_near == 0)
    return pa.table({
        "word": queries["word"], "n": queries["n"], "n_near": pa.array(n_near),
        "form": members["word"].take(best), "form_n": members["n"].take(best),
    })


def near_counts(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """Every word (`word`, `n`) with `n_near`, the number of words one character away, and the most frequent of
    them, `near` and its `near_n` (ties: the smallest). Words need at least two characters and occur once."""
    length = F.length("word")

    def rows(backward: bool) -> list[Column]:
        own, others = ((length + 1, (length, length + 2)) if backward else (length, (length - 1, length + 1)))
        kinds = [(own, True), *((other, False) for other in others)]
        return [F.struct(F.lit(backward).alias("backward"), F.floor(n / 2).cast("int").alias("half"), F.lit(asks).alias("asks")) for n, asks in kinds]

    dealt = words.select("word", "n", F.inline(F.array(*rows(False), *rows(True))))
    shared = F.when(F.col("backward"), F.right("word", F.col("half"))).otherwise(F.left("word", F.col("half")))
    dealt = dealt.withColumn("key", F.xxhash64("half", shared))
    blocks = -(-words.count() * 2 // index_words) or 1
    # Halves that more words share than an index holds: no more than there are indexes.
    large = dealt.filter("NOT asks").groupBy("backward", "key").count().filter(F.col("count") > index_words)
    large = large.select("backward", "key", F.ceil(F.col("count") / index_words).cast("int").alias("parts"))
    every_part = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    one_part = F.array(F.pmod(F.hash("word"), F.coalesce("parts", F.lit(1))))
    dealt = dealt.join(F.broadcast(large), ["backward", "key"], "left").withColumn(
        "part", F.explode(F.when(F.col("asks"), every_part).otherwise(one_part))
    )
    block = F.pmod(F.col("key") % blocks + F.col("part"), F.lit(blocks)).alias("block")
    found = dealt.select("word", "n", "backward", "asks", block).groupBy("backward", "block").applyInArrow(
        _search, "word string, n long, n_near long, form string, form_n long"
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form")))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("near"), (-F.col("best")["col1"]).alias("near_n")
    )


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """`word` and `root`: where the forms (`word`, `form`) lead to in the end. They must not go in circles.

    Each turn doubles the steps taken. As a form is more frequent by `LEAD`, chains are short.
    """
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further").checkpoint()
        links = longer.drop("further")
        if longer.filter("further IS NOT NULL").isEmpty():
            return links


def spelling_variants(spark: SparkSession, words: DataFrame, lead: int = LEAD, index_words: int = INDEX_WORDS) -> DataFrame:
    """Every word with the form that it is likely a variant of, and the root of its group.

    `words` has `word` (unique, at least two characters) and `n`. A word's `form` is the most
    frequent word that differs by exactly one inserted, deleted or replaced character, if it
    is `lead` times as frequent or more, else null; `form_n` is its count. `root` is the form
    of the form and so on, or the word itself; words with one root are a group. `n_near` counts
    the near words. A table without words gives no rows.
    """
    shared_root(spark)
    words = words.checkpoint()
    leads = F.col("near_n") >= lead * F.col("n")
    found = near_counts(words, index_words).select(
        "word", F.when(leads, F.col("near")).alias("form"), "n", "n_near", F.when(leads, F.col("near_n")).alias("form_n")
    ).checkpoint()
    roots = last_forms(spark, found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`spelling_variants` of the words of all documents (doc_id, text); null and empty texts have none."""
    return spelling_variants(spark, word_counts(letter_runs(docs)))
