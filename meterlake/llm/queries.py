"""The operators of this package over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.cotraining import classify_documents
from meterlake.llm.licenses import find_licenses
from meterlake.llm.near_duplicates import near_duplicates
from meterlake.llm.mixing import mix_documents
from meterlake.llm.nearest import top_inner_products
from meterlake.llm.packing import pack_documents
from meterlake.llm.phrases import collocations
from meterlake.llm.pieces import count_tokens, decode_documents, encode_documents
from meterlake.llm.quality_rules import judge_documents
from meterlake.llm.secrets import find_secrets, spans_text
from meterlake.llm.window_lm import score_documents


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens, without the tokens."""
    return pack_documents(spark, _table(spark, data_dir, "documents")).drop("token_ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates on two-word shingles."""
    return near_duplicates(spark, _table(spark, data_dir, "documents"), shingle=2)


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text counts, the probability that it is good, and whether it is kept."""
    return judge_documents(spark, _table(spark, data_dir, "documents"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its secrets; three kinds are also counted, and their spans hashed."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    counts = [
        F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    base = F.sha2(spans_text("secrets", ("assign", "access", "hex")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, spans_text("secrets").alias("spans"), "secrets")


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licenses that it names or quotes."""
    return find_licenses(_table(spark, data_dir, "documents"))


def documents_by_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality as learnt from the table of labels."""
    return classify_documents(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_and_decoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    return decode_documents(encode_documents(_table(spark, data_dir, "documents"), _piece_model()), _piece_model())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces each document has."""
    return count_tokens(_table(spark, data_dir, "documents"), _piece_model())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, among all others."""
    return top_inner_products(spark, _table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pseudo-log-likelihood under a network trained on all documents."""
    return score_documents(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that a mix by source takes from it, in training order."""
    return mix_documents(spark, _table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language."""
    return collocations(spark, _table(spark, data_dir, "documents"))
