"""From raw documents to packed training sequences, one written stage after another.

Each stage works on all documents that the stage before has kept, and is written as Parquet
in the shared checkpoint folder before the next one reads it, so a lost executor costs only
work of the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import cotraining, near_duplicates, packing, quality_rules, secrets
from meterlake.sources.lake import shared_root


def reject_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the weighed quality rules."""
    return quality_rules.keep_good_documents(spark, docs)


def reject_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier holds to be bad.

    It learns from the raw documents, since earlier stages may have left no bad examples.
    """
    raw, labels = (spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in ("documents", "labels"))
    return cotraining.keep_good_documents(spark, docs, labels, learn_from=raw)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(spark, docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces live-looking credentials in the texts."""
    return secrets.redact_live_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all tokens of all documents in sequences of 2048."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the documents in `sf_dir` that pass all stages.

    Every stage's output stays in a new folder of its own below the shared checkpoint folder.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
