"""A session builder with settings suited to large trip tables.

Jobs never change the session they are given; this builder is for users
starting their own application. Shuffle width is set high and left to
adaptive execution to coalesce, skewed join partitions are split at run
time, and scan splits are sized so a task holds a bounded slice of a file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Bytes of input per scan task, and a shuffle width that adaptive execution
# coalesces down for small stages.
SCAN_SPLIT_BYTES = 256 * 1024 * 1024
DEFAULT_SHUFFLE_PARTITIONS = 4000


def build_session(
    app_name: str = "meterlake",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int = DEFAULT_SHUFFLE_PARTITIONS,
    master: str | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for large inputs.

    `checkpoint_dir` must be a folder every executor can reach (HDFS, S3,
    ABFS, ...); written layers and stream checkpoints live under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
