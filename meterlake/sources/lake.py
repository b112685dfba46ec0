"""Lake storage: reading raw inputs and reading and writing the Parquet layers.

Layer writes always replace the earlier output (`mode("overwrite")`), so a
rerun never appends twice. Row counts are taken with `DataFrame.observe` during
the write itself rather than by a second pass over the data.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.schema import FEED_SCHEMA, RAW_SCHEMA, ZONE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table stored as `<data_dir>/<name>.parquet`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip files under the fixed 19-column schema.

    A column missing from a file reads as NULL and a narrower integer widens;
    no schema is inferred, so every file yields the same columns and types.
    """
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup (one row per LocationID)."""
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Trip-feed messages as delivered, one row per delivered message."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_layer(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A written layer with partition discovery.

    Partition columns come back last, so callers pass `columns` to restore the
    layer's column order by name.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the layer at `path` with `df`; returns the number of rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Lineage cuts, stream checkpoints and written layers live under it. Only a
    local-mode session without a checkpoint folder gets a fresh private one (as
    in tests); on a cluster the setting is required.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="meterlake-")
    spark.sparkContext.setCheckpointDir(root)
    return _checkpoint_dir(spark).rstrip("/")


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """Stable lake folder for the inputs in `data_dir`, under the shared root.

    Reruns over the same inputs write to the same place and so replace their
    earlier outputs; other inputs get their own folder. The folder also names
    the library version, so stream checkpoints written by another version are
    never resumed by this one.
    """
    from meterlake import __version__

    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tag = os.path.basename(norm.rstrip("/")) or "data"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/meterlake-{__version__}/{tag}-{digest}"


def file_facts(spark: SparkSession, files: str, file_glob: str = "*.parquet") -> DataFrame:
    """Path, modificationTime and length of the files in a folder or pattern; contents are not read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
    return reader.load(files).select("path", "modificationTime", "length")


def local_path(path: str) -> str:
    """Filesystem path for a `file:` URI or plain path (used only for embedded databases)."""
    return path[len("file:"):] if path.startswith("file:") else path
