"""Streams over arriving raw trip files.

* `run_incremental_ingest` appends each new batch of files to a bronze layer
  through Spark's exactly-once file sink; the checkpoint remembers which files
  were processed, so a restart neither skips nor repeats a file.
* `run_daily_merge` keeps the daily summary current: each batch's silver rows
  are stored by pickup date, and only the dates the batch touches are
  recomputed over all rows seen so far and merged into the summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.gold import daily_summary
from meterlake.operators.silver import DEFAULT_BATCH_LABEL, add_ingestion_metadata, silver_from_raw
from meterlake.sources.lake import file_facts, shared_root
from meterlake.sources.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, RAW_SCHEMA
from meterlake.streaming.runtime import file_stream, path_exists, settle, start_stream

DAILY_COLUMNS = [
    "trip_date", "pickup_month", "total_trips", "daily_revenue", "avg_distance", "avg_fare",
    "active_pickup_zones",
]


def trip_file_source(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw trip files arriving in a folder, read under the fixed raw schema."""
    reader = file_stream(spark).schema(RAW_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def new_files(spark: SparkSession, source_dir: str, file_glob: str, noted: str) -> DataFrame:
    """The source's files that `noted`, the table of processed files, doesn't hold yet.

    A stream reads each file once. One rewritten under its old name would be passed over in
    silence, so it raises an error here.
    """
    shared_root(spark)
    files = file_facts(spark, source_dir, file_glob)
    if path_exists(spark, noted):
        before = spark.read.parquet(noted).select("path", F.struct("modificationTime", "length").alias("before"))
        files = files.join(before, "path", "left")
        changed = files.filter(F.col("before") != F.struct("modificationTime", "length")).select("path").first()
        if changed:
            raise ValueError(f"{changed[0]} has changed since it was processed; add new rows as new files")
        files = files.filter("before IS NULL").drop("before")
    return files.checkpoint()


def run_incremental_ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    batch_label: str = DEFAULT_BATCH_LABEL,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append every not-yet-ingested file to bronze (partitioned by vendor), then stop
    (or keep running every `every`; the query is returned).

    ingestion_timestamp is the time of the micro-batch that wrote the row. Raises an error if
    a file that an earlier run has finished was rewritten since.
    """
    files = new_files(spark, source_dir, file_glob, f"{checkpoint}-files")
    rows = add_ingestion_metadata(
        trip_file_source(spark, source_dir, file_glob, max_files_per_trigger), batch_label
    )
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy("VendorID")
        .option("checkpointLocation", checkpoint)
    )
    running = settle([start_stream(writer, every, bronze_path)], every, timeout_s)
    if not running:
        files.write.mode("append").parquet(f"{checkpoint}-files")
    return running


def read_incremental_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows committed by the stream (the sink's log names the committed files)."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path).select(*BRONZE_COLUMNS)


@dataclass(frozen=True)
class DailyMergePaths:
    root: str

    @property
    def seen(self) -> str:
        """Silver rows of every applied batch, partitioned by pickup date and batch."""
        return f"{self.root}/silver_seen"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def merge_daily_batch(spark: SparkSession, raw_batch: DataFrame, batch_id: int, paths: DailyMergePaths) -> None:
    """Store one batch's silver rows and recompute the dates it touches.

    The batch's rows go to partitions (trip_date, batch_id), overwritten as a
    unit, so replaying the batch replaces rather than adds. The touched dates
    are recomputed from every stored row of those dates (partition pruning
    reads nothing else) and replace their rows in the summary.
    """
    silver = silver_from_raw(raw_batch).withColumns(
        {"trip_date": F.to_date("tpep_pickup_datetime"), "batch_id": F.lit(batch_id).cast("bigint")}
    )
    silver = silver.checkpoint()
    touched = [r[0] for r in silver.select("trip_date").distinct().collect()]
    if not touched:
        return
    (
        silver.write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("trip_date", "batch_id")
        .parquet(paths.seen)
    )
    seen = spark.read.parquet(paths.seen).filter(F.col("trip_date").isin(touched))
    fresh = daily_summary(seen.drop("trip_date", "batch_id")).select(*DAILY_COLUMNS)
    # Only the touched dates are replaced; a stopped write is made good by replaying the batch.
    (
        fresh.repartition("trip_date").write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("trip_date")
        .parquet(paths.daily)
    )


def run_daily_merge(
    spark: SparkSession,
    source_dir: str,
    paths: DailyMergePaths,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Apply every not-yet-applied trip file to the daily summary, then stop (or keep running).

    Raises an error if a file that an earlier run has finished was rewritten since.
    """
    files = new_files(spark, source_dir, file_glob, f"{paths.checkpoint}-files")
    writer = (
        trip_file_source(spark, source_dir, file_glob, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: merge_daily_batch(spark, df, bid, paths))
        .option("checkpointLocation", paths.checkpoint)
    )
    running = settle([start_stream(writer, every)], every, timeout_s)
    if not running:
        files.write.mode("append").parquet(f"{paths.checkpoint}-files")
    return running


def read_daily(spark: SparkSession, paths: DailyMergePaths) -> DataFrame:
    daily = spark.read.parquet(paths.daily)
    return daily.withColumn("trip_date", F.col("trip_date").cast("date")).select(*DAILY_COLUMNS)
