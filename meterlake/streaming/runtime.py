"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

# Spark passes over files that are older than the newest one by more than this; by default by a week.
ANY_AGE = "36500d"


def file_stream(spark: SparkSession) -> DataStreamReader:
    """A reader for streams of files that misses none, however old its time stamp."""
    return spark.readStream.option("maxFileAge", ANY_AGE)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def await_query(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def start_stream(writer: DataStreamWriter, every: str | None = None, path: str | None = None) -> StreamingQuery:
    """Start a stream that processes what is available and stops, or, with `every`
    (for example "1 minute"), keeps running with a processing-time trigger."""
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def settle(queries: list[StreamingQuery], every: str | None, timeout_s: float | None) -> list[StreamingQuery]:
    """Wait for available-now queries; return continuous ones to the caller still running."""
    if every:
        return queries
    for query in queries:
        await_query(query, timeout_s)
    return []


def table_files(data_dir: str, name: str) -> str:
    """Where a file stream finds a table that is a single file or a folder of part files.

    A stream takes a plain path for a folder; written as a pattern, it may be either.
    """
    return f"{data_dir}/{name}.parque[t]"
