"""Streaming sources: the landed topic and request batches as unbounded streams.

A file topic is a folder of Parquet files; new files are new records.  Kafka
works the same way through ``kafka_log_stream`` (needs the connector jar):
its ``partition``/``offset``/``timestamp`` columns map onto the landed shape.

Starting "from latest" on first start: the file source has no starting
offsets, so the job saves one for each partition beside its checkpoint on first
start and filters by them on every start.  Later starts, and rebuilds into a new
table, reuse the saved positions, so they start from the same place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import audit
from keytally.schema import LOG_STRUCT, REQUEST_STRUCT
from keytally.session import read_parquet_if_present, table_path
from keytally.sources.log import read_log


# Most input of one micro-batch, so that a long backlog comes in several.
TRIGGER_BYTES = 64 << 30


def stored_table(data_dir: str, name: str) -> str:
    """A path pattern that matches table ``name`` alone, be it a file or a folder.

    A file stream reads a folder by its path, but a single file only by a pattern.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records at ``path`` as a stream, read from the earliest file."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", TRIGGER_BYTES)
    return spark.readStream.schema(LOG_STRUCT).option(*limit).parquet(path)


def kafka_log_stream(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest") -> DataFrame:
    """A Kafka topic in the landed shape; ``seq`` orders by (offset, partition)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        (F.col("offset") * F.lit(1 << 16) + F.col("partition")).alias("seq"),
        F.col("partition"),
        F.col("offset"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
    )


def request_stream(spark: SparkSession, path: str) -> DataFrame:
    """Request batches at ``path`` as a stream."""
    return spark.readStream.schema(REQUEST_STRUCT).option("maxBytesPerTrigger", TRIGGER_BYTES).parquet(path)


def start_positions(spark: SparkSession, job_dir: str, log_path: str | None = None, first_start_us: int = 0) -> dict[int, int]:
    """Per partition, the offset that a job's streams start from.

    Saved beside the job's checkpoints on its first start, from what the log at
    ``log_path`` holds then: the first record published at or after
    ``first_start_us``, or the end of the partition.  Every later start, and a
    rebuild into a new table, reads the saved positions, whatever else is given.
    """
    path = positions_path(job_dir)
    saved = read_parquet_if_present(spark, path)
    if saved is None:
        if log_path is None:
            raise FileNotFoundError(f"no start positions are saved at {path}")
        save_positions(audit.start_positions(read_log(spark, log_path), F.timestamp_micros(F.lit(first_start_us))), job_dir)
        saved = spark.read.parquet(path)
    return {r["partition"]: r["next_offset"] for r in saved.collect()}


def save_positions(positions: DataFrame, job_dir: str) -> None:
    """Save ``(partition, next_offset, ...)`` as the start of a job's streams."""
    positions.coalesce(1).write.mode("errorifexists").parquet(positions_path(job_dir))


def from_positions(records: DataFrame, positions: dict[int, int]) -> DataFrame:
    """Records from the start positions on; a partition that is new since is read whole."""
    if not positions:
        return records
    starts = F.map_from_arrays(F.lit(list(positions)), F.lit(list(positions.values())).cast("array<bigint>"))
    return records.where(F.col("offset") >= F.coalesce(F.try_element_at(starts, F.col("partition")), F.lit(0)))


def positions_path(job_dir: str) -> str:
    """Where a job keeps its start positions, beside its checkpoints."""
    return os.path.join(job_dir, "start_positions")


def first_start_us(runs: DataFrame) -> int:
    """The application's first start, in epoch microseconds, from its run log."""
    return runs.agg(F.unix_micros(F.min("started_at"))).first()[0]
