"""The versioned totals store.

The store is two tables:

* rows    ``(batch_id, key, value)`` - one row per key touched by a
  micro-batch, ``value`` the key's total as of that batch;
* commits ``(batch_id, run_id, started_at, committed_at)`` - the writer's
  attempts; a batch is committed when some attempt has ``committed_at``.

Rows of batches that never committed are present and must be ignored.  A
key's current version is its row in the highest committed batch that holds
it.  Readers filter rows with a left-semi join against the committed batch
ids (one row per micro-batch; Spark broadcasts that side when its measured
size is under the broadcast threshold and shuffles both sides otherwise)
and take the highest ``(batch_id, value)`` per key, which pre-aggregates on
the map side so a key present in every batch does not pile up in one task.

A base snapshot (see :func:`write_snapshot`) can stand in for all batches up
to the one it covers; reads then combine it with the later batches only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.schema import COMMIT_STRUCT, PURCHASE_STRUCT, STORE_STRUCT

ENTRY_COLUMNS = ("key", "value", "batch_id")


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Store rows from Parquet, ``batch_id`` as BIGINT."""
    return spark.read.parquet(path).select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "key",
        "value",
    )


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Commit attempts from Parquet."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in COMMIT_STRUCT])


def commit_times(commits: DataFrame) -> DataFrame:
    """Committed batches with their commit time (earliest non-null committed_at)."""
    return (
        commits.where(F.col("committed_at").isNotNull())
        .groupBy("batch_id")
        .agg(F.min("committed_at").alias("committed_at"))
    )


def committed_rows(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Store rows of committed batches only."""
    return rows.join(commit_times(commits).select("batch_id"), "batch_id", "left_semi")


def rows_committed_between(rows: DataFrame, commits: DataFrame,
                           after: dt.datetime | None = None,
                           until: dt.datetime | None = None) -> DataFrame:
    """Rows of batches whose commit time is in ``(after, until]``."""
    times = commit_times(commits)
    if after is not None:
        times = times.where(F.col("committed_at") > F.lit(after))
    if until is not None:
        times = times.where(F.col("committed_at") <= F.lit(until))
    return rows.join(times.select("batch_id"), "batch_id", "left_semi")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per key, the value and batch_id of its highest-batch row.

    One ``max`` over ``(batch_id, value)``: a key has one row per batch, so
    the batch id alone decides, and a single buffer carries both results.
    """
    return (
        rows.groupBy("key")
        .agg(F.max(F.struct(F.col("batch_id").alias("b"), F.col("value").alias("v"))).alias("_latest"))
        .select("key", F.col("_latest.v").alias("value"), F.col("_latest.b").alias("batch_id"))
    )


def current_versions(rows: DataFrame, commits: DataFrame,
                     base: DataFrame | None = None, base_batch: int | None = None) -> DataFrame:
    """Current ``(key, value, batch_id)`` of every key with a committed version.

    With a base snapshot covering batches up to ``base_batch``, only later
    committed batches are read and combined with it.
    """
    live = committed_rows(rows, commits)
    if base is not None:
        if base_batch is not None:
            live = live.where(F.col("batch_id") > F.lit(base_batch))
        live = base.select(*STORE_STRUCT.fieldNames()).unionByName(live.select(*STORE_STRUCT.fieldNames()))
    return latest_versions(live).select(*ENTRY_COLUMNS)


def versions_as_of(rows: DataFrame, commits: DataFrame, instant: dt.datetime) -> DataFrame:
    """The store as it stood at ``instant``: batches committed at or before it."""
    return latest_versions(rows_committed_between(rows, commits, until=instant)).select(*ENTRY_COLUMNS)


def changes_since(rows: DataFrame, commits: DataFrame, instant: dt.datetime) -> DataFrame:
    """Change rows of batches committed after ``instant``, as stored."""
    return rows_committed_between(rows, commits, after=instant).select("batch_id", "key", "value")


def upsert(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert change rows into a snapshot by key; the higher batch_id wins.

    Keys only in the changes are inserted; nothing is deleted.
    """
    columns = list(ENTRY_COLUMNS)
    return latest_versions(snapshot.select(*columns).unionByName(changes.select(*columns))).select(*columns)


def empty_entries(spark: SparkSession, value_type: str = PURCHASE_STRUCT.simpleString()) -> DataFrame:
    """Zero store entries with the full entry schema.

    The optimizer sees that there are none, so joins with them read nothing.
    """
    columns = {"key": "string", "value": value_type, "batch_id": "bigint"}
    return spark.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in columns.items()]).limit(0)


def write_snapshot(entries: DataFrame, path: str, log_seq: int | None = None) -> int | None:
    """Write ``entries`` as a base snapshot and return the batch it covers.

    The snapshot is ``path/entries`` (Parquet) plus ``path/covers`` holding
    the highest batch_id it includes, written last so that a reader never
    sees entries without their mark.  ``log_seq`` is kept there too: the log
    position up to which records were folded into the entries, if any were.
    """
    entries = entries.select(*ENTRY_COLUMNS)
    entries.write.mode("errorifexists").parquet(f"{path}/entries")
    spark = entries.sparkSession
    stored = spark.read.parquet(f"{path}/entries")
    covers = stored.agg(F.max("batch_id").alias("covers_batch_id"), F.lit(log_seq).cast("bigint").alias("log_seq"))
    covers.coalesce(1).write.mode("errorifexists").parquet(f"{path}/covers")
    row = spark.read.parquet(f"{path}/covers").first()
    return None if row is None else row["covers_batch_id"]


def read_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, int | None]:
    """A base snapshot written by :func:`write_snapshot` and the batch it covers."""
    covers = spark.read.parquet(f"{path}/covers").first()
    entries = spark.read.parquet(f"{path}/entries").select(*ENTRY_COLUMNS)
    return entries, (None if covers is None else covers["covers_batch_id"])


def folded_log_seq(spark: SparkSession, path: str) -> int | None:
    """The log position up to which a base snapshot holds the log's records."""
    return spark.read.parquet(f"{path}/covers").first()["log_seq"]
