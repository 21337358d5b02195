"""Streaming jobs whose micro-batches are merged into a table.

Each runs over what is available, with its checkpoints, table and outputs in one
work folder; run again with that folder, it goes on where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import audit, keyed
from keytally.session import new_work_dir, table_path
from keytally.sources import log as L
from keytally.sources import store as S
from keytally.streaming import merge
from keytally.streaming import source as src
from keytally.streaming.records import DecodedRecords
from keytally.streaming.table import StoreWriter


def _merge_available(spark: SparkSession, landed: DataFrame, work: str, step: merge.Merge) -> StoreWriter:
    """Decode what has landed and merge it into the work folder's table."""
    decoded, table = DecodedRecords(work), StoreWriter(spark, os.path.join(work, "table"))
    decoded.start(landed)
    merge.start_merging(spark, decoded.stream(spark), table, step, os.path.join(work, "checkpoints", "merge")).awaitTermination()
    return table


def feed_changes(spark: SparkSession, landed: DataFrame, work: str) -> DataFrame:
    """Append every change of a total to the feed in ``work``; returns the feed so far."""
    feed = merge.ChangeFeed(work)
    _merge_available(spark, landed, work, feed.merge)
    return feed.changes(spark)


def stream_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A live feed of the topic: a name's new total after every single purchase."""
    landed = src.log_stream(spark, src.stored_table(data_dir, "purchase_log"))
    return feed_changes(spark, landed, new_work_dir(spark, "stream_changelog"))


def read_positions(offsets: DataFrame, commits: DataFrame, log: DataFrame, first_start) -> DataFrame:
    """Per partition, where the last committed batch that read from it stopped.

    A partition that no committed batch has read starts with the first record
    published since the application's first start.
    """
    read = offsets.join(S.commit_times(commits), "batch_id", "left_semi").groupBy("partition").agg(
        (F.max_by("last_offset", "batch_id") + 1).alias("after")
    )
    starts = audit.start_positions(log, first_start)
    return starts.join(read, "partition", "full").select("partition", F.coalesce("after", "next_offset").alias("next_offset"))


def take_over(spark: SparkSession, entries: DataFrame, positions: DataFrame, log_path: str, work: str) -> DataFrame:
    """Go on from another application's totals and read positions; returns the totals.

    The first run in ``work`` stores both; later ones resume, whatever they are given.
    """
    table = StoreWriter(spark, os.path.join(work, "table"))
    if not table.has_committed():
        table.write_batch(entries, -1, run_id=0)
        src.save_positions(positions, work)
    landed = src.from_positions(src.log_stream(spark, log_path), src.start_positions(spark, work))
    return keyed.project_values(_merge_available(spark, landed, work, merge.add_purchases).current())


def take_over_group_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new application goes on from the running service's store, without reset, gap or double count."""
    read = lambda table: spark.read.parquet(table_path(data_dir, table))
    rows, commits = S.read_rows(spark, table_path(data_dir, "group_store")), S.read_commits(spark, table_path(data_dir, "store_commits"))
    value = F.struct("value.id", "value.name", F.coalesce("value.price", F.lit(0.0)).alias("price"), "value.currency", "value.timestamp")
    entries = S.current_versions(rows, commits).select("key", value.alias("value"))
    log = L.read_log(spark, table_path(data_dir, "purchase_log"))
    positions = read_positions(read("store_offsets"), commits, log, audit.first_start(read("app_runs")))
    return take_over(spark, entries, positions, src.stored_table(data_dir, "purchase_log"), new_work_dir(spark, "take_over_group_store"))
