"""Which log records the store's micro-batches read, and how late they commit.

A micro-batch reads a range of offsets in each topic partition.  Ranges meet
records in blocks of ``BLOCK`` offsets: a range is cut at the blocks' borders,
and each block sorts its records and range ends by offset.  No task gets a whole
topic partition, and no pairs of ranges and records are built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.operators.reduce import named
from keytally.sources.store import commit_times

BLOCK = 1 << 16


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK).cast("bigint")


def _cut(ranges: DataFrame) -> DataFrame:
    """Ranges cut at the borders of blocks, with their ``block``."""
    blocks = F.sequence(_block("first_offset"), _block("last_offset"))
    cut = ranges.where("first_offset <= last_offset").withColumn("block", F.explode(blocks))
    return cut.withColumns({
        "first_offset": F.greatest("first_offset", F.col("block") * BLOCK),
        "last_offset": F.least("last_offset", F.col("block") * BLOCK + (BLOCK - 1)),
    })


def committed_ranges(offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """The offset ranges that committed micro-batches read."""
    return offsets.join(commit_times(commits).select("batch_id"), "batch_id", "left_semi")


def commit_lag(log: DataFrame, offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed batch, its commit time against its newest record's publication.

    ``published_at`` never falls as offsets rise, so a range's newest record is
    the last one at or before the range's end.  A batch without any record gets
    nulls.
    """
    ends = _cut(committed_ranges(offsets, commits)).select(
        "partition", "block", F.col("last_offset").alias("offset"), F.lit(1).alias("end"), "batch_id", "first_offset",
        F.lit(None).cast("struct<offset:bigint,published_at:timestamp>").alias("record"),
    )
    records = log.select(
        "partition", _block("offset").alias("block"), "offset", F.lit(0).alias("end"),
        F.struct("offset", "published_at").alias("record"),
    )
    so_far = Window.partitionBy("partition", "block").orderBy("offset", "end").rowsBetween(Window.unboundedPreceding, 0)
    newest = (
        records.unionByName(ends, allowMissingColumns=True)
        .withColumn("last", F.last("record", ignorenulls=True).over(so_far))
        .where("end = 1 and last.offset >= first_offset")
        .groupBy("batch_id")
        .agg(F.max("last.published_at").alias("newest_published_at"))
    )
    lag = (F.unix_micros("committed_at") - F.unix_micros("newest_published_at")) / 1_000_000
    return commit_times(commits).join(newest, "batch_id", "left").select(
        "batch_id", "committed_at", "newest_published_at", lag.alias("lag_seconds")
    )


def misread_ranges(ranges: DataFrame) -> DataFrame:
    """Offset ranges that ``ranges`` skip (``reads`` 0) or hold more than once.

    Only offsets between a partition's first and last read one count.  The work
    follows the number of micro-batches, not the log.
    """
    turns = (
        ranges.select("partition", F.col("first_offset").alias("at"), F.lit(1).alias("step"))
        .unionByName(ranges.select("partition", (F.col("last_offset") + 1).alias("at"), F.lit(-1).alias("step")))
        .groupBy("partition", "at").agg(F.sum("step").alias("step"))
    )
    by_offset = Window.partitionBy("partition").orderBy("at")
    return turns.select(
        "partition",
        F.col("at").alias("first_offset"),
        (F.lead("at").over(by_offset) - 1).alias("last_offset"),
        F.sum("step").over(by_offset).alias("reads"),
    ).where("reads <> 1 and last_offset is not null")


def drift_corrections(records: DataFrame, misread: DataFrame) -> DataFrame:
    """Per name, what to add to its stored total for records in ``misread`` ranges."""
    starts = _cut(misread).select(
        "partition", "block", F.col("first_offset").alias("offset"), F.lit(0).alias("is_record"),
        F.struct("last_offset", "reads").alias("range"),
    )
    placed = records.select(
        "partition", _block("offset").alias("block"), "offset", F.lit(1).alias("is_record"), "name", "price"
    )
    so_far = Window.partitionBy("partition", "block").orderBy("offset", "is_record").rowsBetween(Window.unboundedPreceding, 0)
    hit = (
        placed.unionByName(starts, allowMissingColumns=True)
        .withColumn("range", F.last("range", ignorenulls=True).over(so_far))
        .where("is_record = 1 and offset <= range.last_offset")
        .select("name", "price", F.col("range.reads").alias("reads"))
    )
    return named(hit).groupBy("name").agg(
        F.count_if(F.col("reads") == 0).alias("missed"),
        F.sum(F.greatest(F.col("reads") - 1, F.lit(0))).alias("repeated"),
        F.sum(F.col("price") * (1 - F.col("reads"))).alias("correction"),
    )
