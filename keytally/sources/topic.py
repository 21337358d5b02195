"""A file-backed topic: append-only Parquet records with ``key`` and ``value``.

Records land as ``(seq, partition, offset, key, value, published_at)``, the
same shape as a landed Kafka topic, so every reader in this package works on
either.  A whole request batch goes to one partition: the one of its key, or
with a null key any, as a producer's sticky partitioner sends it.

``number`` gives a batch of records the positions behind those already there,
without gaps.

With a Kafka connector on the classpath, ``publish_kafka`` writes the same
``key``/``value`` columns to a real topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keytally.schema import LOG_STRUCT

#: Topic files written here also tell the request and position of each record.
NUMBERED_STRUCT = StructType([StructField("request_seq", LongType()), StructField("pos", IntegerType()), *LOG_STRUCT])


def new_topic(partitions: int) -> dict[int, tuple[int, int]]:
    """The ends of an empty topic."""
    return {p: (-1, -1) for p in range(partitions)}


def topic_ends(topic: DataFrame) -> dict[int, tuple[int, int]]:
    """Per topic partition, its largest offset and seq."""
    ends = topic.groupBy("partition").agg(F.max("offset"), F.max("seq"))
    return {p: (offset, seq) for p, offset, seq in ends.collect()}


def _earlier(counts: DataFrame, name: str, *group: str) -> DataFrame:
    """Add ``name``: the records of earlier requests, in the same group.

    Requests are summed in blocks of 65,536 ``request_seq`` values, and then the
    blocks, so that a window over all requests never lies in one task.
    """
    before = lambda order, *keys: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_block", F.shiftright("request_seq", 16))
    blocks = counts.groupBy(*group, "_block").agg(F.sum("records").alias("_sum"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_sum").over(before("_block", *group)), F.lit(0))).drop("_sum")
    inside = F.coalesce(F.sum("records").over(before("request_seq", *group, "_block")), F.lit(0))
    joined = counts.withColumn("_inside", inside).join(blocks, [*group, "_block"])
    return joined.withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside", "_block")


def number(records: DataFrame, ends: dict[int, tuple[int, int]], partition: Column | None = None) -> DataFrame:
    """Place ``(request_seq, pos, key, value)`` rows behind a topic's ``ends``.

    ``seq`` rises with ``(request_seq, pos)`` over all, and ``offset`` within each
    partition, both without gaps.  Records with equal keys share a partition.
    ``partition`` places them otherwise.  ``records`` is read twice, so it should be
    stored.
    """
    partitions = sorted(ends)
    spread = F.when(F.col("key").isNull(), F.col("request_seq")).otherwise(F.xxhash64("key"))
    own = F.get(F.array(*map(F.lit, partitions)), F.pmod(spread, F.lit(len(partitions))).cast("int"))
    last = F.create_map(*(F.lit(x) for p in partitions for x in (p, ends[p][0])))
    last_seq = max(seq for _, seq in ends.values())
    counts = records.groupBy("request_seq", (own if partition is None else partition).alias("partition")).agg(F.count("*").alias("records"))
    starts = _earlier(_earlier(counts, "_seq"), "_offset", "partition").drop("records")
    return records.join(starts, "request_seq").select(
        "request_seq",
        "pos",
        (F.col("_seq") + F.col("pos") + F.lit(last_seq + 1)).alias("seq"),
        F.col("partition").cast("int").alias("partition"),
        (F.col("_offset") + F.col("pos") + last[F.col("partition")] + 1).alias("offset"),
        F.col("key").cast("string").alias("key"),
        "value",
        F.current_timestamp().alias("published_at"),
    )


def publish_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` records to a Kafka topic (needs the connector)."""
    (
        records.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
