"""The totals table as a change stream.

``running_totals`` is the finest grain: the total of a name after each of
its records.  A plain window partitioned by name would send every record of
a hot name to one task, so the running sum is computed in levels:

1. records are cut into arrival buckets (``seq div bucket_size``); a window
   partitioned by ``(name, bucket)`` gives the running sum inside a bucket;
2. per ``(name, bucket)`` totals (a small table) are prefix-summed inside
   groups of buckets, and per ``(name, group)`` totals across groups, giving
   each bucket's starting offset; the name's first id and currency come from
   a ``min`` over ``(seq, id, currency)``;
3. the offsets are joined back on ``(name, bucket)``, the same keys the big
   side is already partitioned on.

``coalesce_changes`` keeps one upsert per changed name per micro-batch: the
running row of the name's last record in that batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.operators.reduce import named

# Records per arrival bucket: large enough that the per-bucket table stays
# small, small enough that a name holding a third of the log spans many
# buckets (and so many tasks).
DEFAULT_BUCKET_SIZE = 1 << 16
# Buckets per super-bucket: bounds the prefix-sum window over buckets.
BUCKETS_PER_GROUP = 1 << 12
BEFORE_ALL_GROUPS = -(1 << 63)


def running_totals(records: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE,
                   buckets_per_group: int = BUCKETS_PER_GROUP) -> DataFrame:
    """One row per record with a non-null name: the name's total after it.

    ``id`` and ``currency`` are the name's first record's; ``price`` sums the
    name's prices up to and including this seq; ``timestamp`` is this
    record's own.

    Every window is bounded: records per ``(name, bucket)``, buckets per
    ``(name, group)`` and groups per name, so no task receives a whole hot
    name however long the log grows.  ``records`` is read by several
    branches; pass a stored table (not a fresh decode) so that it is
    computed once.
    """
    rows = named(records).select(
        "seq", "id", "name", "price", "currency", "timestamp",
        F.floor(F.col("seq") / F.lit(bucket_size)).cast("bigint").alias("_bucket"),
    )
    inside = Window.partitionBy("name", "_bucket").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial = rows.withColumn("_running", F.sum("price").over(inside))
    per_bucket = rows.groupBy("name", "_bucket").agg(
        F.sum("price").alias("_total"),
        F.min(F.struct("seq", "id", "currency")).alias("_first"),
    )
    # Records without a seq aren't listed, but count as earlier than all others.
    group_number = F.floor(F.col("_bucket") / F.lit(buckets_per_group)).cast("bigint")
    per_bucket = per_bucket.withColumn("_group", F.coalesce(group_number, F.lit(BEFORE_ALL_GROUPS)))
    before = Window.unboundedPreceding, -1
    group = Window.partitionBy("name", "_group")
    # Both branches need the same rows and columns of per_bucket, so Spark aggregates it once.
    bucket_offsets = per_bucket.select(
        "name", "_bucket", "_group",
        F.coalesce(F.sum("_total").over(group.orderBy("_bucket").rowsBetween(*before)), F.lit(0.0)).alias("_in_group"),
        F.min("_first").over(group).alias("_group_first"),
    )
    per_group = per_bucket.groupBy("name", "_group").agg(
        F.sum("_total").alias("_total"), F.min("_first").alias("_first")
    )
    earlier = Window.partitionBy("name").orderBy("_group").rowsBetween(*before)
    group_offsets = per_group.select(
        "name", "_group",
        F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)).alias("_before_group"),
        F.first("_first").over(earlier).alias("_earlier_first"),
    )
    # The name's first record lies in its earliest group.
    first = F.coalesce("_earlier_first", "_group_first")
    offsets = bucket_offsets.join(group_offsets, ["name", "_group"]).select(
        "name", "_bucket",
        (F.col("_before_group") + F.col("_in_group")).alias("_offset"),
        first["id"].alias("_id"),
        first["currency"].alias("_currency"),
    )
    return partial.join(offsets, ["name", "_bucket"]).select(
        "seq",
        F.col("_id").alias("id"),
        "name",
        (F.col("_offset") + F.col("_running")).alias("price"),
        F.col("_currency").alias("currency"),
        "timestamp",
    )


def coalesce_changes(running: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """One upsert per changed name per batch: the running row of its last
    record in the batch.  Batches here are small (one trigger's worth) and
    the aggregate is partial-then-final, so hot names do not pile up."""
    return (
        running.groupBy(batch_col, "name")
        .agg(F.max_by(F.struct("id", "price", "currency", "timestamp"), "seq").alias("v"))
        .select(batch_col, "v.id", "name", "v.price", "v.currency", "v.timestamp")
    )
