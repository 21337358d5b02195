"""Tables that each micro-batch of records is merged into.

Where :mod:`keytally.streaming.live` keeps running aggregates in Spark's state,
these jobs keep them in the table itself: a micro-batch reads the entries of the
names it holds as they stood before it, and writes them anew.  So a table can
start from another application's totals, a fold can keep anything, and the
change after every single record follows from batch operators, which split hot
names over many tasks.

A micro-batch that is replayed after a crash finds the same entries and gives the
same rows.  One that had been committed already is skipped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.operators import aggregate, changelog, reduce
from keytally.schema import PURCHASE_FIELDS, PURCHASE_STRUCT
from keytally.sources import store as S
from keytally.streaming.table import StoreWriter

#: Takes the stored values of a batch's names, the batch's records and its id; returns the new values, with a ``name``.
Merge = Callable[[DataFrame, DataFrame, int], DataFrame]


def start_merging(spark: SparkSession, records: DataFrame, table: StoreWriter, merge: Merge, checkpoint: str,
                  value_type: str = PURCHASE_STRUCT.simpleString(), run_id: int = 0, trigger: dict | None = None) -> StreamingQuery:
    """Start merging a stream of decoded records into ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.has_committed(batch_id):
            return
        batch = reduce.named(batch)
        stored = table.current(before=batch_id) if table.has_committed() else S.empty_entries(spark, value_type)
        touched = stored.join(batch.select(F.col("name").alias("key")).distinct(), "key", "left_semi").select("value.*")
        merged = merge(touched, batch, batch_id)
        table.write_batch(merged.select(F.col("name").alias("key"), F.struct(*merged.columns).alias("value")), batch_id, run_id)

    return (
        records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()
    )


def add_purchases(totals: DataFrame, records: DataFrame, batch_id: int) -> DataFrame:
    """Fold a batch of purchases into the stored totals."""
    return reduce.merge_increment(totals.withColumn("price", F.coalesce("price", F.lit(0.0))), records)


class ChangeFeed:
    """The total of a name after each of its records, appended as they come."""

    def __init__(self, folder: str):
        self.path = os.path.join(folder, "feed")

    def merge(self, totals: DataFrame, records: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's changes to the feed and return the new totals."""
        # Earlier totals come as the name's first record, which then isn't a change itself.
        before = totals.select(F.lit(-1).cast("bigint").alias("seq"), *PURCHASE_FIELDS)
        running = changelog.running_totals(before.unionByName(records.select("seq", *PURCHASE_FIELDS)))
        running.where("seq >= 0").write.mode("append").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        return add_purchases(totals, records, batch_id)

    def changes(self, spark: SparkSession) -> DataFrame:
        """One row per change; what a replay appended again is the same change."""
        change = F.struct("id", "name", "price", "currency", "timestamp")
        return spark.read.parquet(self.path).groupBy("seq").agg(F.max(change).alias("c")).select("seq", "c.*")


def fold_merge(fold: aggregate.Fold) -> Merge:
    """Go on with a caller's fold from the stored states."""

    def merge(stored: DataFrame, records: DataFrame, batch_id: int) -> DataFrame:
        return aggregate.fold_states(records, fold, stored.select("name", aggregate.STATE))

    return merge


def start_folding(spark: SparkSession, records: DataFrame, table: StoreWriter, fold: aggregate.Fold, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start a caller's fold over a stream; :func:`folded` reads its results."""
    return start_merging(spark, records, table, fold_merge(fold), checkpoint, aggregate.state_schema(fold).simpleString(), trigger=trigger)


def folded(table: StoreWriter) -> DataFrame:
    """The present results of a streamed fold, one row per name."""
    return table.current().select("value.*").drop(aggregate.STATE)
