"""The live totals job: topic stream in, per-name totals out.

A first stream writes the distinct, decoded records
(:mod:`keytally.streaming.records`).  The totals are a second one over them::

    decoded records -> drop null names -> groupBy(name) min_by/sum/max_by
    -> update mode -> foreachBatch: store rows + commit, change rows,
       table trace lines

The input trace (one line per re-keyed record) reads the same decoded records.

The aggregation keeps unbounded state (no watermark, no TTL): no record is
ever late, and totals accumulate for ever.  State lives in the checkpoint
(RocksDB with changelog checkpointing when the session has not chosen a
provider), so a restart with the same checkpoint resumes the totals even if
an executor's local state was wiped; a rebuild uses a new checkpoint and a
new table.

Every output of a micro-batch is appended under its ``batch_id``; a batch
replayed after a crash appends identical copies, which readers collapse, so
no run deletes what an earlier one wrote.  The store's commit row is
appended after its rows and records each attempt.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.functions.text import TABLE_LABEL, TOPIC_LABEL, trace_line
from keytally.operators import reduce
from keytally.schema import PURCHASE_FIELDS
from keytally.streaming.records import DecodedRecords
from keytally.streaming.table import StoreWriter, in_few_files

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER_SUFFIX = "HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large aggregation state in RocksDB unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, "")
    if not current or current.endswith(DEFAULT_PROVIDER_SUFFIX):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def totals_stream(records: DataFrame) -> DataFrame:
    """Running per-name totals of a decoded stream (update-mode aggregate)."""
    return reduce.finish_totals(
        reduce.named(records).groupBy("name").agg(*reduce.total_columns("seq"))
    )


def input_trace(records: DataFrame) -> DataFrame:
    """``[purchases_topic]`` lines for each re-keyed record, null names included."""
    return records.select(
        "seq",
        trace_line(TOPIC_LABEL, F.col("name"), F.col("id"), F.col("name"), F.col("price"),
                   F.col("currency"), F.col("timestamp")).alias("line"),
    )


def table_trace(updates: DataFrame, *keep: str) -> DataFrame:
    """``[purchases_table]`` lines for each table update."""
    return updates.select(
        *keep,
        trace_line(TABLE_LABEL, F.col("name"), F.col("id"), F.col("name"), F.col("price"),
                   F.col("currency"), F.col("timestamp")).alias("line"),
    )


@dataclass
class LiveTotalsJob:
    """Paths and options of one live totals job.

    ``folder`` holds everything the job writes: ``table/`` (the store),
    ``changes/`` (one upsert per changed name per micro-batch),
    ``trace_table/`` and ``trace_topic/`` (text lines), ``records/`` (the decoded
    records) and the checkpoints.  ``files_per_trigger`` bounds the files of
    decoded records that one micro-batch of totals takes in; ``dedupe=False`` is
    for sources that never redeliver.
    """

    folder: str
    run_id: int = 0
    trace_inputs: bool = True
    dedupe: bool = True
    table_folder: str | None = None
    files_per_trigger: int | None = None
    on_batch: list[Callable[[DataFrame, int], None]] = field(default_factory=list)

    @property
    def table_path(self) -> str:
        return self.table_folder or os.path.join(self.folder, "table")

    @property
    def changes_path(self) -> str:
        return os.path.join(self.folder, "changes")

    @property
    def table_trace_path(self) -> str:
        return os.path.join(self.folder, "trace_table")

    @property
    def topic_trace_path(self) -> str:
        return os.path.join(self.folder, "trace_topic")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.folder, "checkpoints", name)

    def write_batch(self, spark: SparkSession, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updated totals to every output."""
        # The aggregate's sort order can't be cached.  Coalescing to as many partitions drops it.
        stored = updates.coalesce(updates.rdd.getNumPartitions()).persist()
        try:
            updates = in_few_files(stored)
            (
                updates.select(*PURCHASE_FIELDS)
                .write.mode("append")
                .parquet(os.path.join(self.changes_path, f"batch_id={batch_id}"))
            )
            (
                table_trace(updates)
                .write.mode("append")
                .text(os.path.join(self.table_trace_path, f"batch_id={batch_id}"))
            )
            entries = updates.select(
                F.col("name").alias("key"),
                F.struct(*[F.col(c) for c in PURCHASE_FIELDS]).alias("value"),
            )
            StoreWriter(spark, self.table_path).write_batch(entries, batch_id, self.run_id)
            for hook in self.on_batch:
                hook(updates, batch_id)
        finally:
            stored.unpersist()

    def start(self, spark: SparkSession, landed: DataFrame, trigger: dict | None = None
              ) -> list[StreamingQuery]:
        """Start decoding a landed stream, and the totals (and input trace) over its records."""
        use_rocksdb_state(spark)
        trigger = trigger or {"availableNow": True}
        decoded = DecodedRecords(self.folder)
        queries = [decoded.start(landed, self.dedupe, trigger)]
        records = decoded.stream(spark, self.files_per_trigger)
        totals = (
            totals_stream(records)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint("totals"))
            .foreachBatch(lambda df, bid: self.write_batch(spark, df, bid))
            .trigger(**trigger)
            .start()
        )
        queries.append(totals)
        if self.trace_inputs:
            trace = (
                input_trace(records)
                .select("line")
                .writeStream.format("text")
                .outputMode("append")
                .option("checkpointLocation", self.checkpoint("trace_topic"))
                .trigger(**trigger)
                .start(self.topic_trace_path)
            )
            queries.append(trace)
        return queries

    def run_available(self, spark: SparkSession, landed: DataFrame) -> None:
        """Process everything available now, then stop (one application run)."""
        for query in self.start(spark, landed, {"availableNow": True}):
            query.awaitTermination()

    def store(self, spark: SparkSession) -> StoreWriter:
        return StoreWriter(spark, self.table_path)

    def changes(self, spark: SparkSession) -> DataFrame:
        """One row per changed name per micro-batch.

        A replayed micro-batch adds up prices in another order, so its rows may
        differ in the last digit; one of them stays.
        """
        total = F.struct(*PURCHASE_FIELDS)
        written = spark.read.parquet(self.changes_path).groupBy(F.col("batch_id").cast("bigint").alias("batch_id"), "name")
        return written.agg(F.max(total).alias("_total")).select("batch_id", "_total.*")

    def saved_totals(self, spark: SparkSession) -> DataFrame:
        """The totals as the stream's saved state has them, read from its checkpoint."""
        state = spark.read.format("statestore").load(self.checkpoint("totals"))
        first, price, timestamp = (F.col(f"value.{c}") for c in ("min", "sum", "valueWithExtremumOrdering"))
        return state.select(
            first["id"].alias("id"), F.col("key.name").alias("name"), price.alias("price"), first["currency"].alias("currency"), timestamp.alias("timestamp")
        )

    def totals_by_run(self, spark: SparkSession) -> DataFrame:
        """Per application run and name it changed, the total that the run left."""
        table = self.store(spark)
        done = table.commits().where("committed_at is not null").groupBy("batch_id").agg(F.min_by("run_id", "committed_at").alias("run_id"))
        last = table.rows().join(done, "batch_id").groupBy("run_id", "key").agg(F.max(F.struct("batch_id", "value"))["value"].alias("value"))
        return last.select("run_id", "value.*")

    def table_lines(self, spark: SparkSession) -> DataFrame:
        """Table trace lines per micro-batch, one for each changed name."""
        return table_trace(self.changes(spark), "batch_id")

    def topic_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.topic_trace_path).select(F.col("value").alias("line"))
