"""Streaming jobs over a folder of tables.

Each job runs its stream until everything available is consumed
(``availableNow``), then returns what a reader sees afterwards as a batch
DataFrame: the store, the sink folder or the change rows.  Work folders
(checkpoints, tables, start positions) live under the session's shared work
folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.operators import keyed
from keytally.session import new_work_dir, table_path
from keytally.streaming import ingest
from keytally.streaming import live
from keytally.streaming import source as src
from keytally.streaming.records import DecodedRecords, decoded_stream
from keytally.streaming.table import in_few_files, named_table, named_table_folder


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic table as a stream from its earliest record."""
    return src.log_stream(spark, src.stored_table(data_dir, "purchase_log"))


def _from_first_start(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """The landed topic from where the job in ``work`` first started."""
    first = src.first_start_us(spark.read.parquet(table_path(data_dir, "app_runs")))
    return src.from_positions(_landed(spark, data_dir), src.start_positions(spark, work, src.stored_table(data_dir, "purchase_log"), first))


def _drain(query) -> None:
    query.awaitTermination()


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded purchases streamed from the topic, as landed in a sink."""
    work = new_work_dir(spark, "stream_source")
    records = decoded_stream(_landed(spark, data_dir))
    _drain(
        records.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start(os.path.join(work, "records"))
    )
    return spark.read.parquet(os.path.join(work, "records"))


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded purchases published at or after the first start, streamed."""
    work = new_work_dir(spark, "stream_from_latest")
    records = decoded_stream(_from_first_start(spark, data_dir, work))
    _drain(
        records.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(work, "checkpoint"))
        .trigger(availableNow=True)
        .start(os.path.join(work, "records"))
    )
    return spark.read.parquet(os.path.join(work, "records"))


def _run_totals(spark: SparkSession, data_dir: str, job: str, from_first_start: bool,
                trace: bool, table_folder: str | None = None) -> live.LiveTotalsJob:
    work = new_work_dir(spark, job)
    landed = _landed(spark, data_dir)
    if from_first_start:
        landed = _from_first_start(spark, data_dir, work)
    totals = live.LiveTotalsJob(folder=work, trace_inputs=trace, table_folder=table_folder)
    totals.run_available(spark, landed)
    return totals


def stream_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name totals kept by the stream over the whole topic."""
    totals = _run_totals(spark, data_dir, "stream_reduce", from_first_start=False, trace=False)
    return keyed.project_values(totals.store(spark).current())


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals that a stream keeps under a table name, read back by that name."""
    table = f"purchases_groups_store_{uuid.uuid4().hex}"
    _run_totals(spark, data_dir, "materialize_table", False, False, named_table(spark, table).path)
    return named_table(spark, table).current().select("key", "value")


def group_purchases_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole streaming job from the first start: trace, store, change rows."""
    totals = _run_totals(spark, data_dir, "group_purchases_live", from_first_start=True, trace=True)
    return keyed.project_values(totals.store(spark).current())


def rebuild_store(spark: SparkSession, landed: DataFrame, job_dir: str, folder: str) -> live.LiveTotalsJob:
    """Rebuild a totals table from the topic with fresh state into ``folder``,
    starting from the saved start positions of the job it replaces."""
    rebuilt = live.LiveTotalsJob(folder=folder, trace_inputs=False)
    rebuilt.run_available(spark, src.from_positions(landed, src.start_positions(spark, job_dir)))
    return rebuilt


def rebuild_group_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live job's table into a new location with new state, from
    the positions that the job saved on its first start; return the rebuilt table."""
    work = new_work_dir(spark, "rebuild_group_store")
    _from_first_start(spark, data_dir, work)
    rebuilt = rebuild_store(spark, _landed(spark, data_dir), work, os.path.join(work, "rebuilt"))
    return keyed.project_values(rebuilt.store(spark).current())


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request batches streamed into the topic; returns the appended records."""
    work = new_work_dir(spark, "stream_ingest_requests")
    requests = src.request_stream(spark, src.stored_table(data_dir, "purchase_requests"))
    _drain(ingest.start_ingest(requests, work))
    return ingest.published(spark, work)


class RunningDataflow(NamedTuple):
    """The two streams of a dataflow: decoding, and keeping the table."""

    decoding: StreamingQuery
    table: StreamingQuery

    def stop(self) -> None:
        self.decoding.stop()
        self.table.stop()

    def awaitTermination(self) -> None:  # named as Spark's own queries do
        self.decoding.awaitTermination()
        self.table.awaitTermination()


def run_dataflow(spark: SparkSession, landed: DataFrame,
                 dataflow: Callable[[DataFrame], DataFrame], table: str,
                 output_mode: str = "update", trigger: dict | None = None) -> RunningDataflow:
    """Run a caller's dataflow from a landed-topic stream to a named table.

    ``dataflow`` maps the decoded record stream, with ``published_at``, to the table's rows, which may
    have any columns.  The table is keyed by the dataflow's ``key`` column when
    it has one, else by ``name``.  Readers get it by its name ``table`` from
    :func:`~keytally.streaming.table.named_table`; another run under that name
    goes on where the last one stopped.  The dataflow may have state of its own.
    Returns the running dataflow: ``stop()`` it, or wait with ``awaitTermination()``.
    """
    live.use_rocksdb_state(spark)
    folder = named_table_folder(spark, table)
    decoded = DecodedRecords(folder)
    decoding = decoded.start(landed, trigger=trigger)
    rows = dataflow(decoded.stream(spark))
    key = "key" if "key" in rows.columns else "name"
    value_columns = [c for c in rows.columns if c != "key"]
    writer = named_table(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(F.col(key).alias("key"), F.struct(*value_columns).alias("value")).repartition("key").persist()
        writer.write_batch(in_few_files(entries), batch_id, run_id=0)
        entries.unpersist()

    query = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(write)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return RunningDataflow(decoding, query)


def run_purchase_dataflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase reducer run as a caller-supplied dataflow; returns its table."""
    table = f"purchase_totals_{uuid.uuid4().hex}"
    query = run_dataflow(spark, _landed(spark, data_dir), live.totals_stream, table)
    query.awaitTermination()
    return keyed.project_values(named_table(spark, table).current())


def daily_sales(records: DataFrame) -> DataFrame:
    """Records and summed price per UTC day of publication and currency."""
    day = F.date_from_unix_date(F.floor(F.unix_millis("published_at") / 86_400_000).cast("int"))
    sales = records.groupBy(day.alias("day"), "currency").agg(F.count("*").alias("records"), F.sum("price").alias("price"))
    return sales.withColumn("key", F.to_json(F.struct("day", "currency")))


def daily_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales kept by a stream as a named table, read back by that name."""
    table = f"daily_sales_{uuid.uuid4().hex}"
    run_dataflow(spark, _landed(spark, data_dir), daily_sales, table).awaitTermination()
    return named_table(spark, table).current().select("value.*")
