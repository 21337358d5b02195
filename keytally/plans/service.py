"""The whole purchase service as one job: ingest, live totals, serving.

1. Request batches stream in.  Accepted ones are published to the service's
   file topic; refused batches go to a report and publish nothing.
2. The live totals job streams the landed log (from the positions saved on the
   first start) together with the service's own topic, traces inputs and table
   updates, and keeps the store (committed batches only).
3. The current totals are served from the store, also as JSON Lines.

Re-running with the same work folder resumes every stream from its checkpoint
and reuses the start positions: each request is published once, each record
counts once, and totals are never reset.

What arrives is folded run by run.  An arrival belongs to the first run that
stops after it.  Within a run come the log's records by ``seq``, then the
requests' elements by ``(request_seq, pos)``.  The order follows from the run log
and the arrivals alone, so it doesn't matter which start of the application, or
which micro-batch, gets to handle them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import keyed
from keytally.session import new_work_dir, table_path
from keytally.sources import jsonl
from keytally.streaming import ingest, live
from keytally.streaming import source as src
from keytally.streaming.records import first_deliveries


def run_stops(runs: DataFrame) -> list[int]:
    """When each run but the last has stopped for good, in epoch microseconds.

    Runs go by ``started_at``, then ``run_id``.  A run that stops before an earlier
    one handles nothing and gets that one's time.  One value for each run.
    """
    stops: list[int] = []
    for row in runs.orderBy("started_at", "run_id").select(F.unix_micros("stopped_at").alias("us")).collect():
        if row["us"] is None:
            break
        stops.append(max([row["us"], *stops[-1:]]))
    return stops


def arrival(at: Column, stops: list[int], topic: int, position: Column, element: Column) -> Column:
    """An arrival's place in the order of the fold."""
    run = F.size(F.filter(F.lit(stops).cast("array<bigint>"), lambda stop: stop <= F.unix_micros(at))) if stops else F.lit(0)
    return F.struct(
        run.alias("run"), F.lit(topic).alias("topic"), position.cast("bigint").alias("position"), element.cast("int").alias("element")
    )


def arrivals(spark: SparkSession, log: DataFrame, work: str, stops: list[int]) -> DataFrame:
    """Distinct log records and published requests as one landed stream, with their order as ``seq``."""
    landed = first_deliveries(log)
    landed = landed.withColumn("seq", arrival(F.col("published_at"), stops, 0, F.col("seq"), F.lit(0)))
    requests = ingest.published_stream(spark, work).select(
        arrival(F.col("received_at"), stops, 1, F.col("request_seq"), F.col("pos")).alias("seq"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), "value", "published_at",
    )
    return landed.unionByName(requests)


def run_service(spark: SparkSession, log_path: str, requests_path: str, runs: DataFrame, work: str,
                run_id: int = 0, stops: list[int] | None = None) -> DataFrame:
    """Run the service over what is available and return the served totals.

    ``log_path`` and ``requests_path`` are the tables' folders, or patterns that
    match their files.  ``runs`` tells the first start.  ``stops`` are those of
    the runs so far (see :func:`run_stops`); without them all counts as one run.
    """
    positions = src.start_positions(spark, work, log_path, src.first_start_us(runs))
    ingest.start_ingest(src.request_stream(spark, requests_path), work).awaitTermination()
    log = src.from_positions(src.log_stream(spark, log_path), positions)
    job = service_job(work, run_id)
    job.run_available(spark, arrivals(spark, log, work, stops or []))
    totals = keyed.project_values(job.store(spark).current())
    jsonl.write_json_lines(jsonl.with_json(totals), os.path.join(work, "served", uuid.uuid4().hex))
    return totals


def service_job(work: str, run_id: int = 0) -> live.LiveTotalsJob:
    """The totals job of the service in ``work``."""
    return live.LiveTotalsJob(folder=work, run_id=run_id, trace_inputs=True, dedupe=False)


def run_purchase_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service over the landed log, the archived requests and the run log."""
    work = new_work_dir(spark, "run_purchase_service")
    runs = spark.read.parquet(table_path(data_dir, "app_runs"))
    log, requests = (src.stored_table(data_dir, t) for t in ("purchase_log", "purchase_requests"))
    return run_service(spark, log, requests, runs, work)
