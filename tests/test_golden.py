"""The service's documented example: seven posted purchases, five totals."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from keytally.functions.text import TABLE_LABEL, TOPIC_LABEL, trace_line
from keytally.operators import changelog, reduce
from keytally.sources import log as L
from keytally.sources import requests as R

CLOCK_MS = 1726015858329
ITEMS = [
    (1, "шариковая ручка", 30),
    (2, "напиток cola", 85),
    (3, "шариковая ручка", 30),
    (4, "книга", 1230),
    (5, "тетрадь", 18),
    (6, "тетрадь", 22),
    (7, "пакет-майка", 5),
]
EXPECTED = {
    ("1", "шариковая ручка", 60.0, "RUR", CLOCK_MS),
    ("2", "напиток cola", 85.0, "RUR", CLOCK_MS),
    ("4", "книга", 1230.0, "RUR", CLOCK_MS),
    ("5", "тетрадь", 40.0, "RUR", CLOCK_MS),
    ("7", "пакет-майка", 5.0, "RUR", CLOCK_MS),
}


def golden_request(spark):
    body = json.dumps([{"id": i, "name": n, "price": p} for i, n, p in ITEMS], ensure_ascii=False)
    received = dt.datetime.fromtimestamp(CLOCK_MS / 1000, dt.timezone.utc)
    return spark.createDataFrame([(1, received, body)], "request_seq BIGINT, received_at TIMESTAMP, body STRING")


def published_log(spark, requests):
    """Ingest the requests, publish them and land them as topic rows."""
    return R.bound_elements(requests).select(
        (F.col("request_seq") * 1000 + F.col("pos")).alias("seq"), F.lit(0).alias("partition"), F.col("pos").cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("key"), R.record_json().alias("value"), F.timestamp_millis(F.lit(CLOCK_MS)).alias("published_at"),
    )


def test_documented_totals(spark):
    log = published_log(spark, golden_request(spark))
    totals = reduce.reduce_purchases(L.decode_distinct(log))
    assert {tuple(r) for r in totals.collect()} == EXPECTED


def test_documented_offsets_and_traces(spark):
    log = published_log(spark, golden_request(spark))
    assert sorted(r.offset for r in log.collect()) == list(range(7))
    records = L.decode_distinct(log)
    lines = records.select(
        trace_line(TOPIC_LABEL, F.col("name"), F.col("id"), F.col("name"), F.col("price"),
                   F.col("currency"), F.col("timestamp")).alias("line")
    ).collect()
    assert len(lines) == 7
    assert (
        f"[purchases_topic]: книга, Purchase(id=4, name=книга, price=1230.0, currency=RUR, timestamp={CLOCK_MS})"
        in {r.line for r in lines}
    )
    running = changelog.running_totals(records).withColumn("batch_id", F.lit(0))
    coalesced = changelog.coalesce_changes(running)
    table_lines = coalesced.select(
        trace_line(TABLE_LABEL, F.col("name"), F.col("id"), F.col("name"), F.col("price"),
                   F.col("currency"), F.col("timestamp")).alias("line")
    ).collect()
    assert len(table_lines) == 5
    assert (
        f"[purchases_table]: тетрадь, Purchase(id=5, name=тетрадь, price=40.0, currency=RUR, timestamp={CLOCK_MS})"
        in {r.line for r in table_lines}
    )


def test_change_grain_per_record(spark):
    log = published_log(spark, golden_request(spark))
    running = changelog.running_totals(L.decode_distinct(log)).orderBy("seq")
    assert [r.price for r in running.collect()] == [30.0, 85.0, 60.0, 1230.0, 18.0, 40.0, 5.0]


def test_resent_batch_counts_twice(spark):
    once = golden_request(spark)
    twice = once.unionByName(once.withColumn("request_seq", F.lit(2).cast("bigint")))
    totals = reduce.reduce_purchases(L.decode_distinct(published_log(spark, twice)))
    got = {(r.id, r.price) for r in totals.collect()}
    assert got == {("1", 120.0), ("2", 170.0), ("4", 2460.0), ("5", 80.0), ("7", 10.0)}
