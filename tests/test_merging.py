"""Tables merged by micro-batch: change feeds, callers' folds and takeovers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keytally.operators import aggregate, changelog, reduce
from keytally.plans import merge_jobs
from keytally.sources import log as L
from keytally.streaming import merge
from keytally.streaming import source as src
from keytally.streaming.records import DecodedRecords
from keytally.streaming.table import StoreWriter

from builders import log_rows, purchase
from compare import mismatches, spark_rows


def parts():
    """Made-up purchases in four deliveries, with refunds, null fields and a null name."""
    names, currencies = ["a", "b", "a", "", None, "a"], ["RUR", None, "USD"]
    make = lambda k: purchase(str(k), names[k % 6], [5.0, 5.0, -3.0, 7.5][k // 2 % 4], currencies[k * k % 3], 1000 - k)
    return [[make(k) for k in range(low, low + 10)] for low in range(0, 40, 10)]


def land(spark, topic, values, seq):
    log_rows(spark, values, start_seq=seq).coalesce(1).write.mode("append").parquet(topic)


def test_feed_has_every_change_once_through_restarts(spark, scratch):
    topic, work = os.path.join(scratch, "topic"), os.path.join(scratch, "work")
    for k, part in enumerate(parts()):
        land(spark, topic, part, 10 * k)
        if k:
            land(spark, topic, parts()[k - 1][3:6], 10 * k - 7)  # redelivered copies
        fed = merge_jobs.feed_changes(spark, src.log_stream(spark, topic, files_per_trigger=1), work)
        want = changelog.running_totals(L.decode_distinct(spark.read.parquet(topic)))
        assert not mismatches(spark_rows(fed), spark_rows(want))


def test_a_replayed_batch_changes_nothing(spark, scratch):
    records = L.decode_distinct(log_rows(spark, parts()[0] + parts()[1]))
    table, feed = StoreWriter(spark, os.path.join(scratch, "table")), merge.ChangeFeed(scratch)
    for batch_id, batch in enumerate((records.where("seq < 10"), records.where("seq >= 10"))):
        for _ in range(2):  # as after a crash before the commit
            stored = table.current(before=batch_id).select("value.*")
            merged = feed.merge(stored, reduce.named(batch), batch_id)
            table.write_batch(merged.select(F.col("name").alias("key"), F.struct(*merged.columns).alias("value")), batch_id, 0)
    assert not mismatches(spark_rows(feed.changes(spark)), spark_rows(changelog.running_totals(records)))


def plain_history(values):
    """The price history of each name, record by record."""
    import json

    out = {}
    for value in values:
        r = json.loads(value)
        if r["name"] is not None:
            h = out.setdefault(r["name"], {"n": 0, "currencies": [], "changes": 0, "total": 0.0, "peak": None, "last": None})
            h["changes"] += h["n"] > 0 and h["last"] != r["price"]
            h["n"], h["total"], h["last"] = h["n"] + 1, h["total"] + r["price"], r["price"]
            h["peak"] = h["total"] if h["peak"] is None else max(h["peak"], h["total"])
            if r["currency"] not in h["currencies"]:
                h["currencies"].append(r["currency"])
    return sorted((name, h["n"], h["currencies"], h["changes"], h["peak"]) for name, h in out.items())


@pytest.mark.parametrize("split", [True, False])
def test_a_callers_fold_gives_the_same_in_batch_and_stream(spark, scratch, split):
    fold = aggregate.PRICE_HISTORY if split else aggregate.PRICE_HISTORY._replace(combine=None)
    values = [v for part in parts() for v in part]
    batch = aggregate.aggregate_by_key(L.decode_distinct(log_rows(spark, values)), fold, bucket_size=7)
    assert sorted(map(tuple, batch.collect())) == plain_history(values)
    topic, table = os.path.join(scratch, "topic"), StoreWriter(spark, os.path.join(scratch, "table"))
    decoded = DecodedRecords(scratch)
    for k, part in enumerate(parts()):
        land(spark, topic, part, 10 * k)
        decoded.start(src.log_stream(spark, topic))
        merge.start_folding(spark, decoded.stream(spark), table, fold, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert sorted(map(tuple, merge.folded(table).collect())) == plain_history(values)


def test_takeover_goes_on_where_the_other_stopped(spark, scratch):
    topic, work = os.path.join(scratch, "topic"), os.path.join(scratch, "work")
    # a made-up broken value before the position is never read
    land(spark, topic, ["{broken", *parts()[0][1:]], 0)
    before = L.decode_distinct(log_rows(spark, parts()[0]).where("seq between 1 and 5"))
    totals = reduce.reduce_purchases(before)
    entries = totals.select(F.col("name").alias("key"), F.struct(*totals.columns).alias("value"))
    positions = spark.createDataFrame([(0, 6)], "partition int, next_offset long")
    for k in range(1, 3):
        got = merge_jobs.take_over(spark, entries, positions, topic, work)
        read = L.decode_distinct(spark.read.parquet(topic).where("seq > 0"))
        assert not mismatches(spark_rows(got), spark_rows(reduce.reduce_purchases(read)))
        land(spark, topic, parts()[k], 10 * k)
