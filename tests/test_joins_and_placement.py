"""Served totals, baskets, the keyed topic and audits on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from keytally.functions.partitioner import murmur2
from keytally.operators import audit, baskets, served
from keytally.plans import log_jobs
from keytally.schema import COMMIT_STRUCT, PURCHASE_DDL
from keytally.sources import log as L

from builders import T0, log_rows, purchase


def test_keys_are_placed_as_producers_place_them(spark):
    # values of the Kafka clients' own hash function
    assert [murmur2(k) for k in ("21", "foobar", "a-little-bit-long-string")] == [-973932308 & 0x7FFFFFFF, -790332482 & 0x7FFFFFFF, -985981536 & 0x7FFFFFFF]
    assert [murmur2(k) % 2 for k in ("тетрадь", "шариковая ручка", "книга", "")] == [0, 0, 1, 1]


def test_keyed_topic_counts_offsets_without_gaps(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    topic = log_jobs.repartition_topic(spark, folder).collect()
    records = {r.seq: r for r in L.decode_distinct(L.read_log(spark, f"{folder}/purchase_log.parquet")).collect() if r.name is not None}
    assert {r.seq for r in topic} == set(records) and len(topic) == len(records)
    assert all(r.key == records[r.seq].name == json.loads(r.value)["name"] and r.partition == murmur2(r.key) % 2 for r in topic)
    for place in (0, 1):
        assert [r.offset for r in sorted(topic, key=lambda r: r.seq) if r.partition == place] == list(range(sum(r.partition == place for r in topic)))


@pytest.mark.parametrize("span", [7, 60, 100_000])
def test_served_totals_equal_a_plain_search(spark, span):
    rng, at = random.Random(5), lambda s: T0 + dt.timedelta(seconds=s)
    purchases = [(k, rng.choice(["a", "b", "A", "", None]), 1.0, at(rng.randrange(200))) for k in range(150)]
    # commit times that don't rise with the batch, one batch that never committed, and one committed twice
    times = {b: rng.randrange(200) for b in range(20)}
    commits = [(b, 1, at(0), at(s) if b != 7 else None) for b, s in times.items()] + [(3, 2, at(0), at(times[3] + 50))]
    rows = [(b, k, (None, k, float(b), None, 0)) for b in range(20) for k in ("a", "b", "") if rng.random() < 0.5]
    got = served.with_served_totals(
        spark.createDataFrame(purchases, "seq long, name string, price double, published_at timestamp"),
        spark.createDataFrame(rows, f"batch_id long, key string, value struct<{PURCHASE_DDL.replace(' ', ':').replace(',:', ',')}>"),
        spark.createDataFrame(commits, COMMIT_STRUCT), span,
    ).collect()
    wanted = {}
    for seq, name, _, when in purchases:
        batches = [b for b, k, _ in rows if k == name and b != 7 and at(times[b]) <= when]
        wanted[seq] = max(batches, default=None)
    assert {r.seq: r.total_batch_id for r in got} == wanted and len(got) == 150
    assert all(r.total_price == r.total_batch_id for r in got)


def test_pairs_of_frequent_names(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "b"), (2, "a"), (2, None), (3, "c"), (3, "a"), (4, "c"), (5, "")]
    got = baskets.bought_together(spark.createDataFrame(rows, "request_seq long, name string")).collect()
    assert [tuple(r) for r in got] == [("a", "b", 2, 2 * 5 / (3 * 2))]


def test_names_whose_saved_total_differs(spark):
    saved = [("1", "same", 1.0, None, 5), ("1", "price", 1.0, None, 5), ("1", "new", 1.0, "RUR", 5), ("1", "late", 1.0, None, 6), ("1", "almost", 1.0, None, 5)]
    table = [("1", "same", 1.0, None, 5), ("1", "price", 1.5, None, 5), ("1", "late", 1.0, None, 5), ("1", "almost", 1.0000001, None, 5)]
    frame = lambda rows: spark.createDataFrame(rows, PURCHASE_DDL)
    got = audit.differing_totals(frame(saved), frame(table)).collect()
    assert sorted(map(tuple, got)) == [("late", 1.0, 1.0, 6, 5), ("new", 1.0, None, 5, None), ("price", 1.0, 1.5, 5, 5)]


def test_totals_are_read_from_the_saved_state(spark, scratch):
    from keytally.operators import keyed
    from keytally.streaming import live
    from keytally.streaming import source as src

    log_rows(spark, [purchase(str(k), "ab"[k % 2], k + 0.5, None if k < 1 else "RUR", 9 - k) for k in range(9)]).write.parquet(f"{scratch}/topic")
    job = live.LiveTotalsJob(folder=f"{scratch}/job", trace_inputs=False)
    job.run_available(spark, src.log_stream(spark, f"{scratch}/topic"))
    stored = keyed.project_values(job.store(spark).current()).collect()
    assert sorted(job.saved_totals(spark).collect()) == sorted(stored) and len(stored) == 2
