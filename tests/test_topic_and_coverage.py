"""Positions of appended records, and log ranges that the store misread."""

from __future__ import annotations

import os

from keytally.operators import coverage
from keytally.plans import ingest_jobs
from keytally.sources import requests as R
from keytally.sources import topic as T

from builders import T0, log_rows, purchase, request_rows


def test_appended_records_follow_the_topic_without_gaps(spark, scratch):
    # made-up request bodies; request numbers lie in several blocks
    bodies = ["[" + ",".join(['{"name":"a"}'] * n) + "]" for n in (3, 1, 0, 4, 2, 5)]
    requests = request_rows(spark, bodies).selectExpr("request_seq * 40000 as request_seq", "received_at", "body")
    elements, ends = R.bound_elements(requests), {2: (9, 30), 5: (-1, -1), 7: (4, 17)}
    topic = os.path.join(scratch, "topic")
    for key in (None, elements["request_seq"]):
        written, report = ingest_jobs.publish(spark, elements, topic, ends, key)
        rows = written.orderBy("request_seq", "pos").collect()
        first = max(seq for _, seq in ends.values()) + 1
        assert [r.seq for r in rows] == list(range(first, first + 15))
        assert len({(r.request_seq, r.partition) for r in rows}) == 5
        assert {r.key for r in rows} == ({None} if key is None else {str(r.request_seq) for r in rows})
        for p, (last, _) in ends.items():
            offsets = [r.offset for r in rows if r.partition == p]
            assert offsets == list(range(last + 1, last + 1 + len(offsets)))
        assert sum(r.records for r in report.collect()) == 15
        ends = ends | T.topic_ends(spark.read.parquet(topic))


def test_misread_ranges_and_lag(spark, monkeypatch):
    monkeypatch.setattr(coverage, "BLOCK", 4)
    log = log_rows(spark, [purchase("1", "ab"[i % 2], 1 + i, "RUR", 1) for i in range(20)])
    # batch 1 reads 2 to 5, batch 2 reads 5 again, 9 to 12 is skipped, batch 4 never commits
    offsets = spark.createDataFrame([(1, 0, 2, 5), (2, 0, 5, 8), (3, 0, 13, 14), (4, 0, 9, 12), (5, 1, 0, 3)], "batch_id long, partition int, first_offset long, last_offset long")
    commits = spark.createDataFrame([(b, 0, T0, None if b == 4 else T0) for b in range(1, 6)], "batch_id long, run_id long, started_at timestamp, committed_at timestamp")
    misread = coverage.misread_ranges(coverage.committed_ranges(offsets, commits))
    assert sorted(tuple(r)[1:] for r in misread.collect()) == [(5, 5, 2), (9, 12, 0)]
    records = log.selectExpr("partition", "offset", "if(offset % 2 = 0, 'a', 'b') as name", "double(offset + 1) as price")
    got = {tuple(r) for r in coverage.drift_corrections(records, misread).collect()}
    assert got == {("a", 2, 0, 11.0 + 13.0), ("b", 2, 1, 10.0 + 12.0 - 6.0)}
    lag = {r.batch_id: r.lag_seconds for r in coverage.commit_lag(log, offsets, commits).collect()}
    assert lag == {1: -5.0, 2: -8.0, 3: -14.0, 5: None}
