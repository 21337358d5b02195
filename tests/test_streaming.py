"""The live totals job: micro-batches, restarts, rebuilds and start marks."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from keytally.plans import service, store_jobs, stream_jobs
from keytally.operators import keyed, reduce
from keytally.sources import log as L
from keytally.sources import store as S
from keytally.streaming import live
from keytally.streaming import source as src
from keytally.streaming.records import BLOCK, DecodedRecords
from keytally.streaming.table import StoreWriter, named_table

from builders import T0, log_rows, purchase, request_rows
from compare import mismatches, spark_rows


def land(spark, topic, values, start_seq):
    log_rows(spark, values, start_seq=start_seq).coalesce(1).write.mode("append").parquet(topic)


def batches():
    names = ["a", "b", "A", "", "a ", None]
    out = []
    for b in range(4):
        out.append([purchase(str(b * 10 + i), names[(b + i) % len(names)], (b + 1) * 1.25 - i, "RUR" if i % 2 else None,
                             1000 - b * 10 - i) for i in range(6)])
    return out


def test_micro_batches_then_restart_equal_batch_reduce(spark, scratch):
    topic = os.path.join(scratch, "topic")
    job = live.LiveTotalsJob(folder=os.path.join(scratch, "job"), trace_inputs=True, files_per_trigger=1)
    parts = batches()
    land(spark, topic, parts[0], 0)
    land(spark, topic, parts[1], 6)
    job.run_available(spark, src.log_stream(spark, topic, files_per_trigger=1))
    # the application stops; more records arrive; it starts again
    land(spark, topic, parts[2], 12)
    land(spark, topic, parts[3] + parts[3][:1], 18)
    job.run_available(spark, src.log_stream(spark, topic, files_per_trigger=1))
    got = keyed.project_values(job.store(spark).current())
    want = reduce.reduce_purchases(L.decode_distinct(spark.read.parquet(topic)))
    assert not mismatches(spark_rows(got), spark_rows(want))
    assert job.changes(spark).select("batch_id").distinct().count() == 4
    assert job.topic_lines(spark).count() == 25


def test_totals_are_shuffled_once_before_they_are_written(spark, scratch):
    topic, plans = os.path.join(scratch, "topic"), []
    keep_plan = lambda updates, batch_id: plans.append(updates._jdf.queryExecution().executedPlan().toString())
    job = live.LiveTotalsJob(folder=os.path.join(scratch, "job"), trace_inputs=False, on_batch=[keep_plan])
    land(spark, topic, batches()[0], 0)
    job.run_available(spark, src.log_stream(spark, topic))
    # The stream's aggregate has shuffled the totals by name; caching them needs no other shuffle.
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0] and "Exchange" not in plans[0]


def test_redelivered_copy_in_a_later_file_counts_once(spark, scratch):
    topic = os.path.join(scratch, "topic")
    value = [purchase("1", "a", 5, "RUR", 1)]
    land(spark, topic, value, 0)
    land(spark, topic, value, 0)
    job = live.LiveTotalsJob(folder=os.path.join(scratch, "job"), trace_inputs=False)
    job.run_available(spark, src.log_stream(spark, topic, files_per_trigger=1))
    got = {tuple(r) for r in keyed.project_values(job.store(spark).current()).collect()}
    assert got == {("1", "a", 5.0, "RUR", 1)}


def test_store_is_empty_before_first_commit(spark, scratch):
    entries = StoreWriter(spark, os.path.join(scratch, "table")).current()
    assert entries.count() == 0
    assert entries.columns == ["key", "value", "batch_id"]


def test_start_positions_skip_backlog_and_are_reused_by_rebuild(spark, scratch):
    topic = os.path.join(scratch, "topic")
    parts = batches()
    land(spark, topic, parts[0] + parts[1], 0)
    mark_us = int((T0 + dt.timedelta(seconds=6)).timestamp() * 1_000_000)
    job = live.LiveTotalsJob(folder=os.path.join(scratch, "job"), trace_inputs=False)
    positions = src.start_positions(spark, job.folder, topic, mark_us)
    assert positions == {0: 6}
    job.run_available(spark, src.from_positions(src.log_stream(spark, topic), positions))
    # a later start keeps the first positions even if asked for others
    assert src.start_positions(spark, job.folder, topic, 0) == positions
    # what lands later counts, in partitions that are new since too
    land(spark, topic, parts[2], 12)
    log_rows(spark, parts[3], start_seq=18, partition=1).withColumn("offset", F.col("offset") - 18).write.mode("append").parquet(topic)
    job.run_available(spark, src.from_positions(src.log_stream(spark, topic), src.start_positions(spark, job.folder)))
    rebuilt = live.LiveTotalsJob(folder=os.path.join(scratch, "rebuilt"), trace_inputs=False)
    rebuilt.run_available(spark, src.from_positions(src.log_stream(spark, topic), src.start_positions(spark, job.folder)))
    live_rows = spark_rows(keyed.project_values(job.store(spark).current()))
    assert not mismatches(spark_rows(keyed.project_values(rebuilt.store(spark).current())), live_rows)
    want = reduce.reduce_purchases(L.decode_distinct(spark.read.parquet(topic).where("seq >= 6")))
    assert not mismatches(live_rows, spark_rows(want))


def test_malformed_value_stops_the_stream(spark, scratch):
    topic = os.path.join(scratch, "topic")
    # made-up corrupted topic value
    land(spark, topic, [purchase("1", "a", 5, "RUR", 1), '{"name":"a","price":"abc"}'], 0)
    job = live.LiveTotalsJob(folder=os.path.join(scratch, "job"), trace_inputs=False)
    with pytest.raises((Py4JJavaError, PySparkException)):
        job.run_available(spark, src.log_stream(spark, topic))


def test_requests_of_one_file_are_parsed_by_several_tasks(spark, scratch):
    from keytally.streaming import ingest

    # made-up request bodies
    request_rows(spark, ['[{"name":"pen","price":1}]'] * 40).coalesce(1).write.parquet(f"{scratch}/in")
    ingest.start_ingest(src.request_stream(spark, f"{scratch}/in"), f"{scratch}/out").awaitTermination()
    published = spark.read.parquet(f"{scratch}/out/topic")
    assert published.count() == 40
    assert published.select(F.input_file_name()).distinct().count() > 1


def test_stream_ingest_appends_each_request_once_across_restarts(spark, scratch):
    from keytally.sources import requests as R
    from keytally.streaming import ingest

    folder = os.path.join(scratch, "requests")
    # made-up request bodies, one of them broken
    bodies = ['[{"id":1,"name":"a","price":2}]', '[{"name":"b"},{"name":"c","currency":null}]', "[{bad"]
    request_rows(spark, bodies[:2]).write.parquet(os.path.join(folder, "part1"))
    out = os.path.join(scratch, "ingest")
    # with the same checkpoint, a restart repeats nothing and takes in what is new
    ingest.start_ingest(src.request_stream(spark, os.path.join(folder, "*")), out).awaitTermination()
    ingest.start_ingest(src.request_stream(spark, os.path.join(folder, "*")), out).awaitTermination()
    late = request_rows(spark, bodies).where("request_seq = 3")
    late.write.parquet(os.path.join(folder, "part2"))
    ingest.start_ingest(src.request_stream(spark, os.path.join(folder, "*")), out).awaitTermination()
    published = ingest.published(spark, out)
    batch = R.bound_elements(request_rows(spark, bodies)).select("request_seq", "pos", R.record_json().alias("value"))
    wanted = [(r[0], r[1], seq, r[2]) for seq, r in enumerate(sorted(map(tuple, batch.collect())))]
    assert sorted(map(tuple, published.drop("key").collect())) == wanted
    assert published.count() == 3
    assert [tuple(r) for r in ingest.refused(spark, out).collect()] == [(3, "malformed_json")]


def test_streaming_fold_matches_batch_fold_and_running_totals(spark, scratch):
    from keytally.operators import changelog
    from keytally.streaming.fold import fold_stream

    topic = os.path.join(scratch, "topic")
    parts = batches()
    for i, part in enumerate(parts):
        land(spark, topic, part, i * 6)
    decoded = DecodedRecords(scratch)
    decoded.start(src.log_stream(spark, topic))
    records = decoded.stream(spark, files_per_trigger=1)
    out = os.path.join(scratch, "changes")
    (
        fold_stream(records, emit="changes").writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(scratch, "ck-changes"))
        .trigger(availableNow=True).start(out).awaitTermination()
    )
    totals = fold_stream(records, emit="totals")
    rows = []
    (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(scratch, "ck-totals"))
        .foreachBatch(lambda df, bid: rows.append(df.collect()))
        .trigger(availableNow=True).start().awaitTermination()
    )
    batch = L.decode_distinct(spark.read.parquet(topic))
    want_changes = spark_rows(changelog.running_totals(batch))
    assert not mismatches(spark_rows(spark.read.parquet(out)), want_changes)
    latest = {}
    for batch_rows in rows:
        for r in batch_rows:
            latest[r.name] = tuple(r)
    assert not mismatches(list(latest.values()), spark_rows(reduce.reduce_purchases(batch)))


def forget_local_state(spark):
    """Drop the executor's own copy of all streaming state, as a new machine has none."""
    spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()


def test_copies_count_once_at_any_distance_with_little_state(spark, scratch):
    topic, out = os.path.join(scratch, "topic"), os.path.join(scratch, "job")
    n = 3 * BLOCK
    values = [purchase("1", f"n{k % 7}", 1.0, "RUR", 1) for k in range(n)]
    land(spark, topic, values, 0)
    decoded = DecodedRecords(out)
    for again in range(3):
        decoded.start(src.log_stream(spark, topic))
        forget_local_state(spark)
        land(spark, topic, values[again * 50 : again * 50 + 200], again * 50)
        land(spark, topic, [purchase("2", "new", 1.0, "RUR", 1)], n + again)
    decoded.start(src.log_stream(spark, topic))
    got = [r.seq for r in spark.read.parquet(decoded.path).collect()]
    assert sorted(got) == list(range(n + 3))
    state = spark.read.format("statestore").load(decoded.checkpoint)
    assert state.count() == 4


def test_requests_of_any_id_and_size_keep_their_order(spark, scratch):
    from keytally.streaming import ingest

    # made-up request bodies; ids are microseconds, as some clients number them
    many = 150_000
    bodies = [(1_772_000_000_000_001, '[{"name":"a"},{"name":"b"}]'), (1_772_000_000_000_000, "[" + ",".join(['{"name":"c"}'] * many) + "]")]
    spark.createDataFrame([(i, T0, b) for i, b in bodies], "request_seq long, received_at timestamp, body string").write.parquet(f"{scratch}/requests")
    ingest.start_ingest(src.request_stream(spark, f"{scratch}/requests"), scratch).awaitTermination()
    published = ingest.published(spark, scratch)
    assert published.where("request_seq = 1772000000000000 and seq <> pos").count() == 0
    assert sorted(r.seq for r in published.where("request_seq = 1772000000000001").collect()) == [many, many + 1]
    assert published.count() == many + 2


def at(second):
    return T0 + dt.timedelta(seconds=second)


def run_totals(spark, scratch, name, cuts):
    """The service over three made-up runs, whose arrivals come in the given pieces."""
    runs = spark.createDataFrame(
        [(3, at(40), None), (1, at(2), at(20)), (2, at(21), at(30))], "run_id long, started_at timestamp, stopped_at timestamp"
    )
    log = [(0, 0, "early", 1.0), (3, 1, "a", 2.0), (19, 2, "b", 3.0), (20, 3, "a", 4.0), (35, 4, "b", 5.0), (36, 5, "c", 6.0)]
    # a request of the first run arrives before a log record of the second one
    requests = [(5, 9, "a"), (1, 8, "late"), (29, 2**50, "b"), (50, 10, "new")]
    work, stops = os.path.join(scratch, name), service.run_stops(runs)
    topic, bodies = os.path.join(work, "log"), os.path.join(work, "requests")
    assert stops == [int(at(s).timestamp()) * 1_000_000 for s in (20, 30)]
    for run, (low, high) in enumerate(((0, 20), (20, 30), (30, 99))):
        for a, b in zip([low, *cuts], [*cuts, high], strict=True) if low < min(cuts, default=0) < high else [(low, high)]:
            rows = [(s, 0, s, None, purchase(f"log{s}", n, p, "RUR", t), at(t)) for t, s, n, p in log if a <= t < b]
            spark.createDataFrame(rows, L.LOG_STRUCT).write.mode("append").parquet(topic)
            rows = [(i, at(t), f'[{{"id":"request{i}","name":"{n}","price":1}}]') for t, i, n in requests if a <= t < b]
            spark.createDataFrame(rows, "request_seq long, received_at timestamp, body string").write.mode("append").parquet(bodies)
            service.run_service(spark, topic, bodies, runs, work, run + 1, stops[:run])
            forget_local_state(spark)
    found = service.service_job(work).totals_by_run(spark).select("run_id", "id", "name", "price", "currency", F.col("timestamp") % 1_772_000_000_000)
    return sorted(tuple(r)[:5] for r in found.collect())


def test_totals_of_every_run_through_stops_and_lost_state(spark, scratch):
    wanted = [
        (1, "log1", "a", 3.0, "RUR"), (1, "log2", "b", 3.0, "RUR"), (1, "request8", "late", 1.0, "RUR"),
        (2, "log1", "a", 7.0, "RUR"), (2, "log2", "b", 4.0, "RUR"),
        (3, "log2", "b", 9.0, "RUR"), (3, "log5", "c", 6.0, "RUR"), (3, "request10", "new", 1.0, "RUR"),
    ]
    assert run_totals(spark, scratch, "whole", []) == wanted
    # the first run is stopped half-way and started again
    assert run_totals(spark, scratch, "halves", [10]) == wanted


def test_folder_tables_stream_like_files(spark, scratch):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("purchase_log", "purchase_requests", "app_runs"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (stream_jobs.stream_source, stream_jobs.stream_reduce, stream_jobs.stream_ingest_requests):
        assert job(spark, scratch).count() == job(spark, small).count() > 0


def test_service_goes_on_after_a_restart(spark, scratch):
    log, requests = os.path.join(scratch, "log"), os.path.join(scratch, "requests")
    runs = spark.createDataFrame([(T0 + dt.timedelta(seconds=2),)], "started_at timestamp")
    # made-up request bodies, one of them broken
    bodies = ['[{"id":1,"name":"a","price":2},{"name":"new"}]', "[{bad", '[{"id":7,"name":"b","price":3,"timestamp":5}]']
    parts, work = batches(), os.path.join(scratch, "work")
    for k in range(2):
        land(spark, log, parts[k], 6 * k)
        request_rows(spark, bodies[2 * k : 2 * k + 2]).withColumn("request_seq", F.col("request_seq") + 2 * k).write.mode("append").parquet(requests)
        resumed = spark_rows(service.run_service(spark, log, requests, runs, work))
    once = spark_rows(service.run_service(spark, log, requests, runs, os.path.join(scratch, "once")))
    assert len(once) == 6
    # absent payload timestamps take the request's receipt time, the same in both runs
    assert not mismatches(resumed, once)


def test_dataflow_keeps_any_columns_under_its_name(spark, scratch):
    topic = os.path.join(scratch, "topic")
    land(spark, topic, [purchase("1", n, 2.5, "RUR", 1) for n in ("a", "b", "a")], 0)

    def counts(records):
        return records.groupBy("name").agg(F.count("*").alias("records"), F.sum("price").alias("price"))

    table = f"counts_{uuid.uuid4().hex}"
    for seq in (3, 4):
        stream_jobs.run_dataflow(spark, src.log_stream(spark, topic), counts, table).awaitTermination()
        land(spark, topic, [purchase("1", "b", 1.0, "RUR", 1)], seq)
    stored = named_table(spark, table).current().select("key", "value.*")
    assert sorted(map(tuple, stored.collect())) == [("a", "a", 2, 5.0), ("b", "b", 2, 3.5)]


def test_a_later_merge_adds_only_new_records(spark, scratch):
    log, parts = os.path.join(scratch, "log"), batches()
    entries, covers, after = S.empty_entries(spark), 4, -1
    for k in range(3):
        land(spark, log, parts[k] + parts[k][:1], 7 * k)
        path = os.path.join(scratch, f"base{k}")
        store_jobs.merge_log(spark, entries, covers, spark.read.parquet(log), path, after)
        (entries, covers), after = S.read_snapshot(spark, path), S.folded_log_seq(spark, path)
    assert (covers, after) == (4, 20)
    want = reduce.reduce_purchases(L.decode_distinct(spark.read.parquet(log)))
    assert not mismatches(spark_rows(keyed.project_values(entries)), spark_rows(want))


def test_reads_from_a_base_equal_reads_of_all_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr("keytally.streaming.table.BASE_EVERY", 2)
    table = StoreWriter(spark, os.path.join(scratch, "table"))
    for batch in range(5):
        rows = [(f"k{i}", (str(batch), f"k{i}", float(batch), None, i)) for i in range(batch, 6)]
        table.write_batch(spark.createDataFrame(rows, S.empty_entries(spark).select("key", "value").schema), batch, run_id=0)
    assert spark.read.parquet(table.base_list_path).count() == 2
    want = S.current_versions(table.rows(), table.commits()).collect()
    assert sorted(table.current().collect()) == sorted(want)
    assert {r.key: r.batch_id for r in want} == {f"k{i}": min(i, 4) for i in range(6)}
