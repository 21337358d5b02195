"""Outputs without reference SQL: trace lines, JSON documents, estimates."""

from __future__ import annotations

import json
import math
import os

import numpy as np

from pyspark.sql import functions as F

from keytally.functions.text import TOPIC_LABEL, trace_line
from keytally.plans import ingest_jobs, log_jobs, store_jobs
from keytally.operators import keyed, reports
from keytally.sources import log as L

from builders import log_rows, purchase
from compare import data_root, duck_rows


def java_double(x: float) -> str:
    """Java's Double.toString: shortest digits that read back, plain between
    1e-3 and 1e7, otherwise mantissa ``E`` exponent."""
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    mantissa, exponent = np.format_float_scientific(x, unique=True, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def test_trace_lines_format_doubles_like_java(spark):
    prices = [30.0, 3.1e7, 1e7, 9999999.99, 0.001, 1e-4, -5.0, 0.1 + 0.2, 1234.5, 0.0]
    values = [purchase(str(i), "a", p, "RUR", i) for i, p in enumerate(prices)]
    values.append('{"name":null,"price":1}')
    records = L.decode_distinct(log_rows(spark, values))
    lines = dict(
        records.select(
            "seq",
            trace_line(TOPIC_LABEL, F.col("name"), F.col("id"), F.col("name"), F.col("price"),
                       F.col("currency"), F.col("timestamp")).alias("line"),
        ).collect()
    )
    for seq, price in enumerate(prices):
        want = (f"[purchases_topic]: a, Purchase(id={seq}, name=a, price={java_double(price)}, "
                f"currency=RUR, timestamp={seq})")
        assert lines[seq] == want
    assert lines[len(prices)].startswith("[purchases_topic]: null, Purchase(id=null, name=null, price=1.0, currency=RUR,")


def test_encoded_records_round_trip(spark):
    sf = os.path.join(data_root(), "sf0.001")
    encoded = log_jobs.encode_records(spark, sf).collect()
    decoded = {r.seq: r for r in log_jobs.decode_records(spark, sf).collect()}
    assert len(encoded) == len(decoded)
    for row in encoded:
        doc = json.loads(row.value)
        source = decoded[row.seq]
        assert row.key == source.name
        want = {k: getattr(source, k) for k in ("id", "name", "price", "currency", "timestamp")}
        assert doc == {k: v for k, v in want.items() if v is not None}


def test_accepted_json_keeps_nulls_and_exact_keys(spark):
    sf = os.path.join(data_root(), "sf0.001")
    docs = ingest_jobs.export_accepted_json(spark, sf).collect()
    bound = {(r.request_seq, r.pos): r for r in ingest_jobs.ingest_batches(spark, sf).collect()}
    assert len(docs) == len(bound)
    for row in docs:
        doc = json.loads(row.json)
        assert list(doc) == ["id", "name", "price", "currency", "timestamp"]
        b = bound[(row.request_seq, row.pos)]
        assert doc == {k: getattr(b, k) for k in doc}


def test_published_records_decode_to_bound_elements(spark):
    sf = os.path.join(data_root(), "sf0.001")
    written = ingest_jobs.publish_records(spark, sf)
    rows = written.orderBy("request_seq", "pos").collect()
    seqs = [r.seq for r in rows]
    assert seqs == sorted(seqs) and len(set(seqs)) == len(seqs)
    assert all(r.key is None for r in rows)
    bound = {(r.request_seq, r.pos): r for r in ingest_jobs.ingest_batches(spark, sf).collect()}
    for r in rows:
        doc = json.loads(r.value)
        b = bound[(r.request_seq, r.pos)]
        assert doc == {k: getattr(b, k) for k in ("id", "name", "price", "currency", "timestamp") if getattr(b, k) is not None}


def test_totals_json_has_one_document_per_name(spark):
    sf = os.path.join(data_root(), "sf0.001")
    docs = store_jobs.export_totals_json(spark, sf).collect()
    assert len({r.name for r in docs}) == len(docs)
    assert all(json.loads(r.json)["name"] == r.name for r in docs)


def test_state_key_estimate_within_five_percent(spark):
    sf = os.path.join(data_root(), "sf0.01")
    estimate = log_jobs.estimate_state_keys(spark, sf).first().estimated_keys
    exact = log_jobs.group_by_key(spark, sf).count()
    assert abs(estimate - exact) <= 0.05 * exact


def test_hot_keys_break_ties_by_name_bytes(spark):
    values = [purchase(str(i), n, 1, "RUR", 1) for i, n in enumerate(["b", "a", "B", "a", "b", "é", "é", "z"])]
    rows = reports.hot_keys(L.decode_distinct(log_rows(spark, values)), top=3).collect()
    assert [(r.rank, r.name, r.records) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "é", 2)]
    assert abs(rows[0].share - 0.25) < 1e-12


def test_snapshot_plus_later_batches_reads_the_same(spark, scratch):
    from keytally.sources import store as S

    sf = os.path.join(data_root(), "sf0.01")
    rows = S.read_rows(spark, os.path.join(sf, "group_store.parquet"))
    commits = S.read_commits(spark, os.path.join(sf, "store_commits.parquet"))
    cut = S.commit_times(commits).agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    early = rows.where(F.col("batch_id") <= cut)
    covers = S.write_snapshot(S.current_versions(early, commits), os.path.join(scratch, "base"))
    base, covered = S.read_snapshot(spark, os.path.join(scratch, "base"))
    assert covered is not None and covered <= cut
    combined = S.current_versions(rows, commits, base=base, base_batch=covers)
    direct = S.current_versions(rows, commits)
    assert combined.exceptAll(direct).count() == 0 and direct.exceptAll(combined).count() == 0


def test_scan_or_empty_on_a_missing_store(spark, scratch):
    empty = store_jobs.scan_or_empty(spark, scratch)
    assert empty.count() == 0
    assert empty.columns == ["key", "value", "batch_id"]


def test_project_values_name_equals_key(spark):
    sf = os.path.join(data_root(), "sf0.01")
    entries = store_jobs.scan_table(spark, sf)
    assert entries.where(F.col("key") != F.col("value.name")).count() == 0
    assert keyed.project_values(entries).columns == ["id", "name", "price", "currency", "timestamp"]


def test_trace_stream_lines_cover_every_record(spark):
    sf = os.path.join(data_root(), "sf0.001")
    lines = log_jobs.trace_stream(spark, sf)
    want = duck_rows(sf, "SELECT count(DISTINCT seq) FROM purchase_log")[0][0]
    assert lines.count() == want
    assert lines.where(~F.col("line").startswith("[purchases_topic]: ")).count() == 0


def test_name_variants_group_case_spacing_and_normal_form(spark):
    nfc = "caf\u00e9"
    nfd = "cafe\u0301"
    names = [nfc, nfd, "CAF\u00c9", "\u00a0caf\u00e9 ", "tea", "Tea", "milk", None]
    values = [purchase(str(i), n, 1, "RUR", 1) for i, n in enumerate(names)]
    rows = {r.loose_name: r for r in reports.name_variants(L.decode_distinct(log_rows(spark, values))).collect()}
    assert set(rows) == {nfc, "tea"}
    assert sorted(rows[nfc].variants) == sorted([nfc, nfd, "CAF\u00c9", "\u00a0caf\u00e9 "])
    assert rows[nfc].records == 4 and rows["tea"].records == 2
