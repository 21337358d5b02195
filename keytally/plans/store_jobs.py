"""Batch jobs over the versioned totals store in a folder of tables.

Jobs that must leave a table behind (a snapshot, an upsert, a merged base)
write it under the session's shared work folder and return it read back, so
the returned DataFrame is what a later reader will see.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import audit, coverage, keyed, reduce
from keytally.session import materialize, new_work_dir, read_parquet_if_present, spread_narrow_scan, table_path
from keytally.sources import jsonl
from keytally.sources import log as L
from keytally.sources import store as S

# Audit instants used by the point-in-time reads.
AS_OF_INSTANT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
CHANGES_SINCE_INSTANT = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_rows(spark, table_path(data_dir, "group_store"))


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_commits(spark, table_path(data_dir, "store_commits"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current key and value, committed batches only."""
    return S.current_versions(_rows(spark, data_dir), _commits(spark, data_dir))


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`scan_table`; zero rows (same columns) before the first commit.

    Only a missing store counts as "not ready"; any other read error fails.
    """
    present = [read_parquet_if_present(spark, table_path(data_dir, t)) for t in ("group_store", "store_commits")]
    if any(table is None for table in present):
        return S.empty_entries(spark)
    return S.current_versions(_rows(spark, data_dir), _commits(spark, data_dir))


def project_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five purchase fields of every current total."""
    return keyed.project_values(scan_table(spark, data_dir))


def export_totals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current totals as JSON documents, also written as JSON Lines."""
    out = materialize(jsonl.with_json(project_values(spark, data_dir), "name"), "export_totals_json")
    path = new_work_dir(spark, "export_totals_json")
    jsonl.write_json_lines(out, path)
    return out


def read_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole read job: committed store, keys dropped, totals also written as JSON Lines."""
    totals = materialize(keyed.project_values(scan_or_empty(spark, data_dir)), "read_purchase_groups")
    jsonl.write_json_lines(jsonl.with_json(totals), new_work_dir(spark, "read_purchase_groups"))
    return totals


def scan_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it stood at the audit instant."""
    return S.versions_as_of(_rows(spark, data_dir), _commits(spark, data_dir), AS_OF_INSTANT)


def read_changes_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows committed after the catch-up instant."""
    return S.changes_since(_rows(spark, data_dir), _commits(spark, data_dir), CHANGES_SINCE_INSTANT)


def upsert_store_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changes committed after the instant into the snapshot as of it,
    write the result and return it read back."""
    rows, commits = _rows(spark, data_dir), _commits(spark, data_dir)
    snapshot = S.versions_as_of(rows, commits, CHANGES_SINCE_INSTANT)
    changes = S.changes_since(rows, commits, CHANGES_SINCE_INSTANT)
    path = new_work_dir(spark, "upsert_store_batch")
    S.upsert(snapshot, changes).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def compact_group_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current state as a base snapshot and return it read back."""
    path = new_work_dir(spark, "compact_group_store")
    S.write_snapshot(scan_table(spark, data_dir), path)
    entries, _ = S.read_snapshot(spark, path)
    return entries


def find_uncommitted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store batches written but never committed."""
    return audit.uncommitted_batches(_rows(spark, data_dir), _commits(spark, data_dir))


def retried_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches attempted more than once."""
    return audit.retried_batches(_commits(spark, data_dir))


def state_growth_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys touched and keys first seen per committed batch."""
    return audit.state_growth(_rows(spark, data_dir), _commits(spark, data_dir))


def store_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each committed batch trails the newest record that it covers."""
    log = L.read_log(spark, table_path(data_dir, "purchase_log"))
    return coverage.commit_lag(log, spark.read.parquet(table_path(data_dir, "store_offsets")), _commits(spark, data_dir))


def store_drift_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose stored totals miss records or count them twice, with the
    amount to add; the offset ranges at fault are written beside."""
    offsets = spark.read.parquet(table_path(data_dir, "store_offsets"))
    path = os.path.join(new_work_dir(spark, "store_drift_corrections"), "misread_ranges")
    coverage.misread_ranges(coverage.committed_ranges(offsets, _commits(spark, data_dir))).write.parquet(path)
    records = L.decode_distinct(L.read_log_for_decoding(spark, table_path(data_dir, "purchase_log")))
    return coverage.drift_corrections(records, spark.read.parquet(path))


def merge_log(spark: SparkSession, entries: DataFrame, covers: int, log: DataFrame, path: str,
              after: int = -1) -> DataFrame:
    """Fold the log's records after position ``after`` into stored ``entries``.

    ``covers`` is the store's last batch in the entries.  The merged entries are
    written to ``path`` as a base snapshot, with the log position they reach
    (:func:`~keytally.sources.store.folded_log_seq`), from which the next merge
    goes on.  Returns them read back.
    """
    last = log.agg(F.greatest(F.max("seq"), F.lit(after))).first()[0]
    new = spread_narrow_scan(log.where(F.col("seq").between(after + 1, last)))
    merged = reduce.merge_increment(keyed.project_values(entries), L.decode_distinct(new))
    batch = F.lit(covers).cast("bigint").alias("batch_id")
    S.write_snapshot(merged.select(F.col("name").alias("key"), keyed.purchase_value().alias("value"), batch), path, last)
    return S.read_snapshot(spark, path)[0]


def merge_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the topic's records into the stored totals; write the merged
    totals as the new base snapshot and return them read back."""
    committed = S.commit_times(_commits(spark, data_dir))
    covers = committed.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
    log = L.read_log(spark, table_path(data_dir, "purchase_log"))
    path = new_work_dir(spark, "merge_increment")
    return keyed.project_values(merge_log(spark, scan_table(spark, data_dir), covers, log, path))
