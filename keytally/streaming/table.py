"""A queryable table of keyed values, written once per micro-batch.

Layout under the table folder, the same two tables the readers in
:mod:`keytally.sources.store` take:

* ``rows/batch_id=N/`` - the entries ``(key, value)`` the batch touched,
  appended; a replayed batch appends identical copies, which readers
  collapse (a key's row per batch is the same whichever copy is read), so a
  retry never deletes what an earlier run wrote;
* ``commits/`` - one appended row per attempt ``(batch_id, run_id,
  started_at, committed_at)``, written only after the batch's rows are
  complete.

* ``bases/`` - every ``BASE_EVERY`` batches, the current entries as a snapshot,
  and ``base_list/``, which names the finished ones.

Readers take, per key, the row of the highest committed batch, so they see
committed micro-batches only and never a half-written one.  The cost of a
write follows the keys a batch touched.  Reads start from the newest base, so
they take in the table's keys and the batches since, not the whole history.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.schema import COMMIT_STRUCT
from keytally.session import read_parquet_if_present, work_root
from keytally.sources import store as S


#: Batches from one saved base to the next.
BASE_EVERY = 50
ROWS_PER_FILE = 1_000_000


def in_few_files(rows: DataFrame) -> DataFrame:
    """Persisted ``rows`` in partitions for files of a fair size.

    Else a small micro-batch would leave one file per shuffle partition.
    """
    return rows.coalesce(rows.count() // ROWS_PER_FILE + 1)


class StoreWriter:
    """Writes and reads one versioned table; its values may have any fields."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.rows_path = os.path.join(path, "rows")
        self.commits_path = os.path.join(path, "commits")
        self.base_list_path = os.path.join(path, "base_list")

    def write_batch(self, entries: DataFrame, batch_id: int, run_id: int) -> None:
        """Write the ``(key, value)`` entries of one batch, then commit it."""
        started = dt.datetime.now(dt.timezone.utc)
        (
            entries.select("key", "value")
            .write.mode("append")
            .parquet(os.path.join(self.rows_path, f"batch_id={batch_id}"))
        )
        committed = dt.datetime.now(dt.timezone.utc)
        commit = self.spark.createDataFrame([(batch_id, run_id, started, committed)], COMMIT_STRUCT)
        commit.coalesce(1).write.mode("append").parquet(self.commits_path)
        if batch_id % BASE_EVERY == BASE_EVERY - 1:
            self.save_base()

    def save_base(self) -> None:
        """Save the current entries as the base that later reads start from."""
        name = uuid.uuid4().hex
        covers = S.write_snapshot(self.current(), os.path.join(self.path, "bases", name))
        if covers is not None:
            listed = self.spark.createDataFrame([(covers, name)], "covers BIGINT, name STRING")
            listed.coalesce(1).write.mode("append").parquet(self.base_list_path)

    def rows(self) -> DataFrame:
        return S.read_rows(self.spark, self.rows_path)

    def commits(self) -> DataFrame:
        return S.read_commits(self.spark, self.commits_path)

    def has_committed(self, batch_id: int | None = None) -> bool:
        """Whether a batch (any, if none is given) has been committed."""
        commits = read_parquet_if_present(self.spark, self.commits_path)
        if commits is not None and batch_id is not None:
            commits = commits.where((F.col("batch_id") == batch_id) & F.col("committed_at").isNotNull())
        return commits is not None and bool(commits.head(1))

    def current(self, before: int | None = None) -> DataFrame:
        """Current ``(key, value, batch_id)`` entries; empty before any commit.

        With ``before``, those that stood before that batch.
        """
        if read_parquet_if_present(self.spark, self.commits_path) is None:
            return S.empty_entries(self.spark)
        rows, bases = self.rows(), read_parquet_if_present(self.spark, self.base_list_path)
        if before is not None:
            rows, bases = rows.where(F.col("batch_id") < before), bases and bases.where(F.col("covers") < before)
        newest = bases and bases.orderBy(F.desc("covers"), "name").first()
        if not newest:
            return S.current_versions(rows, self.commits())
        entries, covers = S.read_snapshot(self.spark, os.path.join(self.path, "bases", newest["name"]))
        return S.current_versions(rows, self.commits(), entries, covers)


def named_table_folder(spark: SparkSession, name: str) -> str:
    """Where the table ``name`` and its stream's checkpoint lie, for its writer and every reader."""
    return os.path.join(work_root(spark), "keytally", "tables", name)


def named_table(spark: SparkSession, name: str) -> StoreWriter:
    """The table that a dataflow keeps under ``name``."""
    return StoreWriter(spark, os.path.join(named_table_folder(spark, name), "table"))
