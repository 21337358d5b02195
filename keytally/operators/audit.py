"""Audits of the topic, the application's runs and the store writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.joins import join_hot
from keytally.sources.store import commit_times


def first_start(runs: DataFrame) -> Column:
    """The application's first start (smallest run start) as a scalar."""
    return runs.agg(F.min("started_at")).scalar()


def differing_totals(saved: DataFrame, table: DataFrame, least: float = 0.001) -> DataFrame:
    """Names whose total in a stream's saved state isn't the one in its table.

    Both sides have the purchase fields.  Prices count as different from ``least``
    on, since they may have been added up in another order.
    """
    s, t = saved.alias("s"), table.alias("t")
    same = (F.abs(F.col("s.price") - F.col("t.price")) < least) & F.col("t.name").isNotNull()
    for field in ("id", "currency", "timestamp"):
        same = same & F.col(f"s.{field}").eqNullSafe(F.col(f"t.{field}"))
    return s.join(t, F.col("s.name") == F.col("t.name"), "left").where(~F.coalesce(same, F.lit(False))).select(
        "s.name", F.col("s.price").alias("state_price"), F.col("t.price").alias("table_price"),
        F.col("s.timestamp").alias("state_timestamp"), F.col("t.timestamp").alias("table_timestamp"),
    )


def delivery_report(log: DataFrame) -> DataFrame:
    """Per partition: distinct offsets written, first and last offset.

    Every landed record counts, decodable or not; redelivered copies once.
    """
    return log.groupBy("partition").agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def start_positions(log: DataFrame, start: Column) -> DataFrame:
    """Where a stream that first starts at ``start`` begins in each partition.

    ``start_offset`` is the smallest offset published at or after ``start``
    (null when there is none); ``skipped`` counts the distinct offsets before
    it (all of them when it is null).  ``published_at`` never falls as offsets
    rise, so these are the ones published before ``start``.  ``next_offset`` is
    where the stream goes on: the start offset, or the end of the partition.
    """
    earlier = F.col("published_at") < start
    return log.groupBy("partition").agg(
        F.min(F.when(~earlier, F.col("offset"))).alias("start_offset"),
        F.count_distinct(F.when(earlier, F.col("offset"))).alias("skipped"),
        F.coalesce(F.min(F.when(~earlier, F.col("offset"))), F.max("offset") + 1).alias("next_offset"),
    )


def downtime_gaps(runs: DataFrame) -> DataFrame:
    """Each stop followed by a later start: ``(run_id, stopped_at, next_started_at)``.

    Starts and stops of one application form a timeline; the next start
    after a stop is the smallest start among the later events (a start at
    the very instant of the stop is not after it).
    """
    events = runs.select(
        "application_id", F.col("started_at").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("run_id"),
    ).unionByName(
        runs.where(F.col("stopped_at").isNotNull()).select(
            "application_id", F.col("stopped_at").alias("at"), F.lit(1).alias("kind"), "run_id"
        )
    )
    later = Window.partitionBy("application_id").orderBy("at", "kind").rowsBetween(1, Window.unboundedFollowing)
    return (
        events.select(
            "run_id", "kind", F.col("at").alias("stopped_at"),
            F.min(F.when(F.col("kind") == 0, F.col("at"))).over(later).alias("next_started_at"),
        )
        .where((F.col("kind") == 1) & F.col("next_started_at").isNotNull())
        .select("run_id", "stopped_at", "next_started_at")
    )


def downtime_backlog(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Records published while the application was stopped, per stop.

    A range condition, written as an equi-join on day buckets plus a filter:
    each gap is expanded to the days it spans (a small table) and each
    record carries its publication day, so the join needs no nested loop
    however long the log is.
    """
    gaps = downtime_gaps(runs)
    gap_days = gaps.select(
        "run_id",
        "stopped_at",
        "next_started_at",
        F.explode(
            F.sequence(F.to_date("stopped_at"), F.to_date("next_started_at"))
        ).alias("_day"),
    )
    days = log.select("seq", "published_at", F.to_date("published_at").alias("_day"))
    hits = (
        join_hot(days, gap_days, ["_day"], "seq")
        .where(
            (F.col("published_at") >= F.col("stopped_at"))
            & (F.col("published_at") < F.col("next_started_at"))
        )
        .groupBy("run_id")
        .agg(F.count_distinct("seq").alias("records"))
    )
    return (
        gaps.join(hits, "run_id", "left")
        .select(
            "run_id",
            "stopped_at",
            "next_started_at",
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        )
    )


def retried_batches(commits: DataFrame) -> DataFrame:
    """Micro-batches attempted more than once and the run that committed them.

    ``committed_run_id`` is the run of the earliest committed attempt (null
    when none committed); ``runs`` the distinct runs that attempted it.
    Attempts per batch are bounded by the number of application runs.
    """
    attempts = commits.distinct()
    return (
        attempts.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min_by("run_id", "committed_at").alias("committed_run_id"),
            F.array_sort(F.collect_set("run_id")).alias("runs"),
        )
        .where(F.col("attempts") >= 2)
    )


def uncommitted_batches(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Batches present in the store that no attempt committed."""
    written = rows.groupBy("batch_id").agg(F.count_distinct("key").alias("rows"))
    attempts = commits.groupBy("batch_id").agg(F.count_distinct("run_id").alias("attempts"))
    return (
        written.join(commit_times(commits).select("batch_id"), "batch_id", "left_anti")
        .join(attempts, "batch_id", "left")
        .select("batch_id", "rows", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
    )


def state_growth(rows: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed batch: keys it touched and keys it added to the state."""
    committed = rows.join(commit_times(commits).select("batch_id"), "batch_id", "left_semi")
    touched = committed.groupBy("batch_id").agg(F.count_distinct("key").alias("keys_touched"))
    first_seen = (
        committed.groupBy("key").agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    )
    return (
        touched.join(first_seen, "batch_id", "left")
        .select("batch_id", "keys_touched", F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"))
    )
