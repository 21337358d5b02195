"""Physical plan shape of the hot paths."""

from __future__ import annotations

import os

from keytally.operators import changelog, reduce
from keytally.plans import log_jobs, store_jobs
from keytally.sources import log as L
from keytally.sources import store as S

from compare import data_root



def plan_text(df) -> str:
    """The executed plan; with adaptive execution, its final plan only."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_reduce_shuffles_twice_with_partial_aggregation_and_no_python(spark):
    df = log_jobs.reduce_purchases(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min" in plan and "partial_sum" in plan and "partial_max_by" in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_decode_reads_only_the_columns_it_needs(spark):
    df = L.decode(L.read_log(spark, os.path.join(data_root(), "sf0.001", "purchase_log.parquet")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "key:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_name_filter_stays_above_the_decode_check(spark):
    log = L.read_log(spark, os.path.join(data_root(), "sf0.001", "purchase_log.parquet"))
    df = reduce.named(L.decode(log))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    filter_line = next(i for i, line in enumerate(optimized.splitlines()) if "Filter" in line)
    project_line = next(i for i, line in enumerate(optimized.splitlines()) if "raise_error" in line)
    assert filter_line < project_line


def test_undecodable_report_parses_each_value_once_after_the_spread(spark):
    log = L.read_log(spark, os.path.join(data_root(), "sf0.001", "purchase_log.parquet")).repartition(4)
    optimized = L.undecodable(log)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1
    assert optimized.index("from_json(") < optimized.index("Repartition")


def test_store_read_filters_committed_batches_with_a_semi_join(spark):
    df = store_jobs.scan_table(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    plan = plan_text(df)
    assert "LeftSemi" in plan
    assert "partial_max" in plan


def test_running_totals_sum_up_the_records_once(spark, scratch):
    log = L.read_log(spark, os.path.join(data_root(), "sf0.001", "purchase_log.parquet"))
    L.decode(log).repartition(4).write.parquet(os.path.join(scratch, "records"))
    df = changelog.running_totals(spark.read.parquet(os.path.join(scratch, "records")))
    df.collect()
    plan = plan_text(df)
    assert plan.count("FileScan parquet") == 2  # one for the sums, one for the records themselves
    assert "ReusedExchange" in plan


def test_joins_with_an_empty_store_read_nothing(spark):
    names = spark.read.parquet(os.path.join(data_root(), "sf0.001", "group_store.parquet")).select("key").distinct()
    touched = S.empty_entries(spark, "struct<name: string, n: int>").join(names, "key", "left_semi").select("value.*")
    assert touched.columns == ["name", "n"]
    assert "FileScan" not in touched._jdf.queryExecution().executedPlan().toString()
