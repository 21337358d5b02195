"""Every batch and streaming job against its reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from keytally.plans import ingest_jobs, log_jobs, merge_jobs, service, store_jobs, stream_jobs
from keytally.plans.oracles import STATEMENTS

from compare import data_root

JOBS = {
    name: getattr(module, name)
    for module in (log_jobs, store_jobs, ingest_jobs, merge_jobs, service)
    for name in STATEMENTS
    if hasattr(module, name)
}
JOBS.update(
    {
        "stream_source": stream_jobs.stream_source,
        "stream_from_latest": stream_jobs.stream_from_latest,
        "stream_reduce": stream_jobs.stream_reduce,
        "materialize_table": stream_jobs.materialize_table,
        "group_purchases_live": stream_jobs.group_purchases_live,
        "rebuild_group_store": stream_jobs.rebuild_group_store,
        "daily_sales_table": stream_jobs.daily_sales_table,
        "run_dataflow": stream_jobs.run_purchase_dataflow,
    }
)


def test_every_reference_statement_has_a_job():
    assert set(STATEMENTS) == set(JOBS)


# Jobs that never decode a topic value: they must match on the odd tables
# (nulls, repeated rows, repeated keys) as well.
ODD_SAFE = sorted(
    job for job in JOBS
    if job in {
        "dedupe_redelivered_records", "find_undecodable_records", "delivery_report", "start_positions",
        "downtime_backlog", "scan_table", "scan_or_empty", "project_values", "read_purchase_groups",
        "scan_table_as_of", "read_changes_since", "upsert_store_batch", "find_uncommitted_batches",
        "compact_group_store", "retried_batches", "state_growth_by_batch", "ingest_batches",
        "apply_defaults", "stamp_ingest_time", "reject_bad_requests", "skip_empty_batches",
        "find_resent_batches", "unknown_field_report", "totals_from_requests", "resent_batch_impact", "store_lag_report", "backfill_requests_into_store",
    }
)


@pytest.mark.parametrize("job", ["reduce_purchases", "decode_records", "group_by_key", "changelog_per_record"])
def test_decoding_jobs_fail_on_null_values(spark, job):
    data_dir = os.path.join(data_root(), "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("no odd tables beside the scale factors")
    with pytest.raises(Exception, match="undecodable purchase record"):
        JOBS[job](spark, data_dir).collect()
