"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

The SQL files beside this module are written plainly, row at a time, with
tables registered as views under their own names.  Shared definitions
(decoding, committed store, request classification) are common table
expressions; each job's statement is that prefix plus its own body.  Tests
run these in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Common table expressions each statement may need.
DECODED = "decoded_purchases"
STORE = "committed_store"
REQUESTS = "classified_requests"

# Job name -> (prefix expressions, body file).
STATEMENTS: dict[str, tuple[tuple[str, ...], str]] = {
    "reduce_purchases": ((DECODED,), "purchase_totals"),
    "fold_by_key": ((DECODED,), "purchase_totals"),
    "group_by_key": ((DECODED,), "records_per_name"),
    "sum_by_key": ((DECODED,), "price_per_name"),
    "first_by_arrival": ((DECODED,), "first_arrival_per_name"),
    "last_by_arrival": ((DECODED,), "last_arrival_per_name"),
    "decode_records": ((DECODED,), "decoded_records"),
    "select_key": ((DECODED,), "keyed_records"),
    "drop_null_keys": ((DECODED,), "keyed_records_non_null"),
    "dedupe_redelivered_records": ((), "distinct_log"),
    "map_key_value": ((DECODED,), "keyed_values"),
    "name_variant_groups": ((DECODED,), "name_variant_groups"),
    "currency_split_totals": ((DECODED,), "currency_split"),
    "variant_merged_totals": ((DECODED,), "variant_totals"),
    "store_lag_report": ((), "commit_lag"),
    "store_drift_corrections": ((DECODED,), "drift_corrections"),
    "resent_batch_impact": ((REQUESTS,), "resent_impact"),
    "daily_sales_table": ((DECODED,), "daily_sales"),
    "payload_clock_report": ((DECODED,), "payload_clock_kinds"),
    "find_undecodable_records": ((), "undecodable_records"),
    "hot_key_report": ((DECODED,), "hot_names"),
    "mixed_currency_groups": ((DECODED,), "mixed_currency_names"),
    "backward_timestamps": ((DECODED,), "backward_timestamp_names"),
    "changelog_per_record": ((DECODED,), "running_totals"),
    "stream_changelog": ((DECODED,), "running_totals"),
    "aggregate_by_key": ((DECODED,), "price_history"),
    "take_over_group_store": ((DECODED, STORE), "taken_over_totals"),
    "purchases_with_totals": ((DECODED, STORE), "served_totals"),
    "bought_together": ((REQUESTS,), "pairs_in_baskets"),
    "delivery_report": ((), "partition_offsets"),
    "start_positions": ((), "first_start_positions"),
    "downtime_backlog": ((), "downtime_records"),
    "scan_table": ((STORE,), "current_entries"),
    "scan_or_empty": ((STORE,), "current_entries"),
    "compact_group_store": ((STORE,), "current_entries"),
    "project_values": ((STORE,), "current_totals"),
    "read_purchase_groups": ((STORE,), "current_totals"),
    "scan_table_as_of": ((STORE,), "entries_as_of"),
    "read_changes_since": ((STORE,), "changes_after"),
    "upsert_store_batch": ((STORE,), "upserted_entries"),
    "find_uncommitted_batches": ((STORE,), "uncommitted_batches"),
    "retried_batches": ((), "retried_batches"),
    "state_growth_by_batch": ((STORE,), "state_growth"),
    "merge_increment": ((DECODED, STORE), "merged_with_log"),
    "ingest_batches": ((REQUESTS,), "bound_elements"),
    "apply_defaults": ((REQUESTS,), "defaulted_elements"),
    "stamp_ingest_time": ((REQUESTS,), "stamped_elements"),
    "reject_bad_requests": ((REQUESTS,), "refused_requests"),
    "skip_empty_batches": ((REQUESTS,), "non_empty_requests"),
    "find_resent_batches": ((REQUESTS,), "resent_requests"),
    "unknown_field_report": ((REQUESTS,), "unknown_fields"),
    "totals_from_requests": ((REQUESTS,), "request_totals"),
    "backfill_requests_into_store": ((REQUESTS, STORE), "store_with_requests"),
    "stream_source": ((DECODED,), "decoded_records"),
    "stream_from_latest": ((DECODED,), "decoded_since_first_start"),
    "stream_reduce": ((DECODED,), "purchase_totals"),
    "run_dataflow": ((DECODED,), "purchase_totals"),
    "materialize_table": ((DECODED,), "totals_table_entries"),
    "group_purchases_live": ((DECODED,), "totals_since_first_start"),
    "rebuild_group_store": ((DECODED,), "totals_since_first_start"),
    "run_purchase_service": ((DECODED, REQUESTS), "service_totals"),
}


def read_sql(name: str) -> str:
    """Text of ``sql/<name>.sql`` without comment lines."""
    text = resources.files("keytally.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def statement(job: str) -> str:
    """The full DuckDB statement for ``job``."""
    prefixes, body = STATEMENTS[job]
    body_sql = read_sql(body)
    if not prefixes:
        return body_sql
    ctes = ",\n".join(read_sql(p) for p in prefixes)
    if body_sql.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body_sql[5:]}"
    return f"WITH {ctes}\n{body_sql}"


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, by name."""
    return {job: statement(job) for job in STATEMENTS}
