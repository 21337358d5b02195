"""Batch jobs over the landed topic (``purchase_log``) in a folder of tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  All decoding jobs fail on an undecodable record, as the live
stream would.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.partitioner import producer_partition
from keytally.functions.text import TOPIC_LABEL, trace_line
from keytally.operators import aggregate, audit, changelog, keyed, reduce, reports, served
from keytally.session import materialize, new_work_dir, table_path
from keytally.sources import log as L
from keytally.sources import store as S
from keytally.sources import topic as T
from keytally.streaming import source

#: Partitions of the topic that is keyed by name.
NEW_PARTITIONS = 2


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.read_log(spark, table_path(data_dir, "purchase_log"))


def _parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.read_log_for_decoding(spark, table_path(data_dir, "purchase_log"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded purchase per distinct seq."""
    return L.decode_distinct(_parsed_log(spark, data_dir))


def _landed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decoded purchase per landed row, for results that copies can't change."""
    return L.decode(_parsed_log(spark, data_dir))


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "app_runs"))


def reduce_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One purchase-shaped total per product name."""
    return reduce.reduce_purchases(_records(spark, data_dir))


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per name."""
    return reduce.count_by_key(_records(spark, data_dir))


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total price per name."""
    return reduce.sum_by_key(_records(spark, data_dir))


def first_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, id and currency of its first record."""
    return reduce.first_by_arrival(_landed_purchases(spark, data_dir)).select("name", "id", "currency")


def last_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, timestamp of its last-arrived record."""
    return reduce.last_by_arrival(_landed_purchases(spark, data_dir)).select("name", "timestamp")


def fold_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered per-name fold with the service's reducer."""
    return reduce.fold_by_key(_records(spark, data_dir), reduce.purchase_reducer, combine=reduce.purchase_reducer)


def aggregate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's price history: an ordered fold with its own result columns."""
    return aggregate.aggregate_by_key(_records(spark, data_dir), aggregate.PRICE_HISTORY)


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchases, one per log position."""
    return _records(spark, data_dir)


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic with redelivered copies removed."""
    return L.distinct_records(_log(spark, data_dir))


def find_undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that would stop decoding, with the reason."""
    return L.undecodable(_parsed_log(spark, data_dir))


def select_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases re-keyed by name."""
    return keyed.select_key(_records(spark, data_dir))


def map_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases as (name, purchase) pairs."""
    return keyed.map_key_value(_records(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-keyed purchases without null keys."""
    return keyed.drop_null_keys(keyed.select_key(_records(spark, data_dir)))


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded purchases as name-keyed JSON records, nulls omitted."""
    return keyed.encode_records(_records(spark, data_dir))


def trace_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``[purchases_topic]`` trace line per re-keyed record, also written
    as text; returns the lines read back with their seq."""
    records = _records(spark, data_dir)
    lines = records.select(
        "seq",
        trace_line(
            TOPIC_LABEL, F.col("name"), F.col("id"), F.col("name"), F.col("price"),
            F.col("currency"), F.col("timestamp"),
        ).alias("line"),
    )
    path = new_work_dir(spark, "trace_stream")
    lines.write.mode("errorifexists").parquet(os.path.join(path, "lines"))
    stored = spark.read.parquet(os.path.join(path, "lines"))
    stored.select("line").write.mode("errorifexists").text(os.path.join(path, "text"))
    return stored


def repartition_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases re-keyed by name in a new topic, placed as producers place keys; returns it read back."""
    keyed_records = keyed.encode_records(reduce.named(_records(spark, data_dir)))
    partition = producer_partition(F.col("key"), NEW_PARTITIONS).alias("place")
    stored = materialize(keyed_records.select(F.col("seq").alias("request_seq"), F.lit(0).alias("pos"), "key", "value", partition), "repartition_topic")
    path = os.path.join(new_work_dir(spark, "repartition_topic"), "topic")
    T.number(stored, T.new_topic(NEW_PARTITIONS), F.col("place")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(F.col("request_seq").alias("seq"), "partition", "offset", "key", "value")


def purchases_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the total that the store served for its name at the time."""
    records = L.decode_distinct(_parsed_log(spark, data_dir), carry=("published_at",)).select("seq", "name", "price", "published_at")
    rows = S.read_rows(spark, table_path(data_dir, "group_store"))
    commits = S.read_commits(spark, table_path(data_dir, "store_commits"))
    return served.with_served_totals(materialize(records, "purchases_with_totals"), rows, commits).drop("published_at")


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 names with the most records."""
    return reports.hot_keys(_records(spark, data_dir), top=20)


def estimate_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct names the state will hold."""
    return reports.estimate_keys(_landed_purchases(spark, data_dir))


def mixed_currency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose total mixes currencies."""
    return reports.mixed_currency(_records(spark, data_dir))


def backward_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose kept timestamp is older than one of their records."""
    return reports.backward_timestamps(_landed_purchases(spark, data_dir))


def changelog_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running total of a name after each of its records.

    The running sum reads the records from several branches, so the decoded
    records are stored once first.
    """
    return changelog.running_totals(materialize(_records(spark, data_dir), "changelog_per_record"))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, first and last offset."""
    return audit.delivery_report(_log(spark, data_dir))


def start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: where a stream starts on first start, saved where that
    job's streams and rebuilds look for it, and returned read back."""
    work = new_work_dir(spark, "start_positions")
    source.save_positions(audit.start_positions(_log(spark, data_dir), audit.first_start(_runs(spark, data_dir))), work)
    return spark.read.parquet(source.positions_path(work)).drop("next_offset")


def downtime_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that piled up during each stop of the application."""
    return audit.downtime_backlog(_log(spark, data_dir), _runs(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names split over spelling variants (case, spaces, normal form)."""
    return reports.name_variants(_records(spark, data_dir))


def currency_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed price and records per name and currency, to read mixed totals apart."""
    return reports.currency_split(_records(spark, data_dir))


def variant_merged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total for all spelling variants of a product name."""
    return reports.variant_totals(_records(spark, data_dir))


def payload_clock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload timestamps by kind: on time, late, in the future, in seconds, zero."""
    records = L.decode_distinct(_parsed_log(spark, data_dir), carry=("published_at",))
    return reports.payload_clock(records.withColumn("published_ms", F.unix_millis("published_at")))
