"""Batch jobs over archived request batches (``purchase_requests``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import audit, baskets, keyed, reduce
from keytally.session import materialize, new_work_dir, table_path
from keytally.sources import jsonl
from keytally.sources import log as L
from keytally.sources import requests as R
from keytally.sources import store as S
from keytally.sources import topic as T
from keytally.streaming.table import StoreWriter

# Partitions of the file topic that ingest publishes to.
TOPIC_PARTITIONS = 2
PUBLISHED = ("request_seq", "pos", "seq", "key", "value")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.read_requests(spark, table_path(data_dir, "purchase_requests"))


def ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed purchase per element of every accepted request."""
    return R.bound_elements(_requests(spark, data_dir))


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that hold at least one element, with the array length."""
    return R.non_empty(_requests(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound purchases without the stamp column."""
    return ingest_batches(spark, data_dir).select(
        "request_seq", "pos", "id", "name", "price", "currency"
    )


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per element, its timestamp or the request's receipt time."""
    return ingest_batches(spark, data_dir).select("request_seq", "pos", "timestamp")


def reject_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused requests and the first reason that applies."""
    return R.refused(_requests(spark, data_dir))


def find_resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests repeating an earlier body."""
    return R.resent(_requests(spark, data_dir))


def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields clients send that the record type ignores."""
    return R.unknown_fields(_requests(spark, data_dir))


def export_accepted_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted purchases as JSON documents, also written as JSON Lines."""
    out = materialize(jsonl.with_json(ingest_batches(spark, data_dir), "request_seq", "pos"), "export_accepted_json")
    jsonl.write_json_lines(out, new_work_dir(spark, "export_accepted_json"))
    return out


def publish(spark: SparkSession, elements: DataFrame, topic_dir: str,
            ends: dict[int, tuple[int, int]] | None = None, key: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Append every accepted element to the file topic in ``topic_dir``.

    The records go behind ``ends``, the last positions of the topic so far, under
    ``key`` (null unless given), a column of the request.  Returns them as read
    back from the topic, with ``request_seq`` and ``pos``, and their delivery
    report (per partition: records, first and last offset).  A failed write fails
    the run.
    """
    key = F.lit(None) if key is None else key
    records = materialize(elements.select("request_seq", "pos", key.cast("string").alias("key"), R.record_json().alias("value")), "publish")
    ends = ends or T.new_topic(TOPIC_PARTITIONS)
    T.number(records, ends).write.mode("append").parquet(topic_dir)
    topic = spark.read.schema(T.NUMBERED_STRUCT).parquet(topic_dir)
    written = topic.where(F.col("seq") > max(seq for _, seq in ends.values()))
    return written, audit.delivery_report(written)


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted purchases to a new file topic; return what was appended."""
    work = new_work_dir(spark, "publish_records")
    written, report = publish(spark, ingest_batches(spark, data_dir), os.path.join(work, "topic"))
    report.write.mode("errorifexists").parquet(os.path.join(work, "delivery"))
    return written.select(*PUBLISHED)


def accept_purchase_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job: refuse bad batches (with a report), publish the
    accepted purchases, report offsets and write them as JSON Lines."""
    work = new_work_dir(spark, "accept_purchase_batches")
    R.refused(_requests(spark, data_dir)).write.mode("errorifexists").parquet(os.path.join(work, "refused"))
    elements = materialize(ingest_batches(spark, data_dir), "accept_purchase_batches")
    written, report = publish(spark, elements, os.path.join(work, "topic"))
    report.write.mode("errorifexists").parquet(os.path.join(work, "delivery"))
    jsonl.write_json_lines(jsonl.with_json(elements, "request_seq", "pos"), os.path.join(work, "accepted_json"))
    return written.select(*PUBLISHED)


def append_keyed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted purchases behind the landed log, keyed by their request,
    and return them as they decode from the topic.

    The landed files stay as they are; the new ones lie in a folder of their own.
    """
    ends = T.topic_ends(L.read_log(spark, table_path(data_dir, "purchase_log")))
    work = new_work_dir(spark, "append_keyed_requests")
    written, report = publish(
        spark, ingest_batches(spark, data_dir), os.path.join(work, "topic"), ends or None, key=F.col("request_seq")
    )
    report.write.mode("errorifexists").parquet(os.path.join(work, "delivery"))
    return L.decode(written, carry=("request_seq", "pos", "key")).select(
        "request_seq", "pos", "seq", "partition", "offset", "key", "id", "name", "price", "currency", "timestamp"
    )


def resent_batch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, what batches that clients sent again add to its total."""
    requests = _requests(spark, data_dir)
    again = R.bound_elements(requests).join(R.resent(requests).select("request_seq"), "request_seq", "left_semi")
    per_request = reduce.named(again).groupBy("name", "request_seq").agg(
        F.count("*").alias("records"), F.sum("price").alias("price")
    )
    return per_request.groupBy("name").agg(
        F.count("*").alias("requests"), F.sum("records").alias("records"), F.sum("price").alias("price")
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that clients often buy in one request; batches sent again don't count."""
    requests = _requests(spark, data_dir)
    first = R.bound_elements(requests).join(R.resent(requests).select("request_seq"), "request_seq", "left_anti")
    return baskets.bought_together(first)


def _request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted elements as they would decode from the topic, with their
    arrival order ``(request_seq, pos)`` as ``seq``."""
    elements = R.as_published(R.bound_elements(_requests(spark, data_dir)))
    return elements.select(F.struct("request_seq", "pos").alias("seq"), "id", "name", "price", "currency", "timestamp")


def totals_from_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name totals straight from archived request batches."""
    return reduce.reduce_purchases(_request_records(spark, data_dir))


def backfill_requests_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold archived requests into the committed store as a new committed batch."""
    rows = S.read_rows(spark, table_path(data_dir, "group_store"))
    commits = S.read_commits(spark, table_path(data_dir, "store_commits"))
    base = keyed.project_values(S.current_versions(rows, commits))
    merged = reduce.merge_increment(base, _request_records(spark, data_dir))
    work = new_work_dir(spark, "backfill_requests_into_store")
    writer = StoreWriter(spark, work)
    used = rows.select("batch_id").unionByName(commits.select("batch_id"))
    next_batch = used.agg(F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).first()[0]
    writer.write_batch(keyed.map_key_value(merged.withColumn("seq", F.lit(0))).drop("seq"), next_batch, run_id=0)
    return keyed.project_values(writer.current())
