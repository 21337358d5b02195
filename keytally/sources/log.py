"""The landed purchases topic: redelivery-safe reads and record decoding.

A landed record is ``(seq, partition, offset, key, value, published_at)``.
``seq`` is the arrival order across the whole topic and is the only order
the reducers use.  Redelivered copies share a seq and are identical; equal
values under different seqs are separate purchases (retries, re-sent
batches) and count again.

Decoding turns ``value`` into the five typed purchase fields:

* unknown fields are ignored; ``id`` is kept as text (numbers keep their
  digits); strings are kept exactly;
* ``price`` is a number or a numeric string; absent or null gives 0.0;
* ``currency`` absent gives ``RUR``; an explicit null stays null;
* ``timestamp`` absent gives ``published_at`` in epoch ms; null gives 0;
* a null value, anything but a JSON object, a non-numeric price or a
  non-integer timestamp fails the job.

The whole decode is one projection of JVM expressions; the failure check is
folded into ``seq`` so that it cannot be pruned away by a query that only
reads some of the fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions import json as J
from keytally.functions.text import epoch_millis
from keytally.schema import LOG_STRUCT
from keytally.session import spread_narrow_scan

DECODED_COLUMNS = ("seq", "partition", "offset", "id", "name", "price", "currency", "timestamp")

# Reasons a record cannot be decoded, in the order they are tested.
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
BAD_PRICE = "bad_price"
BAD_TIMESTAMP = "bad_timestamp"


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read landed topic records from Parquet."""
    return spark.read.schema(LOG_STRUCT).parquet(path)


def read_log_for_decoding(spark: SparkSession, path: str) -> DataFrame:
    """Read landed records for a job that parses every value: spread over
    the session's cores when the files give fewer splits than that."""
    return spread_narrow_scan(read_log(spark, path))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per log position: redelivered copies (same seq, same row) collapse.

    Copies are whole-row equal, so a plain ``distinct`` is exact; it plans as
    a hash aggregate with a map-side partial step, shuffling on all columns.
    """
    return log.distinct()


def _checked_seq(seq: Column, reason: Column) -> Column:
    """``seq`` itself, or a task failure naming the record and the reason.

    The message names the task's input partition.  That also makes the
    decoding projection non-deterministic for the optimizer, so no filter a
    query puts on the decoded fields (such as ``name IS NOT NULL``) is pushed
    below it: every landed row is checked, including rows whose name would
    be filtered out.
    """
    message = F.concat(
        F.lit("undecodable purchase record at seq "),
        seq.cast("string"),
        F.lit(" (input partition "),
        F.spark_partition_id().cast("string"),
        F.lit("): "),
        reason,
    )
    return F.when(reason.isNull(), seq).otherwise(F.raise_error(message))


def _typed(log: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse every landed value (``_p``) and type its numbers (``_price``, ``_ts``).

    Two projections: parse, then type each numeric field once.  Each step's
    outputs are used several times by the next, so the optimizer keeps them
    apart instead of inlining (and re-running) the parse and the number checks.
    """
    parsed = log.select(
        "seq", "partition", "offset", "value", "published_at", *carry,
        J.parse_fields(F.col("value")).alias("_p"),
    )
    return parsed.select(
        "*",
        J.finite_number(F.col("_p.price")).alias("_price"),
        J.integer_number(F.col("_p.timestamp")).alias("_ts"),
    )


def _undecodable_reason() -> Column:
    """On :func:`_typed` rows: the first reason the value cannot be decoded, or null when it can."""
    p = F.col("_p")
    return (
        F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
        .when(~J.is_object(p), F.lit(NOT_OBJECT))
        .when(p["price"].isNotNull() & F.col("_price").isNull(), F.lit(BAD_PRICE))
        .when(p["timestamp"].isNotNull() & F.col("_ts").isNull(), F.lit(BAD_TIMESTAMP))
    )


def decode(log: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode every landed row (copies included) into typed purchases.

    Narrow: no shuffle.  Fails the job on the first undecodable value.
    ``carry`` names landed columns to keep beside the decoded ones.
    """
    p = F.col("_p")
    timestamp = (
        F.when(p["timestamp"].isNotNull(), F.col("_ts"))
        .when(J.has_key(F.col("value"), "timestamp"), F.lit(0).cast("bigint"))
        .otherwise(epoch_millis(F.col("published_at")))
    )
    return _typed(log, carry).select(
        _checked_seq(F.col("seq"), _undecodable_reason()).alias("seq"),
        F.col("partition"),
        F.col("offset"),
        p["id"].alias("id"),
        p["name"].alias("name"),
        F.when(p["price"].isNull(), F.lit(0.0)).otherwise(F.col("_price")).alias("price"),
        J.bind_currency(p, F.col("value")).alias("currency"),
        timestamp.alias("timestamp"),
        *[F.col(c) for c in carry],
    )


def decode_distinct(log: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One decoded purchase per distinct seq.

    Decoding runs before the dedupe shuffle so that the exchange carries the
    compact typed columns, not the raw JSON text.
    """
    return distinct_records(decode(log, carry))


def undecodable(log: DataFrame) -> DataFrame:
    """Records that would stop decoding, one per seq, with the reason.

    The rows are picked by a generator, which yields none for a null reason.  A
    filter would be pushed below the parse, and so parse every value once for each
    test, before the rows are spread over the cores.
    """
    reasons = F.filter(F.array(_undecodable_reason()), lambda reason: reason.isNotNull())
    return _typed(log).select("seq", "partition", "offset", F.explode(reasons).alias("reason")).distinct()
