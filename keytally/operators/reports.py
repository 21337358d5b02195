"""Reports over decoded purchases that help size and check the totals job."""

from __future__ import annotations

import sys

import re
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.operators.reduce import count_by_key, named

# The name normalisation runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation asked of the distinct-name sketch (HyperLogLog++).
STATE_KEYS_RSD = 0.01


def hot_keys(records: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` names with the most records, rank 1 for the most.

    Ties are broken by name in byte order so ranks are distinct.  ``share``
    is the name's records over all records with a non-null name.  Counting
    is a partial-then-final hash aggregate; the top-k is a per-partition
    take-ordered merged on the driver (``top`` rows), never a full sort.
    """
    counts = count_by_key(records)
    total = counts.agg(F.sum("records")).scalar()
    leaders = counts.orderBy(F.col("records").desc(), F.col("name").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("name").asc()))
    return leaders.select(
        rank.cast("int").alias("rank"),
        "name",
        "records",
        (F.col("records") / total).cast("double").alias("share"),
    )


def estimate_keys(records: DataFrame, rsd: float = STATE_KEYS_RSD) -> DataFrame:
    """Estimated number of distinct non-null names (exact strings)."""
    return records.agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("estimated_keys")
    )


def mixed_currency(records: DataFrame) -> DataFrame:
    """Names whose records hold two or more distinct non-null currencies.

    ``currencies`` are those values in byte order; ``records`` counts all the
    name's records.  The per-name set is bounded by the number of distinct
    currency strings, and is built with map-side partial aggregation.
    """
    return (
        named(records)
        .groupBy("name")
        .agg(
            F.array_sort(F.collect_set("currency")).alias("currencies"),
            F.count(F.lit(1)).alias("records"),
        )
        .where(F.size("currencies") >= 2)
        .select("name", "currencies", "records")
    )


def backward_timestamps(records: DataFrame) -> DataFrame:
    """Names whose last-arrived timestamp is smaller than their largest one."""
    return (
        named(records)
        .groupBy("name")
        .agg(
            F.max_by("timestamp", "seq").alias("kept_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
        .where(F.col("kept_timestamp") < F.col("max_timestamp"))
    )


def currency_split(records: DataFrame) -> DataFrame:
    """Summed price and records per name and currency; a null currency is one of its own."""
    return named(records).groupBy("name", "currency").agg(
        F.sum("price").alias("price"), F.count(F.lit(1)).alias("records")
    )


#: The characters with the Unicode property White_Space.
WHITE_SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def _loose_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, white space (no-break spaces included) trimmed
    and collapsed to single spaces."""
    return names.map(
        lambda s: None if s is None else re.sub(WHITE_SPACE, " ", unicodedata.normalize("NFC", s).lower()).strip(" ")
    )


loose_name = F.pandas_udf(_loose_name, T.StringType())


def name_variants(records: DataFrame) -> DataFrame:
    """Names that are different exact strings but the same product when case,
    spacing and Unicode normal form are ignored.

    Totals keep such variants apart; this lists them for clean-up at the
    source.  Records are counted per exact name first (partial hash
    aggregate), so the Python normalisation only sees distinct names.
    """
    per_name = count_by_key(records)
    keyed = per_name.withColumn("loose_name", loose_name(F.col("name")))
    return (
        keyed.groupBy("loose_name")
        .agg(
            F.array_sort(F.collect_list("name")).alias("variants"),
            F.sum("records").alias("records"),
        )
        .where(F.size("variants") >= 2)
        .select("loose_name", "variants", "records")
    )


def variant_totals(records: DataFrame) -> DataFrame:
    """One total per set of name variants, named as its first record.

    Records are reduced per exact name before the names are compared.
    """
    first = F.struct("seq", "id", "name", "currency")
    per_name = named(records).groupBy("name").agg(
        F.min(first).alias("first"), F.sum("price").alias("price"), F.max(F.struct("seq", "timestamp")).alias("last")
    )
    return (
        per_name.groupBy(loose_name(F.col("name")).alias("loose_name"))
        .agg(F.min("first").alias("first"), F.sum("price").alias("price"), F.max("last").alias("last"))
        .select("first.id", "first.name", "price", "first.currency", "last.timestamp")
    )


# Kinds of payload timestamp, judged against the record's publication time.
CLOCK_KINDS = ("zero", "seconds", "future", "late_week", "late_hour", "on_time")
HOUR_MS = 3_600_000
WEEK_MS = 7 * 24 * HOUR_MS
# Epoch milliseconds below this (1973-03-03) are taken as epoch seconds.
SECONDS_LIMIT = 100_000_000_000


def clock_kind(timestamp: Column, published_ms: Column) -> Column:
    """Classify a payload timestamp (client clock, epoch ms) against the
    broker's publication time."""
    return (
        F.when(timestamp == 0, F.lit("zero"))
        .when(F.abs(timestamp) < SECONDS_LIMIT, F.lit("seconds"))
        .when(timestamp > published_ms + HOUR_MS, F.lit("future"))
        .when(timestamp < published_ms - WEEK_MS, F.lit("late_week"))
        .when(timestamp < published_ms - HOUR_MS, F.lit("late_hour"))
        .otherwise(F.lit("on_time"))
    )


def payload_clock(records: DataFrame) -> DataFrame:
    """Per kind of payload timestamp: records and distinct names affected.

    ``records`` must carry ``published_ms``.  The last-arrived timestamp wins
    in totals, so clients with skewed clocks show up in every total they
    touch.
    """
    kinds = records.select(
        clock_kind(F.col("timestamp"), F.col("published_ms")).alias("kind"), "name"
    )
    return kinds.groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("name").alias("names"),
    )
