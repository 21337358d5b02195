"""Re-keying steps between decoding and grouping.

The incoming record key carries no meaning; the group key is the purchase
name, compared as an exact string (no trimming, case folding or Unicode
normalisation; ``''`` is a key).  Spark keeps a null group where the topic
pipeline drops null keys, so ``drop_null_keys`` is an explicit step.
All of these are narrow projections and filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.functions.json import purchase_json
from keytally.schema import PURCHASE_FIELDS


def purchase_value(prefix: str | None = None) -> Column:
    """The five purchase fields as one struct column."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}.{name}") if prefix else F.col(name)

    return F.struct(*[c(name).alias(name) for name in PURCHASE_FIELDS])


def select_key(records: DataFrame, key: Column | None = None) -> DataFrame:
    """Replace the record key with an expression of the purchase (default: name)."""
    key = F.col("name") if key is None else key
    return records.select("seq", key.alias("key"), *PURCHASE_FIELDS)


def map_key_value(records: DataFrame, key: Column | None = None) -> DataFrame:
    """Rewrite each purchase to ``(key, value)`` with the purchase as a struct."""
    key = F.col("name") if key is None else key
    return records.select("seq", key.alias("key"), purchase_value().alias("value"))


def drop_null_keys(keyed: DataFrame) -> DataFrame:
    """Discard records whose key is null; empty and blank keys stay."""
    return keyed.where(F.col("key").isNotNull())


def project_values(entries: DataFrame) -> DataFrame:
    """Drop the store key and return the five purchase fields of each value."""
    return entries.select(*[F.col(f"value.{name}").alias(name) for name in PURCHASE_FIELDS])


def encode_records(records: DataFrame) -> DataFrame:
    """String-key, JSON-value records keyed by name, null fields omitted."""
    return records.select(
        "seq",
        F.col("name").alias("key"),
        purchase_json(
            F.col("id"), F.col("name"), F.col("price"), F.col("currency"), F.col("timestamp"),
            keep_nulls=False,
        ).alias("value"),
    )
