"""The purchase reduce: one purchase-shaped total per name.

Per name, folded in arrival order (``seq``):

* ``id`` and ``currency`` of the first record, kept even when null;
* ``price`` the plain double sum (no rounding, sign check or conversion);
* ``timestamp`` of the last record to arrive, which may be smaller than
  an earlier one.

This is an ordinary ``groupBy().agg()``: ``min_by``/``max_by`` on the
arrival order (never ``first``/``last``, whose result depends on the
shuffle) plus ``sum``.  Spark plans a partial aggregate before the shuffle,
so a name that carries a third of all records costs one partial row per
map task, not a third of the data in one reducer.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.schema import PURCHASE_FIELDS

# The fold runs in Python workers; ship this module's functions by value so
# that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def named(records: DataFrame) -> DataFrame:
    """Records that can reach a group: the name is not null."""
    return records.where(F.col("name").isNotNull())


def count_by_key(records: DataFrame, key: str = "name") -> DataFrame:
    """Number of records per key."""
    return named(records).groupBy(key).agg(F.count(F.lit(1)).alias("records"))


def sum_by_key(records: DataFrame, key: str = "name") -> DataFrame:
    """Total price per key."""
    return named(records).groupBy(key).agg(F.sum("price").alias("price"))


def first_by_arrival(records: DataFrame, key: str = "name", order: str = "seq",
                     columns: tuple[str, ...] = ("id", "currency")) -> DataFrame:
    """Per key, ``columns`` of the record with the smallest ``order``, nulls kept."""
    return named(records).groupBy(key).agg(
        *[F.min_by(c, order).alias(c) for c in columns]
    )


def last_by_arrival(records: DataFrame, key: str = "name", order: str = "seq",
                    columns: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Per key, ``columns`` of the record with the largest ``order``."""
    return named(records).groupBy(key).agg(
        *[F.max_by(c, order).alias(c) for c in columns]
    )


def total_columns(order: Column | str = "seq") -> list[Column]:
    """The purchase reducer as aggregate expressions over ``order``.

    The first record's id and currency come from one ``min`` over
    ``(order, id, currency)``: the order is unique, so it alone decides, and
    one struct buffer is cheaper than two ``min_by`` buffers.  Use
    :func:`finish_totals` to unpack the result.
    """
    order = F.col(order) if isinstance(order, str) else order
    return [
        F.min(F.struct(order.alias("o"), F.col("id"), F.col("currency"))).alias("_first"),
        F.sum("price").alias("price"),
        F.max_by("timestamp", order).alias("timestamp"),
    ]


def finish_totals(aggregated: DataFrame) -> DataFrame:
    """The five purchase fields of an aggregate built with :func:`total_columns`."""
    return aggregated.select(
        F.col("_first.id").alias("id"),
        "name",
        "price",
        F.col("_first.currency").alias("currency"),
        "timestamp",
    )


def reduce_purchases(records: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Fold purchases into one total per name (null names left out)."""
    return finish_totals(named(records).groupBy("name").agg(*total_columns(order)))


def merge_increment(base: DataFrame, records: DataFrame) -> DataFrame:
    """Fold new records into existing totals without re-reading history.

    ``base`` holds one total per name (the five purchase fields); records
    are folded after it in ``seq`` order.  A name in the base keeps the base
    id and currency (even null); the price adds up; the timestamp is the last
    record's, else the base's.  Base and records are unioned under an
    ordering that puts the base first, then reduced in one aggregation.
    """
    base_rows = base.select(
        *PURCHASE_FIELDS, F.struct(F.lit(0).alias("g"), F.lit(None).cast(records.schema["seq"].dataType).alias("s")).alias("_order")
    )
    new_rows = records.select(
        *PURCHASE_FIELDS, F.struct(F.lit(1).alias("g"), F.col("seq").alias("s")).alias("_order")
    )
    return reduce_purchases(base_rows.unionByName(new_rows), order="_order")


# ---------------------------------------------------------------------------
# Ordered fold with a caller's reducer.

Reducer = Callable[[dict, dict], dict]


def purchase_reducer(acc: dict, nxt: dict) -> dict:
    """The service's reducer: keep id, currency and name, add the price, take
    the next timestamp."""
    return {
        "id": acc["id"],
        "name": acc["name"],
        "price": acc["price"] + nxt["price"],
        "currency": acc["currency"],
        "timestamp": nxt["timestamp"],
    }


FOLD_SCHEMA = "id STRING, name STRING, price DOUBLE, currency STRING, timestamp BIGINT, _first BIGINT"

# Arrival positions per fold bucket: a name's records in one bucket are
# folded by one task, so a hot name spreads over many tasks.
FOLD_BUCKET_SIZE = 1 << 16
# Buckets per group: the partials of one group are folded together first.
FOLD_BUCKETS_PER_GROUP = 1 << 12


def _fold_sorted(reducer: Reducer, run_keys: list[str], order: str
                 ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Fold rows already sorted by ``run_keys`` then ``order``: one output row
    per run of equal ``run_keys``, tagged with the order of its first row."""
    columns = list(PURCHASE_FIELDS) + ["_first"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        acc = None
        first = None
        out: list[dict] = []
        for pdf in batches:
            for row in pdf.to_dict("records"):
                row_key = tuple(row[k] for k in run_keys)
                if acc is not None and row_key == current:
                    acc = reducer(acc, row)
                else:
                    if acc is not None:
                        out.append({**acc, "_first": first})
                    current, acc, first = row_key, row, row[order]
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if acc is not None:
            out.append({**acc, "_first": first})
        if out:
            yield pd.DataFrame(out, columns=columns)

    return run


def fold_by_key(records: DataFrame, reducer: Reducer = purchase_reducer, combine: Reducer | None = None,
                key: str = "name", order: str = "seq", bucket_size: int = FOLD_BUCKET_SIZE) -> DataFrame:
    """Ordered per-key fold with a caller's ``(accumulator, next) -> accumulator``.

    Each key is seeded by its first record, so a key with one record is
    returned unchanged.  An exact fold in order needs all of a key's records in
    one task, which streams through them with constant memory.

    With ``combine``, which joins the accumulators of two successive runs of a
    key, a key that carries a third of all rows is split over many tasks.  Rows
    are then hash-partitioned on ``(key, order div bucket_size)``, each task
    gives one accumulator per (key, bucket), and these are combined in arrival
    order, first within groups of buckets.  For reducers whose accumulators can
    serve as records, such as the purchase reducer, it is the reducer itself.

    Prefer :func:`reduce_purchases` whenever the reducer can be written as
    aggregate expressions; it runs in the JVM with map-side pre-aggregation.
    """
    rows = named(records).select(F.col(order).cast("bigint").alias(order), *PURCHASE_FIELDS)

    def fold(rows: DataFrame, step: Reducer, keys: list[str]) -> DataFrame:
        placed = rows.repartition(*keys).sortWithinPartitions(*keys, order)
        return placed.mapInPandas(_fold_sorted(step, keys, order), FOLD_SCHEMA).withColumnRenamed("_first", order)

    if combine is None:
        return fold(rows, reducer, [key]).select(*PURCHASE_FIELDS)
    for step, size in ((reducer, bucket_size), (combine, bucket_size * FOLD_BUCKETS_PER_GROUP)):
        rows = fold(rows.withColumn("_bucket", F.floor(F.col(order) / F.lit(size)).cast("bigint")), step, [key, "_bucket"])
    return fold(rows, combine, [key]).select(*PURCHASE_FIELDS)
