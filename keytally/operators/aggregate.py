"""Ordered folds whose result is the caller's own.

A :class:`Fold` has a start value, a step, and the columns of the result.  Each
name's records go through it in order of arrival, one by one, in the tasks'
Python workers.  With ``combine``, which joins the accumulators of two successive
runs of records, a name that carries a third of all records is folded in many
tasks; without it one task streams through them with constant memory.

The accumulators are kept beside the results, so that a later batch of records
goes on where the last one stopped (:mod:`keytally.streaming.merge`).

Prefer aggregate functions wherever they can state the result.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keytally.operators.reduce import FOLD_BUCKET_SIZE, named
from keytally.schema import PURCHASE_FIELDS

# Folds run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Column that holds a name's accumulator.
STATE = "fold_state"
_ROWS = 10_000


class Fold(NamedTuple):
    """An ordered fold: ``result(step(step(start(), first), second) ...)``.

    Records are dictionaries of the purchase fields and ``seq``.  ``schema`` names
    the columns that ``result`` gives, as in ``"records BIGINT, names ARRAY<STRING>"``.
    """

    start: Callable[[], Any]
    step: Callable[[Any, dict], Any]
    result: Callable[[Any], dict]
    schema: str
    combine: Callable[[Any, Any], Any] | None = None


def state_schema(fold: Fold) -> StructType:
    """Columns of a fold's stored rows: name, results, state."""
    fields = StructType([*StructType.fromDDL(f"name STRING, {fold.schema}")])
    return fields.add(STATE, "binary")


def _runs(fold: Fold, keys: list[str], schema: pa.Schema):
    """Fold sorted rows: one row for each run of equal keys.

    A row with a state continues from it, or is combined with what came before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, acc, first, out = None, None, 0, []

        def close() -> None:
            if current is not None:
                out.append({"name": current[0], "seq": first, **fold.result(acc), STATE: pickle.dumps(acc)})

        for batch in batches:
            for row in batch.to_pylist():
                state, key = row.pop(STATE), tuple(row.pop(k) if k != "name" else row[k] for k in keys)
                if key != current:
                    close()
                    current, first, acc = key, row["seq"], pickle.loads(state) if state is not None else fold.step(fold.start(), row)
                else:
                    acc = fold.combine(acc, pickle.loads(state)) if state is not None else fold.step(acc, row)
            if len(out) >= _ROWS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        close()
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def fold_states(records: DataFrame, fold: Fold, earlier: DataFrame | None = None, bucket_size: int = FOLD_BUCKET_SIZE) -> DataFrame:
    """Per name, the fold's results and its state.

    ``earlier`` holds ``(name, fold_state)`` of an earlier fold to go on from.
    """
    rows = named(records).select(F.col("seq").cast("bigint").alias("seq"), *PURCHASE_FIELDS, F.lit(None).cast("binary").alias(STATE))
    schema = state_schema(fold)
    with_seq = StructType([schema[0]]).add("seq", "long")
    for field in schema[1:]:
        with_seq = with_seq.add(field)

    def folded(rows: DataFrame, keys: list[str]) -> DataFrame:
        placed = rows.repartition(*keys).sortWithinPartitions(*keys, "seq")
        return placed.mapInArrow(_runs(fold, keys, to_arrow_schema(with_seq)), with_seq)

    if fold.combine is not None:
        buckets = rows.withColumn("bucket", F.floor(F.col("seq") / bucket_size))
        rows = folded(buckets, ["name", "bucket"]).select("name", "seq", STATE)
    if earlier is not None:
        rows = rows.unionByName(earlier.select("name", F.lit(-1).cast("bigint").alias("seq"), STATE), allowMissingColumns=True)
    return folded(rows, ["name"]).drop("seq")


def aggregate_by_key(records: DataFrame, fold: Fold, bucket_size: int = FOLD_BUCKET_SIZE) -> DataFrame:
    """Per name, the columns of the caller's ordered fold."""
    return fold_states(records, fold, bucket_size=bucket_size).drop(STATE)


def _priced(acc: dict | None, record: dict) -> dict:
    price, currency = record["price"], record["currency"]
    if acc is None:
        return {"records": 1, "currencies": [currency], "changes": 0, "total": price, "peak": price, "first": price, "last": price}
    return {
        "records": acc["records"] + 1,
        "currencies": acc["currencies"] if currency in acc["currencies"] else [*acc["currencies"], currency],
        "changes": acc["changes"] + (price != acc["last"]),
        "total": acc["total"] + price,
        "peak": max(acc["peak"], acc["total"] + price),
        "first": acc["first"],
        "last": price,
    }


def _joined(a: dict, b: dict) -> dict:
    return {
        "records": a["records"] + b["records"],
        "currencies": [*a["currencies"], *(c for c in b["currencies"] if c not in a["currencies"])],
        "changes": a["changes"] + b["changes"] + (a["last"] != b["first"]),
        "total": a["total"] + b["total"],
        "peak": max(a["peak"], a["total"] + b["peak"]),
        "first": a["first"],
        "last": b["last"],
    }


#: A name's number of records, its currencies in order of arrival, how often its price changed, and its highest total.
PRICE_HISTORY = Fold(
    start=lambda: None,
    step=_priced,
    result=lambda acc: {"records": acc["records"], "currencies": acc["currencies"], "price_changes": acc["changes"], "peak_price": acc["peak"]},
    schema="records BIGINT, currencies ARRAY<STRING>, price_changes BIGINT, peak_price DOUBLE",
    combine=_joined,
)
