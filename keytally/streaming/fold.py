"""Ordered per-key folds over a stream, with a caller's reducer.

``applyInPandasWithState`` keeps one accumulator per key in the state store.
Each micro-batch hands a key's new records to the function, which sorts them
by ``seq``, folds them into the accumulator and emits either

* ``"changes"`` - one running row per record (the finest-grain change
  stream: the total after each record), in append mode; or
* ``"totals"``  - the key's accumulator after the batch, in update mode.

The result equals the batch fold when ``seq`` rises per key from one
micro-batch to the next (true for a topic read in order).  A key's records
of one micro-batch are handled by one task, so the trigger size (files or
offsets per trigger) bounds that work; the state holds only the accumulator,
never the key's history.  Prefer the aggregate of
:mod:`keytally.streaming.live` whenever the reducer is expressible as
aggregate functions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keytally.operators.reduce import Reducer, named, purchase_reducer
from keytally.schema import PURCHASE_FIELDS

# The fold runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = "id STRING, name STRING, price DOUBLE, currency STRING, timestamp BIGINT, last_seq BIGINT"
CHANGES_SCHEMA = "seq BIGINT, id STRING, name STRING, price DOUBLE, currency STRING, timestamp BIGINT"
TOTALS_SCHEMA = "id STRING, name STRING, price DOUBLE, currency STRING, timestamp BIGINT"


def _folder(reducer: Reducer, emit: str):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        acc = None
        if state.exists:
            saved = state.get
            acc = dict(zip(list(PURCHASE_FIELDS) + ["last_seq"], saved))
            acc.pop("last_seq")
        changes = []
        last_seq = None
        for row in rows.to_dict("records"):
            record = {f: row[f] for f in PURCHASE_FIELDS}
            record["id"] = None if pd.isna(record["id"]) else record["id"]
            record["currency"] = None if pd.isna(record["currency"]) else record["currency"]
            acc = record if acc is None else reducer(acc, record)
            last_seq = int(row["seq"])
            if emit == "changes":
                changes.append({"seq": last_seq, **acc})
        state.update(tuple(acc[f] for f in PURCHASE_FIELDS) + (last_seq,))
        if emit == "changes":
            yield pd.DataFrame(changes, columns=["seq", *PURCHASE_FIELDS])
        else:
            yield pd.DataFrame([acc], columns=list(PURCHASE_FIELDS))

    return fold


def fold_stream(records: DataFrame, reducer: Reducer = purchase_reducer, emit: str = "totals") -> DataFrame:
    """Fold a decoded record stream per name with ``reducer`` (see module doc)."""
    if emit not in ("changes", "totals"):
        raise ValueError("emit must be 'changes' or 'totals'")
    schema = CHANGES_SCHEMA if emit == "changes" else TOTALS_SCHEMA
    mode = "append" if emit == "changes" else "update"
    return (
        named(records)
        .select("seq", *PURCHASE_FIELDS)
        .groupBy("name")
        .applyInPandasWithState(_folder(reducer, emit), schema, STATE_SCHEMA, mode,
                                GroupStateTimeout.NoTimeout)
    )
