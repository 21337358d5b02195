"""Small hand-built inputs for the rule tests."""

from __future__ import annotations

import datetime as dt
import json

from keytally.schema import LOG_STRUCT, REQUEST_STRUCT

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def purchase(id_, name, price, currency, timestamp) -> str:
    return json.dumps(
        {"id": id_, "name": name, "price": price, "currency": currency, "timestamp": timestamp},
        ensure_ascii=False,
    )


def log_rows(spark, values, start_seq=0, partition=0):
    """Landed records with seq/offset rising from ``start_seq``, one second apart."""
    rows = [
        (start_seq + i, partition, start_seq + i, None, v, T0 + dt.timedelta(seconds=start_seq + i))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, LOG_STRUCT)


def request_rows(spark, bodies, received=T0):
    rows = [(i + 1, received, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUEST_STRUCT)
