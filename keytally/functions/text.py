"""Text rendering of purchases: trace lines and epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the two trace outputs: re-keyed inputs and table updates.
TOPIC_LABEL = "purchases_topic"
TABLE_LABEL = "purchases_table"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP, truncating microseconds."""
    return F.unix_millis(ts)


def java_double(value: Column) -> Column:
    """A double as Java prints it: shortest digits that read back, at least
    one digit after the point, scientific notation at or above 1e7 and below
    1e-3.  Spark's cast of DOUBLE to STRING follows the same rules."""
    return value.cast("string")


def _or_null(text: Column) -> Column:
    return F.coalesce(text, F.lit("null"))


def trace_line(label: str, key: Column, id_: Column, name: Column, price: Column,
               currency: Column, timestamp: Column) -> Column:
    """``[label]: key, Purchase(id=.., name=.., price=.., currency=.., timestamp=..)``
    with null fields printed as ``null``."""
    return F.concat(
        F.lit(f"[{label}]: "),
        _or_null(key),
        F.lit(", Purchase(id="),
        _or_null(id_),
        F.lit(", name="),
        _or_null(name),
        F.lit(", price="),
        _or_null(java_double(price)),
        F.lit(", currency="),
        _or_null(currency),
        F.lit(", timestamp="),
        _or_null(timestamp.cast("string")),
        F.lit(")"),
    )
