"""Joins for keys that may carry a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.session import work_root

#: Rows up to which the small side is broadcast.
BROADCAST_ROWS = 100_000
#: Tasks that share the rows of one key beyond that.
PARTS = 64


def join_hot(large: DataFrame, small: DataFrame, on: list[str], row_id: str) -> DataFrame:
    """Inner join of ``large`` with a side that has few rows per key.

    The small side is checkpointed and counted.  Above ``BROADCAST_ROWS`` it is
    repeated for ``PARTS`` parts, of which each large row takes one by its
    ``row_id``, so that no key's rows all meet in one task.
    """
    work_root(small.sparkSession)
    small = small.checkpoint(eager=True)
    if small.count() <= BROADCAST_ROWS:
        return large.join(F.broadcast(small), on)
    part = F.pmod(F.xxhash64(row_id), F.lit(PARTS)).cast("int")
    parts = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return large.withColumn("_part", part).join(parts, [*on, "_part"]).drop("_part")
