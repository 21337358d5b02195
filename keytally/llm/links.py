"""Connected components of a large link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.session import materialize


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node next to it.

    ``larger_only`` moves the larger neighbours; otherwise the smaller ones
    move, and the node itself with them.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    if larger_only:
        moved = links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("root").alias("b")))
    return moved.where("a > b").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every node that has a link and isn't its component's smallest.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    links of a node to itself don't matter.  Every step is an aggregate and a
    join on a node, so a node with very many links is reduced before the
    shuffle, and each step's table is written so that lost executors don't
    replay earlier ones.
    """
    now = materialize(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    mark = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark or new[0] == 0:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
        mark = new
        now = materialize(_towards_smallest(_towards_smallest(now, True), False), "links")
