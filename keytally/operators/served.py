"""What the totals store served when a purchase was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.sources.store import commit_times

#: A name's purchases and totals of so many seconds are matched in one task.
SPAN_SECONDS = 6 * 3600


def with_served_totals(purchases: DataFrame, rows: DataFrame, commits: DataFrame, span: int = SPAN_SECONDS) -> DataFrame:
    """``purchases`` with ``total_batch_id`` and ``total_price``, null where there was no total.

    A purchase's total is its name's row in the highest batch among those
    committed by ``published_at``.  Both sides are put in order of time per name
    and span of time, and each total takes all later purchases of its span.  What
    a span starts from is the highest batch of all earlier spans, which comes from
    a table with one row per name and span that has totals.  So a name with very
    many purchases is spread over many tasks.
    """
    seconds = lambda at: F.floor(F.unix_micros(at) / F.lit(span * 1_000_000))
    total = F.struct(F.col("batch_id").alias("batch"), F.col("value.price").alias("price"))
    totals = rows.join(commit_times(commits), "batch_id").select(
        F.col("key").alias("name"), F.col("committed_at").alias("at"), seconds("committed_at").alias("span"), total.alias("total")
    )
    asked = purchases.where("name is not null").select("name", F.col("published_at").alias("at"), seconds("published_at").alias("span"), F.struct(*purchases.columns).alias("purchase"))

    # The highest batch of each span reaches into the later spans that hold purchases.
    highest = totals.groupBy("name", "span").agg(F.max("total").alias("total"))
    spans = highest.unionByName(asked.select("name", "span").distinct(), allowMissingColumns=True).groupBy("name", "span").agg(F.max("total").alias("total"))
    earlier = Window.partitionBy("name").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.withColumn("total", F.max("total").over(earlier)).where("total is not null").withColumn("at", F.lit(None).cast("timestamp"))

    events = totals.unionByName(starts).unionByName(asked, allowMissingColumns=True)
    # Null times come first: what the span starts from.  A total committed at a purchase's very instant counts.
    until = Window.partitionBy("name", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    served = events.withColumn("total", F.max("total").over(until)).where("purchase is not null")
    found = served.select("purchase.*", F.col("total.batch").alias("total_batch_id"), F.col("total.price").alias("total_price"))
    return found.unionByName(purchases.where("name is null"), allowMissingColumns=True)
