"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.session import materialize


def bought_together(elements: DataFrame, least: int = 2, share: float = 0.001) -> DataFrame:
    """Pairs of names that share at least ``least`` baskets and ``share`` of all.

    ``elements`` are purchases with their basket's ``request_seq``.  A pair can't
    be more frequent than either name, so rare names go before any pair is made.
    ``lift`` tells how much more often the two meet than if they were independent.
    """
    items = materialize(elements.where("name is not null").select("request_seq", "name").distinct(), "basket_items")
    total = items.select("request_seq").distinct().count()
    enough = lambda n: (n >= least) & (n >= F.lit(share * total))
    counts = items.groupBy("name").agg(F.count("*").alias("n")).where(enough(F.col("n")))
    frequent = materialize(items.join(counts, "name"), "frequent_items")
    a, b = frequent.alias("a"), frequent.alias("b")
    pairs = a.join(b, (F.col("a.request_seq") == F.col("b.request_seq")) & (F.col("a.name") < F.col("b.name")))
    together = pairs.groupBy(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).agg(
        F.count("*").alias("baskets"), F.min("a.n").alias("n_a"), F.min("b.n").alias("n_b")
    )
    lift = F.col("baskets") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return together.where(enough(F.col("baskets"))).select("name_a", "name_b", "baskets", lift.alias("lift"))
