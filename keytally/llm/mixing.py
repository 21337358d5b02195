"""Mix the documents of several sources to target sizes by pivotal rounding.

A source's target, divided by its size, is the number of copies that each of
its documents should have.  The whole part is given to every document.  The
fractions are rounded dependently: two documents are paired and words move
from one to the other, in a random direction that keeps both expectations,
until one fraction is 0 or 1.  The other goes on to the next pair.  The words
taken from a source therefore stay at its target up to one document.

Sources are cut into buckets of bounded size, each rounded in its own task.
The one open document that a bucket leaves is paired with those of other
buckets, level by level, so even a source with most rows needs no large task.

Defined cases: null texts have size 0; a null source is a source; repeated
rows are rounded one by one.  The random numbers come from the rows
themselves, so reruns agree.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 20_000
_STATE = "row_key long, doc_id long, size long, source_key int, bucket long, fraction double, copies int"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, with no share above ``most`` times its size.

    What a full share can't take is split among the others by weight.
    """
    limits = [most * s for s in sizes]
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, sum(limits))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] >= limits[i] * weight]
        if not full:
            for i in open_:
                out[i] = left * weights[i] / weight
            break
        for i in full:
            out[i] = limits[i]
        open_.difference_update(full)
        left = max(0.0, left - sum(limits[i] for i in full))
    return out


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Pair the open fractions of one bucket until at most one is left."""
    rows = rows.sort_values(["size", "row_key", "doc_id"], ascending=[False, True, True], ignore_index=True)
    sizes, fractions, copies = rows["size"].tolist(), rows["fraction"].tolist(), rows["copies"].tolist()
    draw = random.Random(int(rows["row_key"].iloc[0]) ^ len(rows)).random
    held = -1
    for k in range(len(rows)):
        if fractions[k] == 0.0:
            continue
        if held < 0:
            held = k
            continue
        up = min((1 - fractions[held]) * sizes[held], fractions[k] * sizes[k])
        down = min(fractions[held] * sizes[held], (1 - fractions[k]) * sizes[k])
        words = up if draw() * (up + down) < down else -down
        fractions[held] += words / sizes[held]
        fractions[k] -= words / sizes[k]
        for i in (held, k):
            if fractions[i] < 1e-9 or fractions[i] > 1 - 1e-9:
                copies[i] += round(fractions[i])
                fractions[i] = 0.0
        held = held if fractions[held] else k if fractions[k] else -1
    rows["fraction"], rows["copies"] = fractions, copies
    return rows


def source_table(sized: DataFrame) -> list[tuple[str | None, int, int]]:
    """Each source with its size and number of rows, by code point, null last."""
    rows = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or ""))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, least: int = 0
) -> DataFrame:
    """How many words the mix takes of each document.

    ``weights`` go to the sources in order of their names and repeat.  The mix
    has ``share`` times the words of all documents, and at most ``most`` copies
    of one.  ``least`` copies are taken of every document before weights count.
    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``.
    """
    spark = docs.sparkSession
    sized = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), n_words(F.col("text")).alias("size")), "document_sizes")
    sources = source_table(sized)
    sizes = [r[1] for r in sources]
    extra = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], max(0.0, share - least) * sum(sizes), most - least)
    targets = [least * s + x for s, x in zip(sizes, extra, strict=True)]
    plan = spark.createDataFrame(
        [
            (name, i, size, target, -(-rows // BUCKET_ROWS), target / size if size else float(least))
            for i, ((name, size, rows), target) in enumerate(zip(sources, targets, strict=True))
        ],
        "name string, source_key int, source_size long, target double, buckets long, wanted double",
    )
    key = F.xxhash64("doc_id", "size")
    state = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).select(
        key.alias("row_key"), "doc_id", "size", "source_key",
        F.pmod(key, "buckets").alias("bucket"),
        F.when(F.col("size") > 0, F.col("wanted") - F.floor("wanted")).otherwise(0.0).alias("fraction"),
        F.floor("wanted").cast("int").alias("copies"),
    )
    settled, most_buckets = [], max([-(-rows // BUCKET_ROWS) for _, _, rows in sources], default=0)
    while most_buckets:
        state = materialize(state.groupBy("source_key", "bucket").applyInPandas(_round_group, _STATE), "rounded")
        if most_buckets == 1:
            # The last open document of a source takes the nearer whole number.
            state = state.withColumn("copies", F.col("copies") + F.round("fraction").cast("int"))
            break
        settled.append(state.where("fraction = 0"))
        most_buckets = -(-most_buckets // BUCKET_ROWS)
        state = state.where("fraction > 0").withColumn("bucket", F.floor(F.col("bucket") / BUCKET_ROWS))
    for part in settled:
        state = state.unionByName(part)
    return state.join(plan, "source_key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, least: int = 1) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Rows that share an id are all taken as often as the one of them that the mix
    takes most.  Rows without an id can't be told apart and stay once.
    """
    plan = mix_sources(docs, weights, share, most, least).where("doc_id is not null")
    plan = plan.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(plan, "doc_id", "left").withColumn("copies", F.coalesce("copies", F.lit(1))).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
