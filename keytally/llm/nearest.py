"""Approximate nearest vectors by stable projections in kd-trees.

Vectors are scaled to length 1 and projected to ``PROJECTED`` dimensions with
normal random factors.  The squared length of a projected difference, over that
of the true one, then follows a chi-square distribution.  A query takes its
projected neighbours in growing distance and verifies them on the original
vectors.  It stops once a nearer one is improbable: when the next projected
distance, over the distance of the k-th best found, lies beyond the
``CONFIDENCE`` quantile.

The rows are cut by the top of a kd-tree, fitted on a bounded sample, into
cells, and large cells into blocks of bounded size, each with a tree of its
own.  A query first searches the block where it would lie itself.  Then it
goes with the distance found to those other blocks whose bounds pass the test.

Defined cases: vectors that are null, zero, or hold null or non-finite parts
take no part; only vectors of equal length are compared.  Equal vectors are
indexed once with their smallest ids, as no more can be among the nearest.  Of
several vectors under one query id, the smallest one asks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.session import materialize

PROJECTED = 8
CONFIDENCE = 0.98
BLOCK_ROWS = 8_192
LEAF_ROWS = 128
#: The top of the tree is fitted on about so many rows.
SAMPLE_ROWS = 20_000
#: Queries that search a block together; more of them search copies of it.
QUERY_ROWS = 32_768


def chi_square_quantile(p: float, freedom: int = PROJECTED) -> float:
    """Quantile for an even number of degrees of freedom, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        term = total = np.exp(-x / 2)
        for k in range(1, freedom // 2):
            term *= x / 2 / k
            total += term
        low, high = (x, high) if 1 - total < p else (low, x)
    return high


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


@lru_cache(16)
def _factors(size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(size)).normal(size=(size, PROJECTED))


def project(vectors: np.ndarray) -> np.ndarray:
    return _unit(vectors) @ _factors(vectors.shape[1])


def project_all(column: pd.Series) -> np.ndarray:
    """Projected points of vectors of any lengths."""
    points, lengths = np.empty((len(column), PROJECTED)), column.map(len).to_numpy()
    for size in np.unique(lengths):
        points[lengths == size] = project(_matrix(column[lengths == size]))
    return points


def split(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Rows of the leaves of a kd-tree that halves the widest dimension."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        own = points[rows]
        spread = own.max(0) - own.min(0) if len(rows) else np.zeros(1)
        if len(rows) <= most or not spread.max():
            done.append(rows)
            continue
        order = rows[np.argpartition(own[:, spread.argmax()], len(rows) // 2)]
        open_ += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return done


class Tree:
    """A block's vectors in leaves of near projected points."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        points = project(vectors)
        self.leaves = [(ids[r], vectors[r], np.sqrt((vectors[r] * vectors[r]).sum(1))) for r in split(points, LEAF_ROWS)]
        parts = [points[r] for r in split(points, LEAF_ROWS)]
        self.low, self.high = np.array([p.min(0) for p in parts]), np.array([p.max(0) for p in parts])

    def search(self, own_id: int, vector: np.ndarray, point: np.ndarray, k: int, bound: float, limit: float) -> list[tuple[float, int]]:
        """The best ``(score, id)`` whose squared distance can be below ``bound``."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        away = (gap * gap).sum(1)
        length = np.sqrt((vector * vector).sum())
        best: list[tuple[float, int]] = []
        for leaf in np.argsort(away, kind="stable"):
            if away[leaf] > limit * bound:
                break
            ids, vectors, lengths = self.leaves[leaf]
            scores = (vectors * vector).sum(1) / (lengths * length)
            least = best[-1][0] if len(best) == k else -np.inf
            rows = np.flatnonzero((scores >= least) & (ids != own_id))
            if len(rows):
                best = sorted([*best, *zip(scores[rows].tolist(), ids[rows].tolist(), strict=True)], key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    bound = min(bound, max(0.0, 2 - 2 * best[-1][0]) + 1e-12)
        return best


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _search(k: int, limit: float):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(queries):
            tree, vectors = Tree(rows["vec_id"].to_numpy(), _matrix(rows["embedding"])), _matrix(queries["embedding"])
            for query, vector, point, bound in zip(queries["vec_id"].tolist(), vectors, project(vectors), queries["bound"].tolist(), strict=True):
                out += [(query, i, s) for s, i in tree.search(query, vector, point, k, bound, limit)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def _cells(sample: dict[int, np.ndarray], rows: int):
    """Top cells per vector length: nested cuts found on the sample."""
    cuts = {}
    for size, vectors in sample.items():
        points, n_cells = project(vectors), 0

        def cut(own: np.ndarray, share: float) -> int | tuple:
            nonlocal n_cells
            spread = own.max(0) - own.min(0)
            axis = int(spread.argmax())
            middle = float(np.median(own[:, axis]))
            right = own[:, axis] > middle
            if share <= BLOCK_ROWS or not 0 < right.sum() < len(own):
                n_cells += 1
                return n_cells - 1
            return axis, middle, cut(own[~right], share / 2), cut(own[right], share / 2)

        cuts[size] = cut(points, rows)
    return cuts


def _place(points: np.ndarray, node) -> np.ndarray:
    if isinstance(node, int):
        return np.full(len(points), node)
    axis, middle, left, right = node
    out, over = np.empty(len(points), np.int64), points[:, axis] > middle
    out[~over], out[over] = _place(points[~over], left), _place(points[over], right)
    return out


def search_groups(rows: DataFrame, queries: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Blocks and their queries by ``group``.

    A block is repeated only where more than ``QUERY_ROWS`` queries search it,
    and left out where none does.
    """
    groups = queries.groupBy(*key).agg(F.ceil(F.count("*") / QUERY_ROWS).alias("groups"))
    copies = rows.join(groups, key).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    return copies.drop("groups"), queries.join(groups, key).withColumn("group", F.pmod(F.xxhash64("vec_id"), "groups")).drop("groups")


def _searched(rows: DataFrame, queries: DataFrame, key: list[str], k: int, limit: float) -> DataFrame:
    """The best of each query in the blocks it searches."""
    copies, asking = search_groups(rows, queries, key)
    by = [*key, "group"]
    asking = asking.toDF(*asking.columns)
    return copies.groupBy(*by).cogroup(asking.groupBy(*by)).applyInPandas(_search(k, limit), "query_id long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest cosine to each row that ``is_query`` picks.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine in double
    precision.  Equal scores go by ``vec_id``; a query isn't its own neighbour.
    """
    spark, limit = vectors.sparkSession, chi_square_quantile(CONFIDENCE)
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.coalesce(whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct_ids = good.dropDuplicates(["vec_id", "embedding"])
    rows = materialize(distinct_ids.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    count = max(1, rows.count())
    sample: dict[int, list] = {}
    for (vector,) in rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) < SAMPLE_ROWS).select("embedding").collect():
        sample.setdefault(len(vector), []).append(vector)
    cuts = spark.sparkContext.broadcast(_cells({n: np.array(v) for n, v in sample.items()}, count))

    @F.pandas_udf("long")
    def cell(column: pd.Series) -> pd.Series:
        out = pd.Series(np.zeros(len(column), np.int64))
        lengths = column.map(len)
        for size in lengths.unique():
            own = (lengths == size).to_numpy()
            out[own] = _place(project(_matrix(column[own])), cuts.value.get(size, 0))
        return out

    rows = materialize(rows.withColumn("cell", cell("embedding")).withColumn("size", F.size("embedding")), "placed_vectors")
    blocks = rows.groupBy("size", "cell").agg(F.ceil(F.count("*") / (2 * BLOCK_ROWS)).alias("blocks"))
    key = ["size", "cell", "block"]
    rows = rows.join(blocks, ["size", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")

    queries = good.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    queries = materialize(queries.withColumn("cell", cell("embedding")).withColumn("size", F.size("embedding")), "queries")

    home = queries.select("*", F.lit(0).cast("long").alias("block"), F.lit(4.0).alias("bound"))
    first = materialize(_searched(rows, home, key, k, limit), "first_neighbours")
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("score")).select(
        F.col("query_id").alias("vec_id"), F.when(F.col("n") == k, F.greatest(F.lit(0.0), 2 - 2 * F.col("score")) + 1e-12).alias("bound")
    )
    asked = queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("bound", F.lit(4.0)))

    # One row for each block of thousands of vectors.
    shared = spark.sparkContext.broadcast(_boxes(rows, key).collect())

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.to_pandas()
            points = project_all(own["embedding"])
            for box in shared.value:
                gap = np.maximum(0, np.maximum(np.array(box["low"]) - points, points - np.array(box["high"])))
                near = (gap * gap).sum(1) <= limit * own["bound"].to_numpy()
                near &= (own["size"] == box["size"]).to_numpy() & ~((own["cell"] == box["cell"]).to_numpy() & (box["block"] == 0))
                picked = batch.filter(pa.array(near))
                if picked.num_rows:
                    there = [pa.array(np.full(picked.num_rows, box[c], np.int64)) for c in ("cell", "block")]
                    yield pa.RecordBatch.from_arrays([*(picked.column(c) for c in ("vec_id", "embedding", "bound", "size")), *there], names=["vec_id", "embedding", "bound", "size", "cell", "block"])

    visits = materialize(asked.mapInArrow(visit, "vec_id long, embedding array<double>, bound double, size int, cell long, block long"), "visits")
    more = _searched(rows, visits, key, k, limit)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = first.unionByName(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def _boxes(rows: DataFrame, key: list[str]) -> DataFrame:
    """The projected bounds of every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = project_all(batch.column("embedding").to_pandas())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in key), pa.array(list(points), pa.list_(pa.float64()))], names=[*key, "point"])

    points = rows.select(*key, "embedding").mapInArrow(run, "size int, cell long, block long, point array<double>")
    bounds = lambda f: F.array(*(f(F.col("point")[i]) for i in range(PROJECTED)))
    return points.groupBy(*key).agg(bounds(F.min).alias("low"), bounds(F.max).alias("high"))
