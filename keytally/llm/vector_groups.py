"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Two vectors are linked when their cosine reaches ``least``.  The steps:

1. Rotations of the principal directions are learned on a bounded sample, so that
   the signs of a rotated vector are a balanced binary code close to it.
2. Codes are cut into substrings, one Hamming table for each.  Vectors that are
   equal in one of them are candidates.  Substrings grow with the number of
   vectors, and their number follows from ``miss``, the chosen probability of
   losing a pair right at the threshold.
3. Vectors within half the threshold's angle of one direction are all linked with
   each other.  Where many gather, they form a ball, which takes part as one row.
   A group of near copies therefore never becomes all its pairs.
4. Candidates whose codes differ in too many bits are dropped.  The others are
   reranked with the original vectors.  For balls, the angle between two centres
   mostly tells that all of their vectors are linked, or none.  Otherwise the
   vectors themselves are compared, in blocks of bounded size.

Equal vectors take part once, with the number of their copies.

Defined cases: vectors that are null, empty or zero, or hold null or non-finite
parts, are linked with nothing, and so are rows without an id, which have no
component.  Vectors of different length aren't compared.  Rows that repeat an id
count as linked with each other, whatever their vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.joins import join_hot
from keytally.llm.links import component_labels
from keytally.session import materialize

#: Rotations are learned on about so many vectors, in at most so many dimensions.
SAMPLE_ROWS, MOST_DIMENSIONS, ROUNDS = 10_000, 128, 20
#: Bits that candidates are compared by, and the parts of them that find balls.
PRINT_BITS, PART_BITS = 128, 24
#: Near vectors from which a ball is made, and so many of them that give its centre.
BALL_ROWS, CENTRE_ROWS = 32, 64
#: Standard deviations that the differing bits of a linked pair may exceed their mean by.
SPREAD = 4.0
BLOCK_ROWS = 4_096
#: Angles closer than this to a limit are settled by the vectors themselves.
MARGIN = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column of equal lengths."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """A projection whose signs lie close to the sample's unit vectors."""
    size = sample.shape[1]
    _, directions = np.linalg.eigh(sample.T @ sample)
    directions = directions[:, ::-1][:, :MOST_DIMENSIONS]
    n = min(size, MOST_DIMENSIONS)
    rotation, _ = np.linalg.qr(np.random.Generator(np.random.PCG64([size, seed])).normal(size=(n, n)))
    near = sample @ directions
    for _ in range(ROUNDS if len(sample) else 0):
        left, _, right = np.linalg.svd(near.T @ np.where(near @ rotation > 0, 1.0, -1.0))
        rotation = left @ right
    return directions @ rotation


class Tables:
    """Learned codes: which substring a vector has in each table, and its fingerprint."""

    def __init__(self, samples: dict[int, np.ndarray], rows: int, least: float, miss: float) -> None:
        self.bits = min(20, max(6, round(math.log2(max(rows, 1))) - 6))
        equal = (1 - math.acos(least) / math.pi) ** self.bits
        self.tables = math.ceil(math.log(miss) / math.log1p(-equal)) if equal < 1 else 1
        self.projections = {size: self._learn(sample) for size, sample in samples.items()}

    def _learn(self, sample: np.ndarray) -> np.ndarray:
        needed = max(PRINT_BITS, self.tables * self.bits)
        n = min(sample.shape[1], MOST_DIMENSIONS)
        pool = np.concatenate([learn_rotation(sample, k) for k in range(-(-needed // n))], axis=1)
        # A substring takes its bits from several rotations.
        return pool[:, np.random.Generator(np.random.PCG64(needed)).permutation(pool.shape[1])]

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        if size not in self.projections:  # too rare for the sample
            self.projections[size] = self._learn(np.zeros((0, size)))
        return _unit(vectors) @ self.projections[size] > 0

    def prints(self, signs: np.ndarray) -> np.ndarray:
        """Two 64-bit words per vector."""
        return np.packbits(signs[:, :PRINT_BITS], axis=1).view(np.int64)

    def cells(self, signs: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits)
        return signs[:, : self.tables * self.bits].reshape(len(signs), self.tables, self.bits) @ weights


def _coded(shared):
    """Codes of each row's vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                signs = tables.signs(_matrix(own.column("embedding")))
                words, cells = tables.prints(signs), tables.cells(signs).astype(np.int32)
                ends = np.arange(0, cells.size + 1, tables.tables, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in _ROW), pa.array(words[:, 0]), pa.array(words[:, 1]), pa.ListArray.from_arrays(ends, cells.ravel())],
                    names=[*_ROW, "print_a", "print_b", "cells"],
                )

    return run


_ROW = ("vec_id", "key_a", "key_b", "size")
_CODED = "vec_id long, key_a long, key_b long, size int, print_a long, print_b long, cells array<int>"
_KEY = ["key_a", "key_b", "size"]


def _is_usable() -> Column:
    """Whether a row has an id, and a vector with a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def _usable(vectors: DataFrame) -> DataFrame:
    """The usable rows with a 128-bit key of their vector."""
    keys = F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b")
    return vectors.where(_is_usable()).select("vec_id", *keys, F.size("embedding").alias("size"), "embedding")


def _with_vectors(rows: DataFrame, usable: DataFrame) -> DataFrame:
    """``rows`` with the ``embedding`` of their member."""
    own = rows.select("member", *_KEY).distinct().withColumnRenamed("member", "vec_id")
    vectors = usable.join(own, ["vec_id", *_KEY], "left_semi").dropDuplicates(["vec_id", *_KEY])
    return rows.join(vectors.withColumnRenamed("vec_id", "member"), ["member", *_KEY])


def _differing(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in ("print_a", "print_b")), F.lit(0))


def _most_bits(angle: float) -> int:
    """Fingerprint bits that may differ at an angle."""
    share = min(0.5, angle / math.pi)
    return math.floor(PRINT_BITS * share + SPREAD * math.sqrt(PRINT_BITS * share * (1 - share)))


def _centres(shared):
    """The mean direction of each group's vectors, with its fingerprint."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        centre = _unit(np.array(rows["embedding"].tolist(), np.float64)).mean(0, keepdims=True)
        if not np.abs(centre).max():
            centre = np.array([rows["embedding"].iloc[0]], np.float64)
        words = shared.value.prints(shared.value.signs(centre))[0]
        return pd.DataFrame([(rows["place"].iloc[0], *words.tolist(), _unit(centre)[0].tolist())], columns=["place", "centre_a", "centre_b", "centre"])

    return run


def _angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        angle = np.empty(batch.num_rows)
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            cosine = (_unit(_matrix(own.column("embedding"))) * _matrix(own.column("centre"))).sum(1)
            angle[sizes == size] = np.arccos(np.clip(cosine, -1, 1))
        yield pa.RecordBatch.from_arrays([batch.column("member"), *(batch.column(c) for c in _KEY), batch.column("place"), pa.array(angle)], names=["member", *_KEY, "place", "angle"])


_HELD = "member long, key_a long, key_b long, size int, ball long, radius double, centre_a long, centre_b long"


def _balls(classes: DataFrame, usable: DataFrame, shared, angle: float) -> tuple[DataFrame, DataFrame]:
    """The vectors that lie in a ball, and each ball's centre.

    Equal parts of the fingerprint gather near vectors.  The mean of some of a
    large gathering is its centre; its vectors within half of ``angle`` are the ball.
    """
    parts = [
        F.shiftrightunsigned(F.col(word), k * PART_BITS).bitwiseAND(F.lit((1 << PART_BITS) - 1)) + F.lit((2 * j + k) << PART_BITS)
        for j, word in enumerate(("print_a", "print_b"))
        for k in range(2)
    ]
    gathered = classes.select("member", *_KEY, F.explode(F.array(*parts)).alias("part")).withColumn("place", F.xxhash64("part", "size"))
    busy = materialize(gathered.groupBy("place").agg(F.count("*").alias("n")).where(F.col("n") >= BALL_ROWS), "busy_places")
    if not busy.head(1):
        empty = classes.sparkSession.createDataFrame
        return empty([], _HELD), empty([], "ball long, centre array<double>")
    there = materialize(join_hot(gathered, busy, ["place"], "member"), "gathered_vectors")
    order = Window.partitionBy("place").orderBy(F.xxhash64("member"), "member")
    some = there.withColumn("k", F.row_number().over(order)).where(F.col("k") <= CENTRE_ROWS)
    centres = materialize(
        _with_vectors(some, usable).groupBy("place").applyInPandas(_centres(shared), "place long, centre_a long, centre_b long, centre array<double>"),
        "ball_centres",
    )
    chosen = there.groupBy("member", *_KEY).agg(F.max(F.struct("n", "place"))["place"].alias("place"))
    angles = join_hot(_with_vectors(chosen, usable), centres, ["place"], "member").mapInArrow(
        _angles, "member long, key_a long, key_b long, size int, place long, angle double"
    )
    inside = materialize(angles.where(F.col("angle") <= angle / 2 - MARGIN), "ball_members")
    balls = materialize(
        inside.groupBy("place").agg(F.min("member").alias("ball"), F.max("angle").alias("radius")).join(centres, "place"), "balls"
    )
    held = join_hot(inside, balls.drop("centre"), ["place"], "member")
    return held.select("member", *_KEY, "ball", "radius", "centre_a", "centre_b"), balls.select("ball", "centre")


def _related(least: float):
    """How the vectors of two balls are linked: by their centres' angle all, some or (left out) none.

    For two single vectors it is their cosine that tells.
    """
    limit = math.acos(least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, some = np.zeros(batch.num_rows, bool), np.zeros(batch.num_rows, bool)
            sizes = batch.column("size").to_numpy()
            reach = batch.column("reach").to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                left, right = (_unit(_matrix(batch.column(c).take(pa.array(own)))) for c in ("centre_a", "centre_b"))
                cosine = (left * right).sum(1)
                angle, spread = np.arccos(np.clip(cosine, -1, 1)), reach[own]
                every[own] = np.where(spread > 0, angle + spread < limit - MARGIN, cosine >= least)
                some[own] = (spread > 0) & ~every[own] & (angle - spread < limit + MARGIN)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(every)], names=["a", "b", "every"]).filter(pa.array(every | some))

    return run


def _compared(least: float):
    """Linked vectors of two blocks: how many copies each is linked with on the other side."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"member": [], "ball": [], "other": [], "links": []}, dtype="int64")
        if len(left) and len(right):
            x, y = (_unit(np.array(side["embedding"].tolist(), np.float64)) for side in (left, right))
            linked = x @ y.T >= least
            for side, other, counts in ((left, right, linked @ right["copies"].to_numpy()), (right, left, linked.T @ left["copies"].to_numpy())):
                found = pd.DataFrame({"member": side["member"], "ball": side["ball"], "other": other["ball"].iloc[0], "links": counts})
                out = pd.concat([out, found[found["links"] > 0]])
        return out

    return run


def _some_links(pairs: DataFrame, members: DataFrame, sizes: DataFrame, usable: DataFrame, least: float) -> DataFrame:
    """Per vector, its links with balls that only some vectors of its own are linked with."""
    blocks = sizes.select("ball", F.ceil(F.col("members") / BLOCK_ROWS).alias("blocks"))
    tasks = pairs
    for side in ("a", "b"):
        tasks = tasks.join(blocks.withColumnRenamed("ball", side), side).withColumn(f"block_{side}", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    tasks = materialize(tasks, "block_pairs")
    balls = tasks.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    placed = members.join(balls, "ball", "left_semi").join(blocks, "ball").withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
    placed = materialize(_with_vectors(placed, usable).select("ball", "member", "copies", "block", "embedding"), "compared_vectors")
    key = ["a", "b", "block_a", "block_b"]
    sides = []
    for side in ("a", "b"):
        own = tasks.join(placed.toDF(side, "member", "copies", f"block_{side}", "embedding"), [side, f"block_{side}"])
        sides.append(own.select(*key, "member", F.col(side).alias("ball"), "copies", "embedding").toDF(*key, "member", "ball", "copies", "embedding"))
    left, right = sides
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_compared(least), "member long, ball long, other long, links long")


def _near_pairs(members: DataFrame, angle: float) -> DataFrame:
    """Pairs of balls that share a substring and differ in few enough bits.

    ``reach`` is the sum of their radii.
    """
    print_ = ("ball", "size", "print_a", "print_b", "radius", "in_ball")
    cells = materialize(members.select(*print_, F.posexplode("cells").alias("table", "cell")).distinct(), "table_cells")
    a, b = cells.alias("a"), cells.alias("b")
    balls = F.col("a.in_ball").cast("int") + F.col("b.in_ball").cast("int")
    most = F.element_at(F.array(*(F.lit(_most_bits(angle * (1 + k / 2))) for k in range(3))), balls + 1)
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("table", "cell", "size")]
    near = a.join(b, [*same, F.col("a.ball") < F.col("b.ball"), _differing("a", "b") <= most])
    pairs = near.select(F.col("a.ball").alias("a"), F.col("b.ball").alias("b"), F.col("a.size").alias("size"), (F.col("a.radius") + F.col("b.radius")).alias("reach"))
    return materialize(pairs.distinct(), "near_pairs")


def _for_rows(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Join rows with their vector's class; a class of many rows is no single task."""
    many = F.col("copies") > BLOCK_ROWS
    hot = join_hot(rows, classes.where(many), _KEY, "vec_id")
    return hot.unionByName(rows.join(classes.where(~many), _KEY))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, miss: float = 0.01) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector that has it.
    """
    spark, angle = vectors.sparkSession, math.acos(least)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = _usable(vectors)
    count = max(1, usable.count())
    samples: dict[int, list] = {}
    picked = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) < SAMPLE_ROWS)
    for (vector,) in picked.select("embedding").limit(2 * SAMPLE_ROWS).collect():
        samples.setdefault(len(vector), []).append(vector)
    tables = Tables({n: _unit(np.array(v, np.float64)) for n, v in samples.items()}, count, least, miss)
    shared = spark.sparkContext.broadcast(tables)
    coded = materialize(usable.mapInArrow(_coded(shared), _CODED), "vector_codes")
    first = F.min(F.struct(F.col("vec_id").alias("member"), "print_a", "print_b", "cells"))
    classes = materialize(
        coded.groupBy(*_KEY).agg(first.alias("first"), F.count("*").alias("copies")).select(*_KEY, "first.*", "copies"), "vector_classes"
    )

    held, centres = _balls(classes, usable, shared, angle)
    members = materialize(
        classes.join(held, ["member", *_KEY], "left").select(
            "member", *_KEY, "copies", "cells", F.coalesce("ball", "member").alias("ball"), F.coalesce("radius", F.lit(0.0)).alias("radius"),
            F.coalesce("centre_a", "print_a").alias("print_a"), F.coalesce("centre_b", "print_b").alias("print_b"), F.col("ball").isNotNull().alias("in_ball"),
        ),
        "placed_vectors",
    )
    pairs = _near_pairs(members, angle)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    alone = _with_vectors(members.where("not in_ball").join(asked, "ball", "left_semi").select("ball", "member", *_KEY), usable)
    centres = materialize(centres.unionByName(alone.select("ball", F.col("embedding").cast("array<double>").alias("centre"))), "centres")
    placed = pairs.join(centres.toDF("a", "centre_a"), "a").join(centres.toDF("b", "centre_b"), "b")
    related = materialize(placed.mapInArrow(_related(least), "a long, b long, every boolean"), "related_balls")

    sizes = materialize(members.groupBy("ball").agg(F.sum("copies").alias("rows"), F.count("*").alias("members"), F.max("in_ball").alias("in_ball")), "ball_sizes")
    some = materialize(_some_links(related.where("not every").select("a", "b"), members, sizes, usable, least), "some_links")
    every = related.where("every").select("a", "b").distinct()
    both = every.unionByName(every.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(sizes.select(F.col("ball").alias("b"), "rows"), "b").groupBy(F.col("a").alias("ball")).agg(F.sum("rows").alias("others"))
    roots = component_labels(every.unionByName(some.select(F.col("ball").alias("a"), F.col("other").alias("b")).distinct()))
    balls = materialize(
        sizes.join(others, "ball", "left").join(roots.withColumnRenamed("id", "ball"), "ball", "left").select(
            "ball", "in_ball", (F.col("rows") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("root", "ball").alias("component_id")
        ),
        "ball_links",
    )
    own = members.select("member", *_KEY, "copies", "ball", "in_ball")
    told = join_hot(own.where("in_ball").drop("in_ball"), balls.where("in_ball").drop("in_ball"), ["ball"], "member").unionByName(
        own.where("not in_ball").drop("in_ball").join(balls.where("not in_ball").drop("in_ball"), "ball")
    )
    more = some.groupBy("member").agg(F.sum("links").alias("more"))
    told = told.join(more, "member", "left").select(*_KEY, "copies", (F.col("links") + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id")
    found = _for_rows(coded.select("vec_id", *_KEY), materialize(told, "class_links")).select("vec_id", "n_links", "component_id")
    rest = vectors.where(~_is_usable()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
