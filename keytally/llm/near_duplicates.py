"""Near-duplicate documents by banded MinHash and sequential Bayesian checks.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles reaches ``percent``.  The steps:

1. Documents with the same set form one class, of which one member goes on.
2. Signatures are cut into bands; members that share a band are candidates.
   The number of bands follows from the miss probability at the threshold.
3. In every band bucket, one well-connected member is compared with all
   others, so a bucket of n members gives n pairs and not n squared.
4. A pair's signatures are compared batch by batch.  It is dropped once the
   posterior probability of reaching the threshold falls below the chosen
   miss probability.  The survivors are verified on their full sets.
5. Buckets that still hold several components are finished exactly: bounds on
   what two documents can share leave few pairs, which step 4 tests.

Defined cases: a null or empty text has no shingles and is linked with
nothing.  A text of one to four words has one shingle, its whole sequence.
A document without an id takes no part and has no component.  Rows that
repeat an id share its component.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.llm.links import component_labels
from keytally.llm.words import mix, shingle_sets
from keytally.session import materialize

BAND_ROWS = 5
MISS = 1e-6
#: Shingles in at most so many open documents are rare.
RARE_DOCS = 10
#: Slots over which a document's common shingles are counted.
SLOTS = 64

_PROFILE = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>, signature binary"
_RANDOM = np.random.Generator(np.random.PCG64(85))
_FACTORS = _RANDOM.integers(0, 1 << 32, 1024, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, 1024, dtype=np.uint32)


def band_count(percent: int, miss: float = MISS) -> int:
    """Bands needed to miss a pair at the threshold with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def fewest_matches(percent: int, size: int, miss: float = MISS) -> np.ndarray:
    """Per number of compared values, the matches below which a pair is dropped.

    With a uniform prior, the posterior of the similarity after m matches in n
    is Beta(m + 1, n - m + 1).  Its mass above t is P(Binomial(n + 1, t) <= m).
    """
    t, out = percent / 100, np.zeros(size + 1, dtype=np.int64)
    for n in range(1, size + 1):
        mass = 0.0
        for m in range(n + 1):
            mass += math.exp(
                math.lgamma(n + 2) - math.lgamma(m + 1) - math.lgamma(n + 2 - m) + m * math.log(t) + (n + 1 - m) * math.log1p(-t)
            )
            if mass >= miss:
                out[n] = m
                break
    return out


def _profiles(bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            size, keys = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
            signature = np.zeros((rows, bands * BAND_ROWS), np.uint32)
            waiting: list[tuple[int, np.ndarray]] = []

            def sign() -> None:
                at = np.array([k for k, _ in waiting])
                hashes = np.concatenate([x for _, x in waiting])
                starts = np.r_[0, np.cumsum([len(x) for _, x in waiting])[:-1]]
                keys[0, at] = np.add.reduceat(mix(hashes), starts)
                keys[1, at] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), starts)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k in range(signature.shape[1]):
                    signature[at, k] = np.minimum.reduceat((short ^ _MASKS[k]) * _FACTORS[k], starts)
                waiting.clear()

            held = 0
            for row, own in shingle_sets(batch.column("text")):
                size[row] = len(own)
                if len(own):
                    waiting.append((row, own))
                    held += len(own)
                if held > 1 << 17:
                    sign()
                    held = 0
            if waiting:
                sign()
            band = np.tile(np.arange(bands, dtype=np.uint64), (rows, 1))
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + signature[:, k::BAND_ROWS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(size),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, rows * bands + 1, bands, dtype=np.int32), band.ravel().view(np.int64)),
                    pa.array([x.tobytes() for x in signature], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands", "signature"],
            )

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [x.tobytes() for _, x in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _likely(percent: int, miss: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = None
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("sign_a", "sign_b")
            )
            if least is None:
                least = fewest_matches(percent, left.shape[1], miss)
            live, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
            for low in range(0, left.shape[1], 4 * BAND_ROWS):
                high = min(low + 4 * BAND_ROWS, left.shape[1])
                matches[live] += (left[live, low:high] == right[live, low:high]).sum(axis=1)
                live = live[matches[live] >= least[high]]
            yield batch.select(["a", "b"]).take(pa.array(live))

    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, profiles: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs that are similar, by posterior bounds and then on full sets."""
    signs = profiles.select("doc_id", "signature")
    signed = pairs.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")
    likely = materialize(signed.mapInArrow(_likely(percent, miss), "a long, b long"), "likely_pairs")
    full = likely.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return materialize(full.mapInArrow(_verified(percent), "a long, b long"), "near_links")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, own in zip(batch.column("doc_id").to_pylist(), batch.column("shingles"), strict=True):
            hashes = np.frombuffer(own.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), doc, np.int64))], names=["shingle", "doc_id"])


def _slot_counts() -> Column:
    """Shingles per slot, as an array; a shingle has the same slot in every document."""
    slot = F.pmod("shingle", F.lit(SLOTS))
    return F.array(*[F.count_if(slot == k).cast("int") for k in range(SLOTS)])


def _remaining_pairs(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that the first comparisons leave open.

    ``members`` are the bucket rows without each bucket's compared member.
    What two documents share is at most the smaller number of their common
    shingles (those in over ``RARE_DOCS`` open documents) in each slot, and
    exactly what they share of the rare ones.  Pairs that share rare shingles
    are found by these, which gives few pairs for each.  All others need enough
    common shingles in the same slots.  Copies of one text that were edited in
    different places don't have them, so a large group leaves few pairs.
    """
    placed = members.join(roots, F.col("doc_id") == F.col("id"), "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")
    )
    sizes = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    homes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "root"))["root"].alias("home"), F.count("*").alias("roots"))
    open_rows = materialize(placed.join(homes.where("roots > 1").drop("roots"), "bucket"), "open_buckets")
    open_sets = sets.join(open_rows.select("doc_id").distinct(), "doc_id", "left_semi")
    held = materialize(open_sets.mapInArrow(_shingle_rows, "shingle long, doc_id long"), "open_shingles")
    rare = materialize(
        held.join(held.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE_DOCS), "shingle"), "rare_shingles"
    )
    counts = rare.groupBy("doc_id").agg(
        F.count_if(F.col("n") == 1).alias("single"), F.count("*").alias("rare"), _slot_counts().alias("rare_slots")
    )
    slots = held.groupBy("doc_id").agg(_slot_counts().alias("slots")).join(counts, "doc_id", "left")
    slots = slots.withColumn(
        "slots", F.when(F.col("rare_slots").isNull(), F.col("slots")).otherwise(F.zip_with("slots", "rare_slots", lambda x, y: x - y))
    )
    able = materialize(
        open_rows.join(slots.drop("rare_slots"), "doc_id")
        .where((F.col("n_shingles") - F.coalesce("single", F.lit(0))) * 100 >= F.col("n_shingles") * percent)
        .withColumn("common", F.col("n_shingles") - F.coalesce("rare", F.lit(0))),
        "open_members",
    )

    def enough(shared: Column) -> Column:
        return shared * (100 + percent) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * percent

    pair = [F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")]
    common = F.least("x.common", "y.common")
    by_slot = F.aggregate(F.zip_with("x.slots", "y.slots", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    x, y = able.where("root <> home").alias("x"), able.alias("y")
    by_bucket = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root")) & enough(common) & enough(by_slot))

    docs = able.select("doc_id", "n_shingles", "root", "common", "slots").distinct()
    few = rare.where("n > 1").join(docs, "doc_id", "left_semi")
    both = few.alias("x").join(few.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc_id") < F.col("y.doc_id")))
    both = both.groupBy(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).agg(F.count("*").alias("n"))
    by_rare = both.join(docs.alias("x"), F.col("a") == F.col("x.doc_id")).join(docs.alias("y"), F.col("b") == F.col("y.doc_id"))
    by_rare = by_rare.where((F.col("x.root") != F.col("y.root")) & enough(common + F.col("n")) & enough(by_slot + F.col("n")))
    return by_bucket.select(*pair).unionByName(by_rare.select("a", "b")).distinct()


def near_duplicate_components(docs: DataFrame, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links; ``kept`` marks
    the document that has it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = materialize(docs.mapInArrow(_profiles(band_count(percent, miss)), _PROFILE), "profiles")
    key = ["key_a", "key_b", "n_shingles"]
    classes = materialize(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("member")), "set_classes"
    )
    chosen = classes.select(F.col("member").alias("doc_id")).distinct()

    rows = profiles.select("doc_id", "n_shingles", "bands").join(classes.withColumnRenamed("member", "doc_id").select("doc_id", "n_shingles"), ["doc_id", "n_shingles"], "left_semi")
    rows = rows.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("held")).where("low < high")
    members = materialize(rows.join(shared.select("bucket", "held"), "bucket"), "bucket_members")
    weights = members.groupBy("doc_id").agg(F.sum("held").alias("weight"))
    members = members.join(weights, "doc_id")
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"), "n_shingles")).alias("top")
    ).select("bucket", (-F.col("top.minus")).alias("centre"), F.col("top.n_shingles").alias("n_centre"))
    members = materialize(members.select("bucket", "doc_id", "n_shingles").join(centres, "bucket").where("doc_id <> centre"), "star_members")

    sets = materialize(
        docs.join(members.select("doc_id").union(members.select("centre")).distinct(), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"),
        "candidate_sets",
    )
    signed = profiles.join(chosen, "doc_id", "left_semi")
    pairs = (
        members.where(F.least("n_shingles", "n_centre") * 100 >= F.greatest("n_shingles", "n_centre") * percent)
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )
    links = _links(pairs, signed, sets, percent, miss)
    roots = component_labels(links)
    rest = _remaining_pairs(members.select("bucket", "doc_id", "n_shingles"), roots, sets, percent)
    more = _links(rest, signed, sets, percent, miss)
    if more.head(1):
        roots = component_labels(links.unionByName(more))

    placed = classes.join(roots, F.col("member") == F.col("id"), "left").select(*key, F.coalesce("root", "member").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        profiles.select("doc_id", *key).join(placed, key, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, miss: float = MISS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The document with the smallest id stays.  Of rows that repeat its id, one
    stays.  Rows without an id can't be told apart and all stay.
    """
    kept = materialize(near_duplicate_components(docs, percent, miss).where("kept and doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")), "kept_documents")
    once = docs.join(kept.where("n = 1"), "doc_id", "left_semi")
    repeated = docs.join(kept.where("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null")).select(*docs.columns)
