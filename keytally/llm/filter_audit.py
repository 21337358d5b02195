"""How text filters interact: what each removes, alone and in every order.

A document fails some of the filters.  Its truth table, which subsets of the
filters it survives, is one 32-bit word: bit S is set when the document fails
none of the filters in S.  Adding up the words bit by bit gives the survivors of
all 32 subsets at once, and these give every figure for all 120 orders.  The
bits are added with carry-save adders: three words of equal weight become one of
that weight and one of twice it, in a few operations for all 32 positions.

Filters, by letter (words are runs of anything but ASCII white space):

* A: under 100 words
* B: under 80% of the words are different
* C: over 10% of the characters are capital letters A-Z
* D: holds any of ``#$%&*|``
* E: a document with a smaller id has the same text

Defined cases: a null text is an empty one.  Documents without an id come after
all others, and repeat none of each other.  Rows that repeat an id count one by
one and aren't repeats of each other.  A label row without an id is ignored, and
of several for one document any 1 counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.session import materialize

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
ALL = SUBSETS - 1
#: The survival word of every combination of failed filters.
WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not failed & s) for failed in range(SUBSETS)], np.uint32)

_SPACE = r"[\x20\x09-\x0D]+"
_LAST = (1 << 63) - 1
#: Survivors are counted among all documents and among those with these labels.
GROUPS = ("documents", "good", "toxic")


def failed_filters(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 0 to 3."""
    words = F.array_remove(F.split(text, _SPACE, -1), "")
    failures = (
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    )
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(failures)), F.lit(0))


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            half = a ^ b
            carries.append(a & b | c & half)
            words = np.concatenate([half ^ c, words[3 * n :]])
        for word in words.tolist():
            counts += [weight * (word >> s & 1) for s in range(SUBSETS)]
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part, the task's survivors of every subset, in all ``GROUPS``."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        words = WORDS[batch.column("failed").to_numpy()]
        parts = batch.column("part").dictionary_encode()
        labelled = [np.ones(len(words), bool), *(batch.column(g).to_numpy(zero_copy_only=False) for g in GROUPS[1:])]
        codes = parts.indices.to_numpy()
        for code, part in enumerate(parts.dictionary.to_pylist()):
            own = codes == code
            counts[part] = counts.get(part, 0) + np.array([count_bits(words[own & g]) for g in labelled])
    rows = [(part, s, *own[:, s].tolist()) for part, own in counts.items() for s in range(SUBSETS)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["part", "subset", *GROUPS])


REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def order_report(part: str, documents: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """One row for each order of the filters and step in it, from the survivors of all subsets."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            steps.append(("".join(FILTERS[f] for f in order), step, k, before, after))
            before = after
    removed_by = [0] * len(FILTERS)
    for _, _, k, before, after in steps:
        removed_by[k] += int(documents[before] - documents[after])
    rows = []
    for order, step, k, before, after in steps:
        removed, fails = int(documents[before] - documents[after]), int(documents[0] - documents[1 << k])
        rows.append((
            part, order, step, int(documents[after]), removed, fails - removed, int(documents[ALL ^ 1 << k] - documents[ALL]),
            int(good[before] - good[after]), int(toxic[before] - toxic[after]), removed_by[k],
        ))
    return rows


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in REPORT.split(", ")]
    for batch in batches:
        for row in batch.itertuples():
            yield pd.DataFrame(order_report(row.part, row.documents, row.good, row.toxic), columns=names)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part of ``docs``, order of the filters and step: what goes and what stays.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  The columns of the result are those of ``REPORT``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = materialize(
        docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
            F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"),
            failed_filters(text).alias("failed"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        ),
        "filter_failures",
    )
    # Documents are matched with the first of their text by id, which no group of copies makes hot.
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.max(F.coalesce(F.col(label) == 1, F.lit(False))).alias(group) for label, group in (("quality", "good"), ("toxic", "toxic")))
    )
    joined = measured.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    repeats = F.when(F.col("first").isNull(), F.lit(1 << 4)).otherwise(F.lit(0))
    flags = joined.select("part", (F.col("failed") + repeats).alias("failed"), *(F.coalesce(g, F.lit(False)).alias(g) for g in GROUPS[1:]))
    counts = flags.mapInArrow(_survivors, "part string, subset long, documents long, good long, toxic long")
    sums = counts.groupBy("part", "subset").agg(*(F.sum(g).alias(g) for g in GROUPS))
    # Each part has exactly SUBSETS rows here.
    tables = F.array_sort(F.collect_list(F.struct("subset", *GROUPS)))
    wide = sums.groupBy("part").agg(tables.alias("t")).select("part", *(F.col("t")[g].alias(g) for g in GROUPS))
    return wide.mapInPandas(_reports, REPORT)
