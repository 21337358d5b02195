"""Filter interactions, fill-in-the-middle texts and near-duplicate vectors.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest

from keytally.llm import fill_in_middle, filter_audit, jobs, vector_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_failures(docs: list[tuple]) -> list[set[str]]:
    out = []
    for doc_id, text, _ in docs:
        text = text or ""
        words, own = WORD.findall(text), doc_id if doc_id is not None else float("inf")
        tests = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text and i is not None and i < own for i, t, _ in docs),
        }
        out.append({name for name, failed in tests.items() if failed})
    return out


def brute_audit(docs: list[tuple], good: set, toxic: set) -> dict[tuple, tuple]:
    """Every order applied to one document after the other."""
    failures, rows, sums = brute_failures(docs), {}, {}
    for part in {d[2] or "" for d in docs}:
        own = [(d[0], f) for d, f in zip(docs, failures, strict=True) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                fails = sum(name in f for _, f in own)
                rows[part, order, step] = (
                    len(left), len(gone), fails - len(gone), sum(f == {name} for _, f in own), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)
                )
                sums[part, name] = sums.get((part, name), 0) + len(gone)
    return {k: (*v, sums[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_filter_audit_equals_brute_force(spark):
    rng = random.Random(3)
    pool = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    docs = [(None, "no id", "aa"), (None, "no id", "aa"), (1, None, None), (2, "", ""), (3, "  x\x1cy \x0b", "aa"), (4, "x$ " * 70_000, "aa"), (5, "A B" * 60, "bb")]
    for k in range(6, 200):
        words = rng.choices(pool[: rng.choice([60, 900])], k=rng.choice([0, 20, 99, 100, 140]))
        if rng.random() < 0.3:
            words = [w.upper() if rng.random() < 0.2 else w for w in words]
        text = " ".join(words) + rng.choice(["", "", " 5%", "\n"])
        docs.append((k, docs[rng.randrange(len(docs))][1] if rng.random() < 0.2 else text, rng.choice(["aa", "bb", None])))
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for d in docs if rng.random() < 0.6] + [(7_000, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[k] == 1 and r[0] is not None} for k in (1, 2))
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, part string").repartition(7), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_audit(docs, good, toxic)
    assert len(got) == 3 * 600


def test_filter_audit_of_no_documents(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, part string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1000])
def test_carry_save_counts(n):
    words = np.random.Generator(np.random.PCG64(n)).integers(0, 1 << 32, n, dtype=np.uint32)
    assert filter_audit.count_bits(words).tolist() == [int((words >> np.uint32(s) & 1).sum()) for s in range(32)]


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def brute_cut(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, len(p), len(m), out


def test_cuts_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "one", " one ", "x" * 5000, "é" * 3000 + " ", "a <P> b", "<", "<P <S", "　  \x1c x", "ab c " * 900_000, "<\n" * 50]
    texts += ["".join(rng.choices("aé漢🙂 \t\n<PSM>", k=rng.choice([3, 40, 1023, 1024, 1025, 5000]))) for _ in range(150)]
    rows = [(k, t, "old") for k, t in enumerate(texts * 3)] + [(None, "no id here", "x"), (7, "again here", "x"), (7, "again here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    cut = fill_in_middle.fill_in_middle(docs)
    assert cut.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
    got = cut.withColumn("own", fill_in_middle.restored(cut["text"], cut["form"])).collect()
    order = lambda r: repr(r)
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(((i, *brute_cut(i, t)) for i, t, _ in rows), key=order)
    assert sorted(((r["doc_id"], r["own"]) for r in got), key=order) == sorted(((i, t or "") for i, t, _ in rows), key=order)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def near(rng: np.random.Generator, centre: np.ndarray, angle: float) -> np.ndarray:
    """A unit vector at an angle to another."""
    away = rng.normal(size=len(centre))
    away -= away @ centre * centre
    return np.cos(angle) * centre + np.sin(angle) * away / np.linalg.norm(away)


def unit(rng: np.random.Generator, size: int = 64) -> np.ndarray:
    v = rng.normal(size=size)
    return v / np.linalg.norm(v)


def brute_groups(rows: dict[int, np.ndarray], least: float) -> dict[int, tuple[int, int]]:
    ids = sorted(rows)
    v = np.array([rows[i] for i in ids], np.float64)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= least
    root = np.arange(len(ids))
    while True:
        new = np.array([root[linked[k]].min() for k in range(len(ids))])
        if (new == root).all():
            return {i: (int(linked[k].sum()) - 1, ids[root[k]]) for k, i in enumerate(ids)}
        root = new


def check_groups(spark, rows: dict[int, np.ndarray], recall: float) -> None:
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in rows.items()], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vector_groups.near_duplicate_vectors(frame.repartition(5), 0.95).collect()}
    wanted = brute_groups(rows, 0.95)
    assert got.keys() == wanted.keys()
    assert all(got[i]["n_links"] <= n for i, (n, _) in wanted.items())
    found, true = sum(r["n_links"] for r in got.values()), sum(n for n, _ in wanted.values())
    assert found >= recall * true
    assert np.mean([got[i]["component_id"] == c for i, (_, c) in wanted.items()]) >= recall
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_pairs_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(1)
    rows = {}
    for k in range(1500):
        a = unit(rng)
        rows[2 * k], rows[2 * k + 1] = a, 3 * near(rng, a, np.arccos(0.95) * rng.choice([0.99, 1.01]))
    check_groups(spark, rows, 0.97)


def test_large_groups_are_counted_exactly(spark):
    """Tight groups, two that touch, and one so wide that only some of its vectors are linked."""
    rng = np.random.default_rng(2)
    rows, first = {}, unit(rng)
    centres = [(first, 0.1, 600), (near(rng, first, 0.25), 0.1, 300), (unit(rng), 0.22, 300), (unit(rng), 0.0, 50)]
    for centre, angle, n in centres:
        for _ in range(n):
            rows[len(rows)] = near(rng, centre, angle * rng.random() ** 0.2)
    for _ in range(500):
        rows[len(rows)] = unit(rng)
    check_groups(spark, rows, 0.99)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [1.0, 2.0]), (8, [1.0, 2.0]), (8, [1.0, 2.0]),
        (9, [1e200, 2e200]), (10, [1.0, 2.0, 0.0]), (None, [1.0, 2.0]), (11, [-1.0, -2.0]), (12, [1e-300, 2e-300]), (13, [5.0]), (14, [0.1]), (15, [-0.0, 1.0]), (16, [0.0, 1.0]),
    ]
    got = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got}
    assert found == {
        **{k: (0, k, True) for k in (1, 2, 3, 4, 5, 6, 10, 11)}, None: (0, None, True), 7: (4, 7, True), 8: (4, 7, False), 9: (4, 7, False), 12: (4, 7, False),
        13: (1, 13, True), 14: (1, 13, False), 15: (1, 15, True), 16: (1, 15, False),
    }
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_groups.near_duplicate_vectors(empty).collect() == []
