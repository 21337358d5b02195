"""Language, quality, mixing, near duplicates, benchmark text and token files.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keytally.llm import decontamination, jobs, language_id, mixing, near_duplicates, quality, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and very long texts, null fields, ties and repeated rows."""
    rng = random.Random(5)
    long = " ".join(words(rng, 60_000))
    return [
        (1, None, "aa", "s", None), (2, "", None, None, 0), (3, " \n\t", "aa", "", 3), (4, "one", "aa", "s", 3),
        (5, "one", "aa", "s", 3), (6, long, None, "s", len(long)), (6, long, None, "s", len(long)), (7, "a b c d", "bb", None, 7),
        (8, "A B\nC D", "bb", None, 7), (None, "no id here at all", "aa", "s", 17), (9, "x" * 300_000, "aa", "t", 300_000),
    ]


def near_copies(rng: random.Random, groups: int, size: int) -> list[str]:
    texts = []
    for _ in range(groups):
        base = words(rng, 80)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = words(rng, 1)[0]
            texts.append(" ".join(copy))
    return texts


def brute_components(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: find(i) for i in texts}


@pytest.mark.parametrize("percent", [80, 85])
def test_components_equal_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = dict(enumerate([*near_copies(rng, 6, 30), *(" ".join(words(rng, 50)) for _ in range(60))]))
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_components(docs, percent).collect()}
    want = brute_components(texts, percent)
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(shingles(texts[i])) and r.kept == (want[i] == i) for i, r in got.items())


def test_near_duplicates_of_odd_rows(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA).withColumn("component_id", F.lit("own")).withColumn("n", F.lit(1))
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, None: None}
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["1", "2", "3", "4", "6", "7", "9", "None"]
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_posterior_bounds_keep_similar_pairs():
    least = near_duplicates.fewest_matches(80, 200, 1e-6)
    rng = np.random.default_rng(1)
    for n in (20, 60, 200):
        assert least[n] < 0.8 * n
        assert (rng.binomial(n, 0.8, 100_000) < least[n]).mean() < 1e-3


def test_contained_items_equal_brute_force(spark, odd_rows):
    rng = random.Random(9)
    items = [" ".join(words(rng, n)) for n in (6, 9, 15, 30, 45, 70, 120)] + ["a b c d", "", None]
    docs = []
    for k in range(150):
        body = words(rng, rng.choice([20, 200, 3000]))
        if k % 3 == 0:
            item = rng.choice(items[:7]).split()
            part = item[: max(5, int(len(item) * rng.choice([0.5, 0.9, 1])))]
            at = rng.randrange(len(body))
            body[at:at] = part
        docs.append((100 + k, " ".join(body), None, None, None))
    docs = [*docs, *odd_rows]
    frame = spark.createDataFrame(docs, SCHEMA)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.n_shared, r.n_shingles) for r in decontamination.contained_items(frame, tests).collect()}
    want = {}
    for doc, text, *_ in docs:
        for i, item in enumerate(items):
            wanted, own = shingles(item), shingles(text)
            if wanted and 100 * len(wanted & own) >= 80 * len(wanted):
                want[doc, i] = (len(wanted & own), len(wanted))
    assert got == want and len(want) > 20
    left = decontamination.drop_contaminated(frame, tests)
    assert left.columns == frame.columns
    assert left.count() == len(docs) - len({d for d, _ in want})
    assert decontamination.drop_contaminated(frame, tests.limit(0)).count() == len(docs)


def test_shares_stop_at_their_limits():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.share_out([10, 0], [1, 1], 15, 2) == pytest.approx([15, 0])
    assert mixing.share_out([], [], 0, 2) == []


def test_mix_meets_targets_over_several_levels(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 7)
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(0, 40))), None, rng.choice(["a", "a", "a", "b", "c", None]), None) for i in range(100, 700)]
    docs = spark.createDataFrame([*rows, *odd_rows[:6]], SCHEMA)
    got = mixing.mix_sources(docs, (3, 1, 2)).collect()
    assert len(got) == docs.count()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5), (3, 1, 2)).collect()), key=str)
    by: dict = {}
    for r in got:
        assert r.taken == r.copies * r.size and r.taken <= 2 * r.size
        by.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), own in by.items():
        assert sum(r.size for r in own) == size
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    mixed = mixing.mixed_documents(docs.withColumn("copies", F.lit("own")), (3, 1, 2))
    assert mixed.where("copies = 'own'").count() >= docs.count() and mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mix_sources(docs.limit(0), (1,)).count() == 0


def test_languages_of_held_out_texts(spark, odd_rows):
    rng = random.Random(4)
    made = lambda lang, i: (i, " ".join(words(rng, 40, {"aa": "abcdefgé", "bb": "defghijk", "cc": "abcxyzñ"}[lang])), lang, None, None)
    rows = [made(lang, 100 + i) for i in range(60) for lang in ("aa", "bb", "cc")]
    model = language_id.fit_languages(spark.createDataFrame(rows, SCHEMA))
    fresh = [made(lang, i) for i in range(30) for lang in ("aa", "bb", "cc")]
    docs = spark.createDataFrame([*fresh, *odd_rows], SCHEMA).withColumn("score", F.lit("old"))
    got = language_id.predict_languages(docs, model).collect()
    assert len(got) == len(fresh) + len(odd_rows)
    assert sum(r.lang_pred == r.lang for r in got[: len(fresh)]) >= 0.97 * len(fresh)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und" and not (r.text or "").strip()} == {1, 2, 3}
    left = language_id.keep_identified(docs, model)
    assert left.columns == docs.columns and left.where("doc_id in (1, 2, 3) and text is null").count() == 0
    none = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(docs, none).collect()} == {"und"}


def test_texts_that_fit_several_languages_are_kept(spark):
    model = language_id.fit({name: ["abc abd abe " * 40] for name in ("aa", "bb", "cc")})
    docs = spark.createDataFrame([(1, "abc"), (2, "12"), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in language_id.keep_identified(docs, model).collect()] == [1]


def test_samples_hold_each_text_once(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 20)
    monkeypatch.setattr(quality, "SAMPLE_TEXTS", 20)
    monkeypatch.setattr(language_id, "fit", lambda samples: seen.update(samples))
    monkeypatch.setattr(quality, "fit", lambda texts, labels: seen.update(quality=list(zip(texts, labels, strict=True))))
    copied = [(f"copied {k % 3}", "aa", int(k % 3 == 0 or k % 2)) for k in range(3000)]
    rows = [*copied, *((f"text {k}", "bb", 1) for k in range(400))]
    labelled = spark.createDataFrame(rows, "text string, lang string, quality int")
    language_id.fit_languages(labelled)
    assert seen["aa"] == ["copied 0", "copied 1", "copied 2"]
    assert 5 <= len(seen["bb"]) == len(set(seen["bb"])) <= 50
    quality.fit_quality(labelled)
    assert 5 <= len(seen["quality"]) == len(dict(seen["quality"])) <= 50
    quality.fit_quality(labelled.where("lang = 'aa'"))
    assert seen["quality"] == [("copied 0", 1.0), ("copied 1", 0.5), ("copied 2", 0.5)]


def test_code_lengths_do_not_depend_on_neighbours():
    model = language_id.fit({"aa": ["abc abd abe " * 40], "bb": ["xyz xya xyb " * 40]})
    texts = ["abc", "", "xyz xyz", "ab"]
    together = language_id.code_lengths(texts, model)
    alone = np.concatenate([language_id.code_lengths([t], model) for t in texts])
    assert np.allclose(together, alone) and not together[1].any()


def test_quality_of_held_out_texts(spark, odd_rows):
    rng = random.Random(6)

    def text(good: int) -> str:
        return " ".join(w if good or rng.random() < 0.6 else w + "$$$" for w in words(rng, rng.randint(30, 120)))

    rows = [(text(k % 4 > 0), int(k % 4 > 0)) for k in range(600)]
    net = quality.fit_quality(spark.createDataFrame(rows[:450], "text string, quality int"))
    scores = quality.score_texts([t for t, _ in rows[450:]], net)
    assert np.mean((scores >= 0.3) == [q == 1 for _, q in rows[450:]]) > 0.95
    got = quality.score_quality(spark.createDataFrame(odd_rows, SCHEMA), net).collect()
    assert len(got) == len(odd_rows) and all(0 <= r.score <= 1 for r in got)
    long = "".join(rng.choices("abc $", k=quality.SLICE_BYTES * 2 + 77))
    whole = quality._head(quality._pooled(*quality._chunks([long.encode()]), net)[0], net)[0]
    assert quality.score_texts([long], net) == pytest.approx(whole, abs=1e-5)


def test_packed_ids_round_trip():
    rng = np.random.default_rng(3)
    for bits in (1, 4, 16, 33, 64):
        for n in (0, 1, 59, 1024, 5000):
            ids = rng.integers(0, 1 << 63, n, dtype=np.uint64) >> np.uint64(64 - bits) if bits < 64 else rng.integers(0, 1 << 64, n, dtype=np.uint64)
            ids[rng.random(n) < 0.5] >>= np.uint64(bits // 2)
            packed, offsets, escapes = token_files.pack(ids)
            assert np.array_equal(token_files.unpack(packed, escapes), ids)
            assert len(offsets) == -(-n // token_files.BLOCK_IDS)
            if n == 5000 and not len(escapes):
                last = token_files.unpack(packed[offsets[-1] :], escapes)
                assert np.array_equal(last, ids[(len(offsets) - 1) * token_files.BLOCK_IDS :])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_equal_the_tokenizer(spark, odd_rows, name, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tricky = ["It's 42.5, isn't IT? ", "a\u00a0b\u0085c \u2028d", "<|EndOfText|> <|endoftext|>x", "É e\u0301 İ ß ς Σ", "..., ,. .a", "\x1c\x1fz", "中文 text 🙂", "niño!! été.&&& straße, ŉa ªb ǆ łódź's don't.* €5?"]
    rows = [*odd_rows[:-1], *((50 + i, t, None, None, None) for i, t in enumerate(tricky))]
    docs = spark.createDataFrame(rows, SCHEMA)
    tokenizer, want, at = Tokenizer.from_file(path), [], 0
    for doc, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.token_digests(docs, path).collect()), key=lambda r: r[1]) == want
    token_files.write_tokens(docs, f"{scratch}/ids", path)
    read = token_files.read_token_ids(spark, f"{scratch}/ids").where("doc_id = 50").first()
    assert read.ids == [*tokenizer.encode(tricky[0], add_special_tokens=False).ids, 1]
    assert token_files.token_digests(docs.limit(0), path).count() == 0


def test_document_jobs_over_the_small_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out and lang_pred = lang").count() >= 0.97 * found.where("held_out").count()
