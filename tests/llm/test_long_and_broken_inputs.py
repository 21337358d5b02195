"""Plain versions of the text models, very long texts, broken pages and busy blocks.

All texts, pages, numbers and vectors are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keytally.llm import decontamination, jobs, language_id, main_text, nearest, personal_data, quality

STORY = " ".join(["The story goes on and on."] * 5)


def plain_code_length(text: str, samples: list[str], others: list[str]) -> float:
    """Bits by prediction by partial matching, byte by byte, for one language."""
    pad, depth = b"\n" * language_id.DEPTH, language_id.DEPTH
    own, seen = defaultdict(Counter), Counter()
    for texts, counts in ((samples, own), (others, None)):
        for t in texts:
            data = pad + t.lower().encode()
            for i in range(depth, len(data)):
                for n in range(depth + 1):
                    seen[data[i - n : i]] += 1
                    if counts is not None:
                        counts[data[i - n : i]][data[i]] += 1
    known = {b for t in samples + others for b in pad + t.lower().encode()}

    def bits(context: bytes, byte: int) -> float:
        counts = own.get(context, Counter())
        total, kinds = sum(counts.values()), len(counts)
        if counts[byte]:
            return math.log2((total + kinds) / counts[byte])
        shorter = bits(context[1:], byte) if context else 8.0
        return shorter + math.log2((total + kinds) / kinds) if total else shorter

    data, total = pad + text.lower().encode(), 0.0
    for i in range(depth, len(data)):
        n = 0
        while n < depth and data[i - n - 1] in known and seen[data[i - n - 1 : i]] >= language_id.LEAST_SEEN:
            n += 1
        total += bits(data[i - n : i], data[i])
    return total


def test_code_lengths_equal_a_plain_version():
    samples = {"aa": ["abc abd abe " * 30, "bad cab " * 20], "bb": ["xyz xya xyb " * 40, "abc yx " * 20]}
    model = language_id.fit(samples)
    for text in ("abc xyz", "Bad ABE?", "y", "abdxya é"):
        wanted = [plain_code_length(text, samples[a], samples[b]) for a, b in (("aa", "bb"), ("bb", "aa"))]
        assert language_id.code_lengths([text], model)[0] == pytest.approx(wanted, rel=1e-4)


def test_long_texts_are_coded_in_slices():
    model = language_id.fit({"aa": ["abc abd abe " * 40], "bb": ["xyz xya xyb " * 40]})
    text = "abc xyz é abd " * 500
    for most in (1, 7, 1000, 10_000):
        assert language_id.long_code_lengths(text, model, most) == pytest.approx(language_id.code_lengths([text], model)[0], rel=1e-5)
    assert language_id.identify(["abc abd " * 400_000, "xyz"], model)[0] == ["aa", "bb"]


def plain_score(text: str, net: quality.Network) -> float:
    """The network on one text, chunk by chunk."""
    data = list(text.encode())
    count = max(1, -(-(len(data) - quality.WIDTH) // quality.STEP) + 1)
    data += [256] * ((count - 1) * quality.STEP + quality.WIDTH - len(data))
    run = lambda i: data[i : i + quality.RUN]
    again = [i + quality.RUN <= len(data) and any(run(i) == run(i - b) for b in range(2, quality.BACK + 1) if i >= b) for i in range(len(data))]
    best = np.full(quality.FILTERS, -np.inf)
    for start in range(0, count * quality.STEP, quality.STEP):
        inputs = np.concatenate([net.embed[data[start : start + quality.WIDTH]].ravel(), again[start : start + quality.WIDTH]])
        best = np.maximum(best, inputs @ net.filters)
    hidden = np.maximum(np.maximum(best + net.bias, 0) @ net.hidden + net.hidden_bias, 0)
    return 1 / (1 + math.exp(-(hidden @ net.out + net.out_bias[0])))


def test_scores_equal_a_plain_version_in_any_company(monkeypatch):
    rng, net = random.Random(8), quality._new(0.4)
    texts = ["", "a", "no no no no no", "spam spam spam ", "x" * 100, *("".join(rng.choices("ab $é", k=rng.randint(1, 200))) for _ in range(30))]
    wanted = [plain_score(t, net) for t in texts]
    assert quality.score_texts(texts, net) == pytest.approx(wanted, abs=1e-5)
    assert np.concatenate([quality.score_texts([t], net) for t in texts]) == pytest.approx(wanted, abs=1e-5)
    monkeypatch.setattr(quality, "SLICE_BYTES", 64)
    assert quality.score_texts(texts, net) == pytest.approx(wanted, abs=1e-5)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<p>A <img alt="5" tall"> b.</p><p>It\'s fine.</p>', "A b.\nIt's fine."),
        ("<p>It's 3 < 4 and 5 <6.</p><p>Isn't it?</p>", "It's 3 < 4 and 5 <6.\nIsn't it?"),
        ("<p>if a <b and it's</p><p>Next, it's here.</p>", "if a\nNext, it's here."),
        (f'<p>{STORY}</p><p class="notice">Mind the gap<p>One.<p>Two.', f"{STORY}\nOne.\nTwo."),
        (f"<div><p>{STORY}</p><p class=ad>Buy</div><p>{STORY}</p>", f"{STORY}\n{STORY}"),
        (f"<article>{STORY}<ul><li class=share>Tell<ul><li>all</ul><li>Kept</ul></article>", f"{STORY}\nKept"),
        (f"<div><a>Menu</a></div><div id=s><p>{STORY}</p><p><a>A</a><p><a>B</a><p><a>C</a><p>The end.</p></div><div><a>More</a></div>", f"{STORY}\nA\nB\nC\nThe end."),
        ("<p title='a > b'>One</p><p title=a'b>Two</p>", "One\nTwo"),
    ],
)
def test_tags_are_read_as_browsers_do(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a ="', "<a =' \" ", "<!--", "</", "<p class=ad>", "<script>", "<"])
def test_long_broken_pages(part):
    assert main_text.main_text(f"<p>{STORY}</p>" + part * (1_000_000 // len(part))).startswith(STORY)


def test_very_many_matches_in_one_text(spark):
    addresses = " ".join(f"10.{k % 250}.7.{k % 99}" for k in range(60_000))
    ibans = "DE89370400440532013000 and " * 20_000
    docs = spark.createDataFrame([(1, addresses), (2, ibans)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs).select("doc_id", F.size("found.ip"), F.size("found.iban"), F.element_at(F.concat("found.ip", "found.iban"), -1)["stop"])
    assert sorted(map(tuple, found.collect())) == [(1, 60_000, 0, len(addresses)), (2, 0, 20_000, len(ibans) - 5)]


def test_context_raises_the_score_of_an_iban(spark):
    docs = spark.createDataFrame([("Account: DE89370400440532013000",), ("Code DE89370400440532013000",), ("DE89370400440532013000 is the IBAN",)], "text string")
    scores = personal_data.find_personal_data(docs).select(F.col("found.iban")[0]["score"]).collect()
    assert [r[0] for r in scores] == pytest.approx([1.0, 0.6, 1.0])


def test_only_busy_blocks_are_repeated(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_ROWS", 10)
    rows = spark.range(4000).select(F.col("id").alias("vec_id"), (F.col("id") % 40).alias("block"))
    queries = spark.range(1000).select(F.col("id").alias("vec_id"), F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 20).cast("long").alias("block"))
    copies, asking = nearest.search_groups(rows, queries, ["block"])
    assert copies.where("block > 0").count() == 1900 and copies.where("block = 0").count() == 100 * 91
    assert asking.count() == 1000 and asking.groupBy("block", "group").count().agg(F.max("count")).first()[0] < 40


def test_the_smallest_vector_asks_for_a_repeated_query(spark):
    rows = [(0, [0.0, 1.0]), (0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.1, 1.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", 1).collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 2)]


def test_items_that_repeat_a_text_are_indexed_once(spark):
    item = " ".join(f"w{k}" for k in range(20))
    items = spark.createDataFrame([(k % 5 or None, item) for k in range(10)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, "other")], "doc_id long, text string")
    assert [len(b.ids) for b in decontamination._blocks(items)] == [1]
    assert sorted((r.doc_id, r.item_id or 0) for r in decontamination.contained_items(docs, items).collect()) == sorted((1, k % 5) for k in range(10))


COLUMNS = {
    jobs.document_languages: "doc_id held_out lang_pred score",
    jobs.document_quality: "doc_id held_out score predicted",
    jobs.source_mix: "doc_id size source_size target taken",
    jobs.benchmark_matches: "doc_id item_id n_shared n_shingles",
    jobs.page_verdicts: "page_id host path rule verdict",
    jobs.document_personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    jobs.nearest_embeddings: "query_id rank vec_id score",
    jobs.document_tokens: "doc_id start n_tokens ids_crc32",
    jobs.page_texts: "page_id url text n_chars",
    jobs.document_components: "doc_id n_shingles component_id kept",
    jobs.filter_interactions: "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley",
    jobs.middle_last_texts: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    jobs.embedding_components: "vec_id n_links component_id kept",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_every_job_gives_its_columns_for_whole_tables(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = job(spark, folder)
    assert set(COLUMNS[job].split()) <= set(found.columns)
    rows = found.collect()
    table = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}.get(found.columns[0])
    if table and job is not jobs.benchmark_matches:
        assert len(rows) == spark.read.parquet(f"{folder}/{table}.parquet").count()
    assert rows
    if "restored_sha256" in found.columns:
        own = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).collect()}
        assert {r.doc_id: r.restored_sha256 for r in rows} == own


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    held = jobs.benchmark_matches(spark, folder).select("doc_id").distinct()
    assert left.join(held, "doc_id").count() == 0
    groups = corpus_pipeline.near_duplicates.near_duplicate_components(docs)
    clean = groups.where("kept and n_shingles > 0").join(held, "doc_id", "left_anti")
    assert clean.join(left, "doc_id", "left_anti").count() <= 0.02 * clean.count()
    assert left.join(groups.where("not kept"), "doc_id").count() == 0
