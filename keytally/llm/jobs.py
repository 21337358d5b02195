"""Corpus jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    language_id,
    main_text,
    mixing,
    near_duplicates,
    nearest,
    personal_data,
    quality,
    token_files,
    url_rules,
    vector_groups,
)
from keytally.session import table_path

#: Copies of a source's documents rise with these weights, given to the sources in order.
SOURCE_WEIGHTS = (3, 1, 2)
SIMILAR_PERCENT = 85
QUALITY_THRESHOLD = 0.3
#: ``(verdict, host, start of the path)``
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _held_out(folds: int, fold: int):
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def tokenizer_path() -> str:
    """The word-wise BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Fitted on the labelled documents that aren't held out."""
    return language_id.fit_languages(docs.where(~_held_out(4, 2)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text; a quarter of them is held out of the fit."""
    docs = _read(spark, data_dir, "documents")
    found = language_id.predict_languages(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text; a fifth of the labels is held out of the fit."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").select("doc_id", "quality").where(~_held_out(5, 0))
    scored = quality.score_quality(docs, quality.fit_quality(quality.with_text_hash(docs).join(labels, "doc_id")))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times all documents takes of each."""
    mixed = mixing.mix_sources(_read(spark, data_dir, "documents"), SOURCE_WEIGHTS, share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return decontamination.contained_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents").select("doc_id", "text"))
    spans, base = F.col("found"), personal_data.BASE_KINDS
    return found.select(
        "doc_id",
        *(F.size(spans[k]).cast("long").alias(f"n_{k}") for k in base),
        F.sha2(personal_data.span_list(spans, base).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(spans, personal_data.KINDS).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest_vectors(_read(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place and checksum in them."""
    return token_files.token_digests(_read(spark, data_dir, "documents"), tokenizer_path())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_read(spark, data_dir, "pages").select("page_id", "url", "html"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the one that each keeps."""
    return near_duplicates.near_duplicate_components(_read(spark, data_dir, "documents"), SIMILAR_PERCENT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of them."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    return filter_audit.audit_filters(docs, _read(spark, data_dir, "labels"))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn every document into a fill-in-the-middle text; return its cuts and checksums."""
    cut = fill_in_middle.fill_in_middle(_read(spark, data_dir, "documents").select("doc_id", "text"))
    own = fill_in_middle.restored(F.col("text"), F.col("form"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("text")).alias("output_sha256"), digest(own).alias("restored_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and the one that each keeps."""
    return vector_groups.near_duplicate_vectors(_read(spark, data_dir, "embeddings"), least=0.95)
