"""The operators bound to a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Classifiers learn only from the documents whose id isn't held out (one in five, by a
checksum of the id), so their scores on the others show how well they do on new text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (byte_bpe, decontamination, html_extraction, language_id, lexical_search, license_scan, line_dedup,
                         packing, quality, similarity_join)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are linked by a Jaccard similarity of at least 0.9 of their three-word shingles."""
    return similarity_join.similar_groups(_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text alone."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(~F.coalesce(_held_out(), F.lit(False))))
    found = language_id.predict_language(docs, model)
    return found.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, from its text alone."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    found = quality.score_quality(docs, model)
    return found.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and which items it holds."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, from a folder that defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_json(), with_ids=False)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license phrases and notices of every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def documents_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page").select(
        "page.*", "text", "n_chars")


def byte_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level tokens and back, told by digests of both."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_texts(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
