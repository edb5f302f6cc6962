"""The jobs and the pipeline over the shared tables."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from blotter.llm import jobs


def test_classifiers_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    languages = jobs.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert languages.where("lang_pred = lang").count() >= 0.97 * languages.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = jobs.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert quality.where("predicted = quality").count() >= 0.95 * quality.count()


def test_pipeline_stages_keep_columns_and_rows_apart(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count()
        assert after.count() == after.select("doc_id").distinct().count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.agg(F.sum("length")).first()[0] > 0


#: Null and empty texts, no letters, one word, a repeated text and a long one. All made up.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "?! 12"), (5, "One"), (6, "said twice over"), (7, "said twice over"),
       (8, "\n".join(f"line {k} of many words w{k} x{k} y{k}" for k in range(3000)))]


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "odd"])
def test_every_stage_takes_odd_documents(spark, sf0001, rows):
    docs = spark.createDataFrame([(k, text, None, "web", len(text or "")) for k, text in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf0001)
        kept = {r.doc_id for r in after.select("doc_id").distinct().collect()}
        if name == "packing":
            assert kept == {k for k, _ in rows}
        else:
            assert after.columns == docs.columns and kept <= {k for k, _ in rows}
            assert not rows or {5, 6, 8} <= kept, name  # clean texts stay
