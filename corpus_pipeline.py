"""Prepare a corpus for training: documents in, packed sequences out.

Each stage takes (spark, docs, data_dir) and returns the table the next one works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontamination, language_id, line_dedup, packing, similarity_join
from blotter.llm.jobs import tokenizer_json
from blotter.sources.files import stored


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without letters, and longer ones in no language that the labelled documents teach, go;
    documents without a language get the predicted one."""
    return language_id.drop_undetermined(docs, language_id.fit_language_model(docs))


def drop_copied_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Runs of lines that an earlier document has go, and so do texts that are nothing else."""
    cleaned = line_dedup.drop_repeated_lines(docs).where("n_removed = 0 or text != ''")
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return similarity_join.one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What is left is packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("language identification", drop_unknown_languages),
    ("line deduplication", drop_copied_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's table is kept in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
