"""Prepare a corpus for training: keep known languages, drop repeats and benchmark text, pack the rest.

Each stage takes what the one before it kept, as a table with the columns of ``documents``; the last one
returns packed sequences.  ``run`` writes every stage's result to shared storage before the next reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.decontamination import find_leaks
from vitals.llm.language_id import UNKNOWN, identify, train_on_sample
from vitals.llm.line_dedup import drop_shared_lines
from vitals.llm.packing import pack
from vitals.llm.scratch import written
from vitals.llm.similar_documents import drop_similar


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach.

    Without labelled documents, every document that has a letter stays.  Null and empty texts go.
    """
    model = train_on_sample(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model, columns=("__lang", "__score", "__close"))
    return found.where(F.col("__lang") != UNKNOWN).select(docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand in many documents, and documents of which nothing else is left."""
    left = drop_shared_lines(docs).where((F.col("n_dropped") == 0) | (F.length(F.trim("text")) > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs).select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out documents that contain an item of the benchmark."""
    found = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), leaks_column="__leaks")
    return found.where(F.size("__leaks") == 0).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("ids")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_lines),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
