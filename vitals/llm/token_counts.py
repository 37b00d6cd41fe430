"""Token counts of texts, from a cache that is shared by all runs.

Counting costs far more than hashing.  So each text is known by the digest of its content, and the cache maps
digests to counts, in one folder per tokenizer version (the digest of the tokenizer's file).  A run joins its
digests to the cache, encodes every content that is missing once, and appends it.  Another run over the same
texts, or over copies of them, encodes nothing.

Only digests are shuffled to find out what is missing.  Texts travel when they must be encoded, one copy of
each content and task.  The cache only grows; if two runs add the same content at the same time, it is stored
twice with the same count, and read once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.bitmaps import bitmap, may_hold
from vitals.llm.scratch import new_folder, written
from vitals.llm.tokens import encoder, release_memory

CACHE_COLUMNS = "content binary, n_tokens long"
TOKEN_LIMIT = 512
#: Contents that make up more than 1/FREQUENT of all rows are joined apart; there are fewer than FREQUENT.
FREQUENT = 1000


def tokenizer_version(path: str) -> str:
    """The digest of a tokenizer's file, so that counts of different tokenizers never mix."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def cached_counts(spark: SparkSession, cache: str, tokenizer_path: str) -> DataFrame:
    """All stored counts of one tokenizer, one row per content digest."""
    folder = f"{cache}/tokenizer={tokenizer_version(tokenizer_path)}"
    try:
        stored = spark.read.schema(CACHE_COLUMNS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE_COLUMNS)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def _first_bits(content: Column) -> Column:
    """The first 60 bits of a digest as a number."""
    return F.conv(F.substring(F.hex(content), 1, 15), 16, 10).cast("long")


def _encode_missing(texts: DataFrame, missing: DataFrame, cache: str, tokenizer_path: str) -> None:
    """Count the tokens of every content in ``missing`` once and append the counts to the cache."""
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap(missing.select(_first_bits(F.col("content")).alias("hash"))))

    @F.pandas_udf("boolean")
    def may_be_missing(hashes):
        import pandas as pd

        return pd.Series(may_hold(wanted.value, hashes.to_numpy().astype(np.uint64)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for batch in batches:
            counts = [len(ids) // 4 for ids in words.encode(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64())], ["content", "n_tokens"])
        release_memory()

    (
        texts.where(may_be_missing(_first_bits(F.col("content"))))
        .groupBy("content").agg(F.first("text").alias("text"))
        .join(missing, "content", "left_semi")
        .select("content", "text")
        .mapInArrow(counted, CACHE_COLUMNS)
        .write.mode("append").parquet(f"{cache}/tokenizer={tokenizer_version(tokenizer_path)}")
    )
    wanted.destroy()


def count_tokens(
    documents: DataFrame, cache: str, tokenizer_path: str, keep: tuple[str, ...] = ("doc_id",), text_column: str = "text",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """The ``keep`` columns of every row with ``n_bytes`` and ``n_tokens`` of its whole text.

    A null text counts as empty.  ``normalise`` may map texts to a common form before they are hashed and
    encoded, for tokenizers that don't tell such texts apart.  Repeated rows stay.  An empty table gives an
    empty result and adds nothing to the cache.  Columns of the input beside ``keep`` and the text are ignored.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    content = F.unhex(F.sha2(normalise(text) if normalise else text, 256))
    rows = written(
        documents.select(
            F.struct(*keep).alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content")
        ),
        "digests",
    )
    copies = rows.groupBy("content").agg(F.count("*").alias("n"))
    missing = written(copies.select("content").join(cached_counts(spark, cache, tokenizer_path), "content", "left_anti"), "missing")
    if not missing.isEmpty():
        texts = documents.select(content.alias("content"), (normalise(text) if normalise else text).alias("text"))
        _encode_missing(texts, missing, cache, tokenizer_path)

    known = cached_counts(spark, cache, tokenizer_path)
    frequent = copies.where(F.col("n") > rows.count() / FREQUENT).join(known, "content").select(
        "content", F.col("n_tokens").alias("n_frequent")
    )
    split = rows.join(F.broadcast(frequent), "content", "left")
    counted = split.where("n_frequent is not null").withColumnRenamed("n_frequent", "n_tokens").unionByName(
        split.where("n_frequent is null").drop("n_frequent").join(known, "content")
    )
    return counted.select(*[F.col(f"row.{name}").alias(name) for name in keep], "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, root: str, cache: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the token limit.

    ``cache`` is the folder of the shared cache; without it, a new one is made in the shared scratch folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    counts = count_tokens(documents, cache or new_folder(spark, "token-counts"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
