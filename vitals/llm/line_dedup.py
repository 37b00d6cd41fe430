"""Remove lines that many documents share, keeping each in one document.

Lines are compared by a 128-bit hash of their key.  The hashes are range-partitioned and sorted by document
and position, so that a line's first occurrence streams past before its repeats.  What comes back to the
documents is one sparse bitmap each, 64 lines to a word, with words only where something is dropped; texts
are never grouped by line.

A line that makes up more than a thousandth of all lines would fill a partition by itself.  There are fewer
than a thousand such lines, whatever the corpus.  They are found by a frequent-items sketch, counted exactly
with partial sums, and looked up in a small broadcast table instead.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.scratch import written

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
FREQUENT = 1000
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINE, DOCUMENT = ["hash", "check"], ["id", "version"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in an expression, also within other lambda functions."""
    return F.transform(F.array(value), use)[0]


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def long_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The hash, document and position of every line whose key is long enough to count."""
    text = _text(text_column)
    lines = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("position", "line")
    )
    key = F.translate(F.trim("line", F.lit(WHITE)), UPPER, LOWER)
    keys = lines.select(*DOCUMENT, "position", key.alias("key")).where(F.length("key") >= LEAST_LENGTH)
    return keys.select(F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"), *DOCUMENT, "position")


def frequent_lines(lines: DataFrame) -> DataFrame:
    """Number of documents and last document of each line that makes up over 1/FREQUENT of all lines."""
    sketch = lines.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(hash, {FREQUENT}, {FREQUENT * 20})").alias("top"))
    hashes = sketch.select("n", F.inline("top")).where(F.col("count") * FREQUENT > F.col("n")).select(F.col("item").alias("hash"))
    found = lines.join(F.broadcast(hashes), "hash")
    return (
        found.groupBy(*LINE, *DOCUMENT).agg(F.lit(1).alias("one"))
        .groupBy(*LINE).agg(F.count("*").alias("n_documents"), F.max(F.struct(*DOCUMENT)).alias("last"))
    )


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Document and position of every line that another document keeps."""
    frequent = F.broadcast(frequent_lines(lines))
    shared = lines.join(frequent, LINE).where(
        (F.col("n_documents") >= LEAST_DOCUMENTS) & (F.struct(*DOCUMENT) < F.col("last"))
    )
    newest_first = [F.col(c).desc() for c in DOCUMENT]
    same = Window.partitionBy(*LINE)
    rest = (
        lines.join(frequent, LINE, "left_anti")
        .repartitionByRange(*LINE)
        .sortWithinPartitions(*LINE, *newest_first, "position")
        .withColumn("nth", F.dense_rank().over(same.orderBy(*newest_first)))
        .withColumn("n_documents", F.max("nth").over(same))
        .where((F.col("nth") > 1) & (F.col("n_documents") >= LEAST_DOCUMENTS))
    )
    return shared.select(*DOCUMENT, "position").unionAll(rest.select(*DOCUMENT, "position"))


def drop_bitmaps(lines: DataFrame) -> DataFrame:
    """For each document that loses lines, a map from word number to 64 bits; a set bit drops its line."""
    bit = F.expr("shiftleft(1L, position % 64)")
    words = dropped_lines(lines).groupBy(*DOCUMENT, F.expr("position div 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy(*DOCUMENT).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def _kept(text: Column, dropped: Column) -> Column:
    """The text without its dropped lines."""

    def of_words(lines: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int"))
        words = F.transform(numbers, lambda w: F.struct(F.slice(lines, w * 64 + 1, 64).alias("lines"), F.coalesce(dropped[w], F.lit(0)).cast("long").alias("bits")))
        keep = F.transform(words, lambda w: F.filter(w["lines"], lambda _, i: F.getbit(w["bits"], i) == 0))
        return F.array_join(F.flatten(keep), "\n")

    return F.when(dropped.isNull(), text).otherwise(let(F.split(text, "\n"), of_words))


def drop_shared_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Replace the text by what is left of it, and add ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z in lower case.  Keys of at least
    20 characters that stand in at least three documents stay only in the document with the largest id.
    A null text counts as one empty line.  Rows with the same id and text are one document and stay alike;
    rows with the same id and another text are different ones; a null id sorts before all others.
    """
    lines = written(long_lines(documents, id_column, text_column), "lines")
    found = drop_bitmaps(lines)
    text = _text(text_column)
    same = F.col(id_column).eqNullSafe(F.col("__drop.id")) & (F.xxhash64(text) == F.col("__drop.version"))
    joined = documents.join(found.select(F.struct("*").alias("__drop")), same, "left")
    dropped = F.col("__drop.dropped")
    n_dropped = F.aggregate(F.map_values(dropped), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return joined.withColumns({
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
        text_column: _kept(text, dropped),
    }).drop("__drop")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of what is left."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
