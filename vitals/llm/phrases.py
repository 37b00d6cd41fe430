"""Phrases whose words belong together, counted by hash first and by text afterwards.

A phrase can only be frequent if all phrases within it are.  So phrases are counted from short to long, and a
longer one is only looked at where its parts proved frequent in all texts of the language.  These passes send
hashes with counts, summed up within a portion of text first, so what they shuffle grows with the text and never
with the number of languages or tasks.

The frequent phrases of each pass are kept as a bitmap of fixed size, so a task never holds more than that; what
passes it by mistake is counted like the others and dropped by the limit.  A last pass counts the texts of the
phrases that are left.

The score of a phrase compares its count with what its parts would give by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta
from vitals.llm.bitmaps import bitmap, may_hold
from vitals.llm.scratch import written

LONGEST = 5
LEAST_COUNT = 100
KEPT_PER_LANGUAGE = 2000
UNKNOWN = "und"
#: Text whose phrases are counted together in a task, which takes up to 200 MB of memory.
PORTION_BYTES = 8 << 20
#: The longest phrases that each pass counts; the next pass builds on what it finds frequent.
PASSES = (2, 3, LONGEST)
#: Parts in which the phrases of one language are ranked before the best of each meet.
RANKING_PARTS = 64

_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[0x41:0x5B] += 0x20
_TO_SPACE[0x09] = 0x20
_TO_SPACE[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A


def _pieces(block: ta.Block) -> ta.Block:
    """The texts in lower case, with one space between words and a newline wherever a piece ends."""
    data = _TO_SPACE[block.data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    keep[block.bounds[:-1][block.bounds[:-1] < len(data)]] = True
    at = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=at[1:])
    return ta.Block(block.first, block.count, data[keep], at[block.bounds])


def _words(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, text numbers and piece numbers of all words of a block made by ``_pieces``."""
    starts, ends = block.words()
    owner = block.owner(starts)
    breaks = np.flatnonzero(block.data == 0x0A)
    return starts, ends, owner, np.searchsorted(breaks, starts) + owner


def grow(
    words: np.ndarray, piece: np.ndarray, salt: np.ndarray, frequent: list[np.ndarray], longest: int = LONGEST
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, first word, hash) of all phrases that may be frequent, from one word to ``longest``.

    ``frequent`` holds a bitmap for each size that was counted before; larger sizes are taken as they come.  A
    longer phrase is only tried where both of its parts that lack one word at an end were accepted.
    """
    first, total = np.arange(len(words)), np.zeros(len(words), np.uint64)
    for size in range(1, longest + 1):
        total = total + words[first + size - 1] * ta._PLACE[size - 1]
        hashes = ta.mix(total) ^ salt[first]
        if size <= len(frequent):
            accepted = may_hold(frequent[size - 1], hashes)
            first, total, hashes = first[accepted], total[accepted], hashes[accepted]
        yield size, first, hashes
        alive = np.zeros(len(words) + 1, bool)
        alive[first] = True
        longer = alive[first + 1]
        longer[longer] = piece[first[longer] + size] == piece[first[longer]]
        first, total = first[longer], total[longer]


def _language_hash(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _languages(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct languages of a batch, their hashes, and the number of each row's language."""
    names = column.dictionary_encode()
    return names.dictionary, np.array([_language_hash(n) for n in names.dictionary.to_pylist()], np.uint64), names.indices.to_numpy()


def _portions(batches: Iterator[pa.RecordBatch], portion_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Hashes, piece numbers and language hashes of all words, for about ``portion_bytes`` of text at a time."""
    gathered, size, before = [], 0, 0
    for batch in batches:
        _, salts, language = _languages(batch.column(0))
        for block in ta.blocks(batch.column(1)):
            block = _pieces(block)
            starts, ends, owner, piece = _words(block)
            gathered.append((block.span_hashes(starts, ends), piece + before, salts[language[block.first + owner]]))
            before += len(block.data) + block.count + 1
            size += len(block.data)
            if size >= portion_bytes:
                yield tuple(map(np.concatenate, zip(*gathered)))
                gathered, size = [], 0
    if gathered:
        yield tuple(map(np.concatenate, zip(*gathered)))


def frequent_hashes(
    texts: DataFrame, frequent: list[np.ndarray], longest: int, least: int, portion_bytes: int = PORTION_BYTES
) -> DataFrame:
    """Hashes of the phrases found at least ``least`` times in their language, up to ``longest`` words.

    ``frequent`` holds the bitmaps of the shorter phrases, which aren't counted again.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, piece, salt in _portions(batches, portion_bytes):
            for size, _, hashes in grow(words, piece, salt, shared.value, longest):
                if size > len(shared.value):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    counts = texts.select("lang", "text").mapInArrow(counted, "hash long, n long")
    return counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash")


def candidates(texts: DataFrame, least: int = LEAST_COUNT, portion_bytes: int = PORTION_BYTES) -> list[np.ndarray]:
    """For each size of phrase, a bitmap of the frequent ones, for texts with ``lang``."""
    frequent: list[np.ndarray] = []
    for longest in PASSES:
        found = bitmap(written(frequent_hashes(texts, frequent, longest, least, portion_bytes), "frequent"))
        frequent += [found] * (longest - len(frequent))
    return frequent


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end, as texts."""
    length = ends - starts
    until = np.concatenate([[0], np.cumsum(length)])
    inside = np.arange(until[-1]) + np.repeat(starts - until[:-1], length)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(until.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def count_phrases(texts: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) of every phrase in the bitmap of its size; the empty phrase counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, salts, language = _languages(batch.column(0))
            for block in ta.blocks(batch.column(1)):
                block = _pieces(block)
                starts, ends, owner, piece = _words(block)
                spoken = language[block.first + owner]
                totals = np.bincount(spoken, minlength=len(salts))
                phrases, languages, counts = [pa.array([""] * len(salts))], [np.arange(len(salts))], [totals]
                for size, first, hashes in grow(block.span_hashes(starts, ends), piece, salts[spoken], shared.value):
                    _, example, n = np.unique(hashes, return_index=True, return_counts=True)
                    first = first[example]
                    phrases.append(_spans(block.data, starts[first], ends[first + size - 1]))
                    languages.append(spoken[first])
                    counts.append(n)
                yield pa.record_batch(
                    [names.take(pa.array(np.concatenate(languages))), pa.concat_arrays(phrases), pa.array(np.concatenate(counts))],
                    ["lang", "phrase", "n"],
                )

    counts = texts.select("lang", "text").mapInArrow(counted, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _part(words: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def scored(frequent: DataFrame) -> DataFrame:
    """Every phrase of two or more words with its lowest-scoring cut: ``a``, ``l``, ``r`` and ``score``.

    ``frequent`` holds the counts of all frequent phrases (``lang``, ``phrase``, ``n``), single words included,
    and of all words under the empty phrase.
    """
    words = F.split("phrase", " ")
    long = frequent.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    left = frequent.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    totals = frequent.where("phrase = ''").select("lang", F.col("n").alias("total"))
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(cast(a as decimal(18,0)) * 1000 * cast(total as decimal(16,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return (
        cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def inside_longer(frequent: DataFrame) -> DataFrame:
    """Phrases of two or more words within longer frequent ones, with the greatest count of those."""
    words = F.split("phrase", " ")
    longer = frequent.where("phrase like '% % %'").select("lang", "n", words.alias("words"))
    sizes = longer.select("*", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    parts = sizes.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("first"))
    return parts.groupBy("lang", _part(F.col("words"), F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer"))


def mine(
    documents: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = LEAST_COUNT,
    shard_bytes: int = PORTION_BYTES,
) -> DataFrame:
    """All phrases of 2 to 5 words found at least ``least`` times in their language, with counts and score.

    Words are compared with A-Z in lower case and never joined across punctuation or lines.  A null language
    is ``und``, and a null text is empty.  Repeated rows count each time.  A phrase that never occurs outside
    of a longer one is left out.  An empty table, or one without frequent phrases, gives no rows.  ``shard_bytes``
    is how much text a task counts at a time.
    """
    texts = documents.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    frequent = written(count_phrases(texts, candidates(texts, least, shard_bytes)).where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")
    return (
        scored(frequent).join(inside_longer(frequent), ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")
    )


def best(phrases: DataFrame, kept: int = KEPT_PER_LANGUAGE) -> DataFrame:
    """The highest-scoring phrases of each language with their ``rank``; ties go by count, then by text."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    near = phrases.withColumn("part", part)
    near = near.withColumn("nth", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("nth") <= kept)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= kept).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in the documents."""
    return best(mine(spark.read.parquet(f"{root}/documents.parquet")))
