"""Find benchmark items inside long documents by size-partitioned MinHash containment search.

An item is far smaller than the documents, so a document's own MinHash says nothing about it.  Items are
therefore partitioned by size, and each partition is compared with stretches of the document that are as
long as its largest item: item and stretch are then about the same set if the item stands there, and agree
in the minimum of one of the hash orders almost surely.  Every candidate is verified by counting the
item's word shingles in the document exactly.

A stretch whose minimum equals an item's must hold that very shingle.  So only places where a document
has one of the few shingles that are an item's minimum need a closer look.

Documents are read once per block of items and never shuffled.  A block is bounded in bytes, and is what
the tasks get as a broadcast; a larger benchmark takes more blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta

CONTAINMENT = 0.8
HASH_ORDERS = 16
SIZE_STEP = 1.25
BLOCK_SHINGLES = 2_000_000
LEAK_TYPE = "array<struct<item_id: long, n_shingles: long, n_found: long>>"

_orders = np.random.default_rng(11).integers(0, 1 << 63, HASH_ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """The items of one block: their shingle sets, and which shingle is the minimum of which item."""

    def __init__(self, ids: list[int | None], texts: list[str | None], containment: float = CONTAINMENT) -> None:
        self.containment = containment
        self.ids: list[int | None] = []
        self.sets: list[np.ndarray] = []
        self.widths: list[int] = []
        found = []  # (shingle, hash order, item)
        for block in ta.blocks(pa.array(texts, pa.string())):
            hashes, owner = _shingles(block)
            edges = np.searchsorted(owner, np.arange(block.count + 1))
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                if a == b:
                    continue  # no words: nothing to find
                distinct = np.unique(hashes[a:b])
                size_class = int(np.ceil(np.log(b - a) / np.log(SIZE_STEP) - 1e-9))
                found += [(distinct[(distinct * o).argmin()], k, len(self.ids)) for k, o in enumerate(_orders)]
                self.ids.append(ids[block.first + i])
                self.sets.append(distinct)
                self.widths.append(int(SIZE_STEP**size_class + 1e-9))
        found.sort()
        self.minimum = np.array([f[0] for f in found], np.uint64)
        self.order = np.array([f[1] for f in found], int)
        self.item = np.array([f[2] for f in found], int)
        self.may_be = np.zeros(1 << 20, bool)
        self.may_be[self.minimum >> np.uint64(44)] = True

    def search(self, block: ta.Block) -> Iterator[list[dict]]:
        """The items that each text of a block contains."""
        hashes, owner = _shingles(block)
        edges = np.searchsorted(owner, np.arange(block.count + 1))
        near = np.flatnonzero(self.may_be[hashes >> np.uint64(44)])
        low = np.searchsorted(self.minimum, hashes[near], "left")
        high = np.searchsorted(self.minimum, hashes[near], "right")
        candidates: dict[int, set[int]] = {}
        for at, a, b in zip(near[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
            text = int(owner[at])
            items = candidates.setdefault(text, set())
            for entry in range(a, b):
                item = int(self.item[entry])
                if item not in items and self._is_minimum(hashes, at, edges[text], edges[text + 1], entry):
                    items.add(item)
        for text in range(block.count):
            leaks = []
            if items := candidates.get(text):
                inside = np.unique(hashes[edges[text] : edges[text + 1]])
                for item in sorted(items):
                    wanted = self.sets[item]
                    n = len(np.intersect1d(wanted, inside, assume_unique=True))
                    if n >= self.containment * len(wanted):
                        leaks.append({"item_id": self.ids[item], "n_shingles": len(wanted), "n_found": n})
            yield leaks

    def _is_minimum(self, hashes: np.ndarray, at: int, begin: int, end: int, entry: int) -> bool:
        """Whether some stretch of the item's width has its minimum, in that entry's order, at this place."""
        width, order = self.widths[self.item[entry]], _orders[self.order[entry]]
        begin, end = max(begin, at - width + 1), min(end, at + width)
        ranks = hashes[begin:end] * order
        smaller = np.flatnonzero(ranks < ranks[at - begin]) + begin
        i = np.searchsorted(smaller, at)
        left = smaller[i - 1] + 1 if i else begin
        right = smaller[i] if i < len(smaller) else end
        return right - left >= min(width, end - begin)


def _shingles(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    block = block.folded()
    starts, ends = block.words()
    return ta.shingles(block.span_hashes(starts, ends), block.owner(starts), block.count)


def item_blocks(rows: Iterable[tuple], containment: float) -> Iterator[ItemIndex]:
    """Indexes over all items, none of which holds much more than ``BLOCK_SHINGLES`` shingles."""
    ids, texts, size = [], [], 0
    for item_id, text in rows:
        ids.append(item_id)
        texts.append(text)
        size += len(text or "") // 4
        if size > BLOCK_SHINGLES:
            yield ItemIndex(ids, texts, containment)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemIndex(ids, texts, containment)


def _search_with(shared: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(LEAK_TYPE)
    def search(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string(), from_pandas=True)
        return pd.Series([leaks for block in ta.blocks(column) for leaks in shared.value.search(block)], dtype=object)

    return search


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", leaks_column: str = "leaks",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Add an array of the benchmark items (``item_id``, ``text``) that each document contains.

    An item counts as contained when the document has at least that share of its distinct five-word
    shingles, A-Z in either case.  An item of fewer words is found only in a document that consists of it.
    Items and documents that are null or have no words match nothing, and repeated ones are each reported.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    text = F.col(text_column).cast("string")
    found = []
    for index in item_blocks(items, containment):
        found.append(_search_with(spark.sparkContext.broadcast(index))(text))
    return documents.withColumn(leaks_column, F.concat(*found) if found else F.array().cast(LEAK_TYPE))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it, with the share found."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_leaks(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks")).withColumn("containment", F.col("n_found") / F.col("n_shingles"))
