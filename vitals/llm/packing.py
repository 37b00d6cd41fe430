"""Pack examples into training sequences under limits on tokens, segments and loss-bearing tokens at once.

This is vector bin packing: an example is a vector of what it takes up, a sequence a vector of what it
still has room for.  A sequence is filled by taking, from a pool of waiting examples, the one that fits
whose vector has the largest dot product with the free room, both as shares of the limits.  When none
fits any more, the best one is cut to fill the sequence.  So sequences are full, except where another
limit than tokens is reached first or the examples run out; those are cut to lengths that are powers of
two, which models take without padding.

Each task packs the rows of its own partition.  Nothing is shuffled, and memory holds one pool.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.tokens import encoder, release_memory

END_ID = 1
POOL = 256
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"
PIECE_COLUMNS = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Example:
    """The part of a document that starts at ``start``; ids before ``no_loss`` carry no loss."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    no_loss: int

    def loss(self, length: int) -> int:
        return max(0, length - max(0, self.no_loss - self.start))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """How many of the next ids keep to both limits."""
        return min(tokens, len(self.ids) - self.start, max(0, self.no_loss - self.start) + loss_tokens)


class Packer:
    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.next_sequence = limits, first_sequence
        self.scale = 1 / np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pool: list[Example] = []
        self.sizes = np.zeros((0, 3))

    def _size(self, e: Example) -> tuple[int, int, int]:
        n = len(e.ids) - e.start
        return n, 1, e.loss(n)

    def add(self, e: Example) -> Iterator[tuple]:
        """Take in one example; yields the pieces of the sequences that this completes."""
        self.pool.append(e)
        if len(self.pool) >= POOL:
            self.sizes = np.array([self._size(x) for x in self.pool], float)
            while len(self.pool) > POOL // 2:
                yield from self._sequence()

    def finish(self) -> Iterator[tuple]:
        self.sizes = np.array([self._size(x) for x in self.pool], float).reshape(-1, 3)
        while self.pool:
            yield from self._sequence()

    def _take(self, i: int, length: int, room: np.ndarray) -> tuple[Example, int, int]:
        """Put the next ids of a waiting example into the sequence."""
        e = self.pool[i]
        room -= (length, 1, e.loss(length))
        part = (e, e.start, length)
        rest = Example(e.doc_id, e.ids, e.start + length, e.no_loss)
        if rest.start < len(e.ids):
            self.pool[i], self.sizes[i] = rest, self._size(rest)
        else:
            self.pool[i], self.sizes[i] = self.pool[-1], self.sizes[-1]
            self.pool.pop()
            self.sizes = self.sizes[:-1]
        return part

    def _sequence(self) -> Iterator[tuple]:
        room = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        parts = []
        while self.pool and room[0] and room[1]:
            score = self.sizes @ (self.scale * self.scale * room)
            fits = (self.sizes <= room).all(axis=1)
            best = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
            length = self.pool[best].longest(int(room[0]), int(room[2]))
            if not length:
                break
            parts.append(self._take(best, length, room))
        total = self.limits.tokens - int(room[0])
        while total:
            size = total if total == self.limits.tokens else 1 << (total.bit_length() - 1)
            total -= size
            at = 0
            while at < size:
                e, start, length = parts.pop(0)
                now = min(length, size - at)
                if now < length:
                    parts.insert(0, (e, start + now, length - now))
                loss = max(0, now - max(0, e.no_loss - start))
                ids = e.ids[start : start + now].tobytes()
                yield e.doc_id, start, now, ids, len(e.ids), loss, self.next_sequence, at
                at += now
            self.next_sequence += 1


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Pack all documents; one row per piece, and every id of every document lies in exactly one piece.

    ``prompt_column`` names text that comes before the document's own and carries no loss.  Each document
    ends with ``END_ID``, which is all that a null or empty text has.  Repeated documents are packed as
    often as they stand there; a null document number stays null; an empty table gives no rows.
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    prompt = F.col(prompt_column).cast("string") if prompt_column else F.lit(None).cast("string")
    columns = [F.col(id_column).cast("long"), F.col(text_column).cast("string"), prompt.alias("prompt")]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() << 36)
        rows, size = [], 0

        def examples() -> Iterator[Iterator[tuple]]:
            for batch in batches:
                numbers, texts, prompts = batch.columns
                for doc, before, ids in zip(numbers.to_pylist(), words.encode(prompts), words.encode(texts), strict=True):
                    all_ids = np.append(np.frombuffer(before + ids, "<u4"), np.uint32(END_ID))
                    yield packer.add(Example(doc, all_ids, 0, len(before) // 4))
            yield packer.finish()

        for pieces in examples():
            for row in pieces:
                rows.append(row)
                size += len(row[3])
            if size > 4 << 20:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)
        release_memory()

    return documents.select(*columns).mapInArrow(packed, PIECE_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary() if c == "ids" else pa.int64() for c in PIECE_COLUMNS]
    columns = zip(*rows) if rows else [[] for _ in kinds]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], PIECE_COLUMNS)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of at most 2048 tokens over all documents, each piece with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )
