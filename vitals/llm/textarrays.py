"""Words, lines and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are handled in blocks of about a megabyte, so memory stays small whatever the batch holds; one
longer text makes a block of its own.  A word is a run of bytes other than space and tab to carriage
return.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACE = _random.integers(0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of a well-known hash)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Block:
    """Texts ``first`` to ``first + count`` of a batch: their bytes, and where each begins."""

    first: int
    count: int
    data: np.ndarray
    bounds: np.ndarray

    def folded(self) -> Block:
        """The same texts with A-Z in lower case."""
        return self.mapped(_FOLD)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Number within the block of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def mapped(self, table: np.ndarray) -> Block:
        """The same texts with every byte replaced as a table of 256 says."""
        return Block(self.first, self.count, table[self.data], self.bounds)

    def count_in_texts(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return self.count_in_spans(flags, self.bounds[:-1], self.bounds[1:])

    def count_in_spans(self, flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[ends] - total[starts]

    def prefix_hash(self) -> np.ndarray:
        up, _ = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * up[:-1], out=total[1:])
        return total

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
        """A hash of each byte span; equal spans hash alike wherever they stand."""
        total = self.prefix_hash() if total is None else total
        _, down = _power_tables(len(self.data) + 1)
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        inside = ~SPACE[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the pieces between newlines; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate([self.bounds[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.bounds[1:]])
        # A text's start sorts before its own breaks, and its end after them.
        text = np.concatenate([np.arange(self.count), self.owner(breaks)])
        order = np.lexsort((starts, text))
        text_end = np.concatenate([self.owner(breaks), np.arange(self.count)])
        return starts[order], ends[np.lexsort((ends, text_end))]


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    n = len(texts)
    if not n:
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(n, max(end, row + 1))
        yield Block(row, end - row, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def windows(word_hashes: np.ndarray, owner: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, number of the first word) of every run of ``size`` words that lies within one text."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += word_hashes[i : i + n] * _PLACE[i]
    whole = np.flatnonzero(owner[size - 1 :][:n] == owner[:n])
    return mix(out[whole]), whole


def shingles(word_hashes: np.ndarray, owner: np.ndarray, count: int, size: int = SHINGLE_WORDS):
    """(hash, text number) of every run of ``size`` words, in reading order.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    per_text = np.bincount(owner, minlength=count)
    first = np.cumsum(per_text) - per_text
    out, first_word = windows(word_hashes, owner, size)
    texts = owner[first_word]
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = per_text[short] > i
            extra[has] += word_hashes[first[short[has]] + i] * _PLACE[i]
        extra = mix(extra + per_text[short].astype(np.uint64))
        texts = np.concatenate([texts, short])
        out = np.concatenate([out, extra])
        order = np.argsort(texts, kind="stable")
        out, texts = out[order], texts[order]
    return out, texts


def shingle_sets(block: Block, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, in ascending order, and where each text's begin.

    Case is folded for A-Z.
    """
    block = block.folded()
    starts, ends = block.words()
    hashes, texts = shingles(block.span_hashes(starts, ends), block.owner(starts), block.count, size)
    edges = np.searchsorted(texts, np.arange(block.count + 1)).tolist()
    for begin, end in zip(edges, edges[1:]):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    hashes, texts = hashes[new], texts[new]
    return hashes, np.searchsorted(texts, np.arange(block.count + 1))
