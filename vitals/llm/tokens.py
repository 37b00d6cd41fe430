"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

The byte-pair tokenizers used here never merge across a single space that stands between two characters
that aren't white space.  So a text without other runs of spaces is encoded word by word: its words are
looked up by hash among those seen before, for many texts at once, and only new ones go to the tokenizer.
Any other text is encoded whole, and so is one with a mark that has an id of its own, like an end of text,
since such a mark also cuts the words beside it.  Both give the same ids.
"""

from __future__ import annotations

import ctypes
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vitals.llm import textarrays as ta

MAX_WORDS_KEPT = 700_000
MAX_PARTS_KEPT = 100_000
BLOCK_BYTES = 2 << 20
#: Words made of these parts are never merged across them: letters, marks and single newlines.
MARKS_IN_WORDS = r"!-&(-/:-@\[-`{-~"  # of ASCII, all but the apostrophe
PARTS = re.compile(rf"[A-Za-zÀ-ÖØ-öø-ÿ]+|[{MARKS_IN_WORDS}]+|\n")
PLAIN = re.compile(rf"(?:[A-Za-zÀ-ÖØ-öø-ÿ{MARKS_IN_WORDS}]|\n(?!\n))+")

#: Bytes that may begin white space; a space before one of them can be part of a longer run.
_MAY_BE_WHITE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_loaded: dict[str, WordEncoder] = {}
#: The C library keeps freed memory for later use unless it is told to return it; not every library can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.before = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]  # what stands for the space
        self.parts: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        # The words seen so far: their hashes in ascending order, and where the ids of each stand.
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode_text(self, text: str) -> bytes:
        return pack_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        """The ids of a word part, which has a space before it or not."""
        if part not in self.parts:
            if len(self.parts) > MAX_PARTS_KEPT:
                self.parts.clear()
            word = part.removeprefix(" ")
            if word.isascii() and word.isalpha():
                # Such a word is ready for the merges, so the steps before them can be left out.
                ready = (self.before if word != part else "") + (word.lower() if self.lower else word)
                self.parts[part] = pack_ids([t.id for t in self.tokenizer.model.tokenize(ready)])
            else:
                self.parts[part] = self.encode_text(part)
        return self.parts[part]

    def _word(self, word: str, space: str) -> bytes:
        if not PLAIN.fullmatch(word) or word[0] == "\n":
            return self.encode_text(space + word)
        first, *rest = PARTS.findall(word)
        return self._part(space + first) + b"".join([self._part(p) for p in rest])

    def _learn(self, hashes: np.ndarray, words: list[str], after_space: list[bool]) -> None:
        found = [self._word(w, " " if s else "") for w, s in zip(words, after_space, strict=True)]
        length = np.array([len(f) // 4 for f in found], np.int64)
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        for block in ta.blocks(texts, BLOCK_BYTES):
            yield from self._encode_block(block)

    def _encode_block(self, block: ta.Block) -> Iterator[bytes]:
        data, bounds = block.data, block.bounds
        space = data == 0x20
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        following = np.append(data[1:], 0)
        odd = np.flatnonzero(space & (_MAY_BE_WHITE[following] | edge[1:]))
        whole = np.zeros(block.count, bool)
        whole[block.owner(odd)] = True
        raw = data.tobytes()
        for mark in self.marks:
            at = raw.find(mark)
            while at >= 0:
                whole[block.owner(at)] = True
                at = raw.find(mark, at + len(mark))

        first, last = ~space, ~space
        first[1:] &= space[:-1] | edge[1:-1]
        last[:-1] &= space[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        owner = block.owner(starts)
        keep = ~whole[owner]
        starts, ends, owner = starts[keep], ends[keep], owner[keep]
        after_space = starts > bounds[owner]
        hashes = block.span_hashes(starts, ends) ^ after_space.astype(np.uint64)

        distinct, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_WORDS_KEPT:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(at, len(self.hashes) - 1)] != distinct
        if new.any():
            show = example[new]
            words = [raw[a:b].decode() for a, b in zip(starts[show].tolist(), ends[show].tolist())]
            self._learn(distinct[new], words, after_space[show].tolist())
            at = np.searchsorted(self.hashes, distinct)
        length = self.length[at][number]
        until = np.cumsum(length)
        ids = self.ids[np.arange(until[-1] if len(until) else 0) + np.repeat(self.begin[at][number] - until + length, length)]
        cuts = np.append(0, until)[np.searchsorted(owner, np.arange(block.count + 1))].tolist()
        for i in range(block.count):
            if whole[i]:
                yield self.encode_text(data[bounds[i] : bounds[i + 1]].tobytes().decode())
            else:
                yield ids[cuts[i] : cuts[i + 1]].tobytes()


def encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, loaded once per worker process."""
    if path not in _loaded:
        _loaded[path] = WordEncoder(path)
    return _loaded[path]


def release_memory() -> None:
    """Give freed memory back to the system when a task ends, since idle worker processes live on.

    What the encoders have learned stays: it is bounded, and the next task would have to learn it again.
    """
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)
