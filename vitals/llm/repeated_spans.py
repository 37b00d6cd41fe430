"""Remove byte spans that already stand in an earlier document, keeping the first copy.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id.  In terms
of a suffix array: a suffix whose longest previous factor, the longest match with an earlier document, has
50 bytes or more removes what it covers.  The suffixes of a whole corpus are too many to sort, so only those
that can have such a match are:

1. Every string of 50 bytes has an anchor, the 16 bytes in it with the lowest hash.  Equal strings have equal
   anchors, so a match needs an anchor that two documents share.  Anchors are matched by hash, and so are
   whole lines, which settles most of what copies have in common.
2. Around shared anchors, outside of settled lines, the suffixes are brought together by anchor and sorted to
   a depth of 50 bytes and then by document.  Where suffixes agree that far, the previous smaller document in
   this order, if there is one, holds the earlier match.

Both steps first settle what texts that are read together have in common.  Of what they share, only the
copies that others may need go on, so a string that a large part of the corpus has doesn't fill one task.
Where a common passage begins or ends, many different strings have the same anchor.  Those around frequent
anchors are dealt out one by one instead of by anchor, as hashes of 128 bits.

The bytes decide about all other suffixes, and 64-bit hashes about whole lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta
from vitals.llm.scratch import written
from vitals.llm.similar_documents import starts_of, whole_groups

MATCH_BYTES = 50
ANCHOR_BYTES = 16
REACH = MATCH_BYTES - ANCHOR_BYTES  # how far a match can start before its anchor
#: Anchors that ``OFTEN`` of so many documents have are frequent.
DOCUMENTS_SAMPLED, OFTEN = 5000, 10
SUFFIXES_HASHED_AT_ONCE = 250_000


def planes(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes together, then all second ones, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: list[bytes], kind: str) -> np.ndarray:
    """The numbers of several byte strings made by ``planes``."""
    size = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(d, np.uint8).reshape(size, -1).T).view(kind).ravel() for d in data]
    return np.concatenate([*parts, np.zeros(0, kind)])


def anchors(block: ta.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place and hash of each anchor, with the first start of a match that it stands for, and their number."""
    n = len(block.data)
    if n < MATCH_BYTES:
        return tuple(np.zeros(0, k) for k in (np.int64, np.uint64, np.int64, np.int64))
    at = np.arange(n - ANCHOR_BYTES + 1)
    hashes = block.span_hashes(at, at + ANCHOR_BYTES)
    # The place in the lower half makes the first of equal hashes the lowest.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, wanted = 1, REACH + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    place = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(place), bool)
    for end in block.bounds[1:-1].tolist():
        inside[max(0, end - MATCH_BYTES + 1) : end] = False
    start = np.flatnonzero(inside)
    place = place[start]
    runs = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)])) if len(place) else start
    count = np.diff(np.append(runs, len(place)))
    return place[runs], hashes[place[runs]], start[runs], count


def _ends_of_runs(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest document that have each hash."""
    order = np.lexsort((ids, hashes))
    runs = starts_of(hashes[order])
    length = np.diff(runs)
    first, last = np.empty_like(ids), np.empty_like(ids)
    first[order] = np.repeat(ids[order[runs[:-1]]], length)
    last[order] = np.repeat(ids[order[runs[1:] - 1]], length)
    return first, last


def _marks(n_buckets: int):
    """Anchors and long lines of all documents, dealt out by hash.

    Those that the documents of a batch already show to be shared have a negative size and go anywhere.  The
    smallest and largest document with an anchor, and the smallest with a line, are all that others need.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for block in ta.blocks(batch.column(1)):
                place, hashes, _, _ = anchors(block)
                place, first = np.unique(place, return_index=True)
                starts, ends = block.lines()
                long = ends - starts >= MATCH_BYTES
                starts, ends = starts[long], ends[long]
                position = np.concatenate([place, starts])
                owner = block.owner(position)
                found.append((
                    np.concatenate([hashes[first], block.span_hashes(starts, ends)]), ids[block.first + owner],
                    (position - block.bounds[owner]).astype(np.int32),
                    np.concatenate([np.zeros(len(place), np.int32), (ends - starts).astype(np.int32)]),
                ))
            if not found:
                continue
            columns = [np.concatenate(c) for c in zip(*found)]
            hashes, own, _, size = columns
            first, last = _ends_of_runs(hashes, own)
            settled = (own > first) & ((size > 0) | (own < last))
            columns[3] = np.where(settled, -1 - size, size)
            bucket = (np.where(settled, ta.mix(own.astype(np.uint64)), hashes) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            runs = starts_of(bucket[order])
            rows = [(int(bucket[order[a]]), *(planes(c[order[a:b]]) for c in columns)) for a, b in zip(runs, runs[1:])]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "hash", "id", "position", "size"])

    return marks


def _shared(n_buckets: int):
    """Anchors that two documents share and lines that an earlier one has, dealt out by document."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            kinds = {"hash": "<u8", "id": "<i8", "position": "<i4", "size": "<i4"}
            hashes, ids, position, size = (from_planes(table.column(c).to_pylist(), k) for c, k in kinds.items())
            settled = size < 0
            size = np.where(settled, -1 - size, size)
            first, last = _ends_of_runs(hashes, ids)
            keep = settled | np.where(size > 0, ids > first, first != last)
            columns = [c[keep] for c in (hashes, ids, position, size)]
            bucket = (ta.mix(columns[1].astype(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            runs = starts_of(bucket[order])
            rows = [(int(bucket[order[a]]), *(planes(c[order[a:b]]) for c in columns)) for a, b in zip(runs, runs[1:])]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", *kinds])

    return shared


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "bucket"):
        hashes, ids, position, size = (
            from_planes(table.column(c).to_pylist(), k) for c, k in (("hash", "<u8"), ("id", "<i8"), ("position", "<i4"), ("size", "<i4"))
        )
        order = np.lexsort((position, ids))
        ids, lines = ids[order], size[order] > 0
        runs = starts_of(ids)
        rows = []
        for a, b in zip(runs, runs[1:]):
            own, line = order[a:b], lines[a:b]
            rows.append((int(ids[a]), position[own[~line]].tobytes(), position[own[line]].tobytes(), size[own[line]].tobytes(), hashes[own[line]].tobytes()))
        yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["id", "anchors", "lines", "sizes", "hashes"])


def _open_suffixes(block: ta.Block, known: list[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Settled lines of a block, and its shared anchors around which they leave anything open.

    ``known`` has the places of shared anchors, and places, sizes and hashes of lines, for each text.
    Returns text number, first start, number of starts (or minus the size of a line) and anchor hash.
    """
    n = len(block.data)
    size_of = np.diff(block.bounds)
    shared = np.zeros(n + 1, bool)
    shared[np.concatenate([block.bounds[i] + k[0][k[0] < size_of[i]] for i, k in enumerate(known)])] = True
    owner = np.repeat(np.arange(block.count), [len(k[1]) for k in known])
    start, size = (np.concatenate([k[j] for k in known]).astype(np.int64) for j in (1, 2))
    hashes = np.concatenate([k[3] for k in known])
    fits = start + size <= size_of[owner]
    start, size, owner, hashes = (start + block.bounds[owner])[fits], size[fits], owner[fits], hashes[fits]
    # Rows with the same id may have another text.
    same = block.span_hashes(start, start + size) == hashes
    start, size, owner = start[same], size[same], owner[same]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, start + size, -1)
    left = np.concatenate([[0], np.cumsum(np.cumsum(steps)[:-1] == 0)])

    place, anchor, first, count = anchors(block)
    keep = shared[place] & (left[first + count - 1 + MATCH_BYTES] > left[first])
    return (
        np.concatenate([owner, block.owner(first[keep])]), np.concatenate([start, first[keep]]),
        np.concatenate([-size, count[keep]]), np.concatenate([np.zeros(len(start), np.uint64), anchor[keep]]),
    )


def _frequent_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that many documents have.  They only decide where strings meet: results don't depend on them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(0)):
                place, hashes, _, _ = anchors(block)
                own = np.unique(np.stack([hashes, block.owner(place).astype(np.uint64)]), axis=1)[0]
                found, n = np.unique(own, return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    some = texts.select("text").sample(min(1.0, DOCUMENTS_SAMPLED / max(1, texts.count())), 1)
    found = some.mapInArrow(counted, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= OFTEN).select("anchor").toArrow().column(0).to_numpy().view(np.uint64)


def _settle_in_block(
    block: ta.Block, ids: np.ndarray, frequent: np.ndarray,
    owner: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Turn starts of matches with an earlier text of the same block into settled spans.

    Of equal strings only those of the smallest document are left open, which is all that other blocks need.
    Each open string at a frequent anchor becomes a piece of its own, with a count of 0 and its own hash in place of
    the anchor's.
    """
    often = (count > 0) & np.isin(anchor, frequent)
    near = (count > 0) & ta.repeated(anchor) | often
    pieces = np.flatnonzero(near)
    length = count[pieces]
    piece = np.repeat(pieces, length)
    start = first[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(length) - length, length)
    found = earlier_matches(ids[owner[piece]], start, block.data)
    alone = often[piece] & ~found
    new = np.ones(len(piece), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (found[1:] != found[:-1]) | alone[1:]
    runs = np.flatnonzero(new)
    length = np.diff(np.append(runs, len(piece)))
    piece, start, found, alone, rest = piece[runs], start[runs], found[runs], alone[runs], ~near
    size = np.where(found, 1 - length - MATCH_BYTES, np.where(alone, 0, length))
    meet = anchor[piece]
    meet[alone] = block.span_hashes(start[alone], start[alone] + MATCH_BYTES)
    return (
        np.concatenate([owner[rest], owner[piece]]), np.concatenate([first[rest], start]),
        np.concatenate([count[rest], size]),
        np.concatenate([anchor[rest], meet]),
    )


def _suffixes(n_buckets: int, frequent: Broadcast):
    """Settled lines as spans, and what surrounds the shared anchors that they leave open, dealt out by anchor."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column("id").to_numpy(), batch.column("version").to_numpy()
            known = [(batch.column(c), k) for c, k in (("anchors", "<i4"), ("lines", "<i4"), ("sizes", "<i4"), ("hashes", "<u8"))]
            for block in ta.blocks(batch.column("text")):
                rows = range(block.first, block.first + block.count)
                owner, first, count, anchor = _open_suffixes(block, [[np.frombuffer(c[i].as_py(), k) for c, k in known] for i in rows])
                owner, first, count, anchor = _settle_in_block(block, ids[block.first :], frequent.value, owner, first, count, anchor)
                # Settled lines need no company, so any bucket does.
                bucket = (np.where(count < 0, ta.mix(owner.astype(np.uint64)), anchor) % np.uint64(n_buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                owner, first, count, anchor, bucket = owner[order], first[order], count[order], anchor[order], bucket[order]
                length = np.where(count > 0, count - 1 + MATCH_BYTES, 0)
                ends = np.cumsum(length)
                parts = block.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + length, length)]
                columns = [ids[block.first + owner], versions[block.first + owner], (first - block.bounds[owner]).astype("<i4"), count.astype("<i4")]
                alone = count == 0
                strings = np.stack([anchor[alone], _hashes_of_starts(block.data, first[alone])], axis=1)
                nth = np.append(0, np.cumsum(alone))
                ends, runs = np.append(0, ends), starts_of(bucket)
                rows = [
                    (int(bucket[a]), *(planes(c[a:b]) for c in columns), parts[ends[a] : ends[b]].tobytes(), strings[nth[a] : nth[b]].tobytes())
                    for a, b in zip(runs, runs[1:])
                ]
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "id", "version", "first", "count", "parts", "strings"])

    return suffixes


def _keys_at(data: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """The 50 bytes from each start as numbers that sort like them."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    offsets = [*range(0, MATCH_BYTES - 8, 8), MATCH_BYTES - 8]
    return [np.ascontiguousarray(words[starts + o]).view(">u8").ravel().astype(np.uint64) for o in offsets]


def _hashes_of_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from each start, unlike the one that blocks have for spans."""
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(0, len(starts), SUFFIXES_HASHED_AT_ONCE):
        part = slice(i, i + SUFFIXES_HASHED_AT_ONCE)
        for n, key in enumerate(_keys_at(data, starts[part])):
            hashes[part] += ta.mix(key) * np.uint64(2 * n + 3) ^ np.uint64(9)
    return ta.mix(hashes)


def earlier_matches(ids: np.ndarray, starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Flags the suffixes whose first 50 bytes an earlier document has too.

    Suffixes are sorted by those bytes and then by document.  Within a run that agrees in all 50, the
    previous smaller document of a suffix exists exactly if the run begins with a smaller one.
    """
    # Most suffixes are like no other, which a hash shows without holding or sorting their bytes.
    like = np.flatnonzero(ta.repeated(_hashes_of_starts(data, starts)))
    found = np.zeros(len(starts), bool)
    if not len(like):
        return found
    keys, ids = _keys_at(data, starts[like]), ids[like]
    order = np.lexsort((ids, *reversed(keys)))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    runs = np.append(np.flatnonzero(new), len(order))
    found[like[order]] = ids[order] > np.repeat(ids[order[runs[:-1]]], np.diff(runs))
    return found


def _earlier_equals(ids: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Flags the strings, given as pairs of hashes, that an earlier document has too."""
    found = np.zeros(len(ids), bool)
    like = np.flatnonzero(ta.repeated(strings[:, 0]))
    order = like[np.lexsort((ids[like], strings[like, 1], strings[like, 0]))]
    if len(order):
        new = np.append(True, (strings[order[1:]] != strings[order[:-1]]).any(axis=1))
        runs = np.append(np.flatnonzero(new), len(order))
        found[order] = ids[order] > np.repeat(ids[order[runs[:-1]]], np.diff(runs))
    return found


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans that earlier documents hold."""
    for table in whole_groups(batches, "bucket"):
        runs = starts_of(table.column("bucket").to_numpy())
        for a, b in zip(runs, runs[1:]):
            part = table.slice(a, b - a)
            kinds = {"id": "<i8", "version": "<i8", "first": "<i4", "count": "<i4"}
            ids, versions, first, count = (from_planes(part.column(c).to_pylist(), k) for c, k in kinds.items())
            first, count = first.astype(np.int64), count.astype(np.int64)
            line = np.flatnonzero(count < 0)
            yield _spans(ids[line], versions[line], first[line], first[line] - count[line])

            alone = np.flatnonzero(count == 0)
            strings = np.frombuffer(b"".join(part.column("strings").to_pylist()), np.uint64).reshape(-1, 2)
            alone = alone[_earlier_equals(ids[alone], strings)]
            yield _spans(ids[alone], versions[alone], first[alone], first[alone] + MATCH_BYTES)

            ids, versions, first, count = (c[count > 0] for c in (ids, versions, first, count))
            data = np.frombuffer(b"".join(part.column("parts").to_pylist()), np.uint8)
            size = count - 1 + MATCH_BYTES
            piece = np.repeat(np.arange(len(first)), count)
            step = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
            found = earlier_matches(ids[piece], (np.cumsum(size) - size)[piece] + step, data)
            # Neighbouring starts in one piece make one span.
            at = np.flatnonzero(found)
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (piece[at[1:]] != piece[at[:-1]])
            begin, end = at[new], at[np.append(new[1:], True)] if len(at) else at
            owner = piece[begin]
            yield _spans(ids[owner], versions[owner], first[owner] + step[begin], first[owner] + step[end] + MATCH_BYTES)


def _spans(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], ["id", "version", "begin", "end"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans (``begin``, ``end``) of texts (``id``, ``text``) that earlier documents hold.

    Spans may overlap.  ``version`` is a hash of the text, which tells apart rows with the same id.
    """
    spark = texts.sparkSession
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = "hash binary, id binary, position binary, size binary"

    def grouped(df: DataFrame) -> DataFrame:
        return df.repartition(n, "bucket").sortWithinPartitions("bucket")

    frequent = spark.sparkContext.broadcast(_frequent_anchors(texts))
    marks = grouped(texts.mapInArrow(_marks(n), f"bucket long, {packed}"))
    shared = grouped(marks.mapInArrow(_shared(n), f"bucket long, {packed}"))
    known = written(shared.mapInArrow(_by_document, "id long, anchors binary, lines binary, sizes binary, hashes binary"), "marks")
    joined = texts.withColumn("version", F.xxhash64("text")).join(known, "id")
    suffixes = joined.mapInArrow(_suffixes(n, frequent), "bucket long, id binary, version binary, first binary, count binary, parts binary, strings binary")
    return grouped(suffixes).mapInArrow(_matches, "id long, version long, begin long, end long")


def drop_repeated_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes (``kept``) to every row.

    Matches never cross documents, and all are judged on the texts as given.  A null text is empty.  Rows with
    the same id never remove anything from each other, and rows without an id neither lose nor remove anything.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text")).where("id IS NOT NULL")
    # Begin and end fit in one number, which takes a quarter of the memory that a row for each span would.
    spans = repeated_spans(texts).groupBy("id", "version").agg(F.collect_list(F.shiftleft("begin", 32) + F.col("end")).alias("spans"))
    found = written(spans, "spans").select(F.struct("*").alias("__spans"))
    same = (F.col(id_column).cast("long") == F.col("__spans.id")) & (F.xxhash64(text) == F.col("__spans.version"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts, spans):  # type: ignore[no-untyped-def]
        return _cut(texts, spans)

    joined = documents.join(found, same, "left").withColumn("__cut", cut(text, F.col("__spans.spans")))
    return joined.withColumns({c: F.col(f"__cut.{c}") for c in ("n_bytes", "n_removed", "n_spans", "kept")}).drop("__cut", "__spans")


def _cut(texts, spans):  # type: ignore[no-untyped-def]
    import pandas as pd

    rows = []
    for text, own in zip(texts, spans):
        data = np.frombuffer(text.encode(), np.uint8)
        steps = np.zeros(len(data) + 1, np.int64)
        if own is not None:
            np.add.at(steps, own >> 32, 1)
            np.add.at(steps, own & 0xFFFFFFFF, -1)
        gone = np.cumsum(steps)[:-1] > 0
        n_spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
        rows.append((len(data), int(gone.sum()), n_spans, data[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def documents_without_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes every document loses to earlier ones, and a digest of what is left."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_repeated_spans(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
