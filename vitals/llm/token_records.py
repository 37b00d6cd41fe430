"""Token ids of a corpus as binary record files, with an index for reading them in any order.

One record holds one document::

    length of the payload      unsigned 32 bits   (all numbers are little-endian)
    masked CRC-32 of it        unsigned 32 bits
    payload                    document number (signed 64 bits), then its ids (unsigned 16 or 32 bits)
    masked CRC-32 of payload   unsigned 32 bits
    end mark                   one newline byte

A mask (rotate by 15 bits, add a constant) keeps the checksum of data that itself holds checksums sound.
The ids are 16 bits wide when the vocabulary allows it; the folder name says which (``ids16``, ``ids32``).
Files follow each other in ascending order of document number, and so do the records in them.  Spark
writes and commits them, so a lost executor leaves no half-written file behind, on any file system.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.scratch import new_folder
from vitals.llm.tokens import encoder, release_memory

HEAD = struct.Struct("<II")
FOOT = struct.Struct("<Ic")
DOCUMENT = struct.Struct("<q")
FRAME_BYTES = HEAD.size + FOOT.size
NO_NUMBER = -(1 << 63)
END_ID = 0
RECORDS_PER_FILE = 4000
INDEX_SCHEMA = "doc_id long, shard string, position long, size long, first_token long, n_tokens long, ids_crc32 long"


def masked(checksum: int) -> int:
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record around a payload, but for the end mark, which the writer adds."""
    size = struct.pack("<I", len(payload))
    return HEAD.pack(len(payload), masked(zlib.crc32(size))) + payload + struct.pack("<I", masked(zlib.crc32(payload)))


def unframe(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(position, payload) of each record in a file; raises ValueError where one is damaged."""
    at = 0
    while at < len(data):
        if at + HEAD.size > len(data):
            raise ValueError(f"record cut off at byte {at}")
        size, check = HEAD.unpack_from(data, at)
        end = at + HEAD.size + size
        if masked(zlib.crc32(data[at : at + 4])) != check or end + FOOT.size > len(data):
            raise ValueError(f"bad record length at byte {at}")
        payload = data[at + HEAD.size : end]
        if FOOT.unpack_from(data, end) != (masked(zlib.crc32(payload)), b"\n"):
            raise ValueError(f"bad record content at byte {at}")
        yield at, payload
        at = end + FOOT.size


def pack_document(doc: int | None, ids: np.ndarray) -> bytes:
    return DOCUMENT.pack(NO_NUMBER if doc is None else doc) + ids.tobytes()


def unpack_document(payload: bytes, kind: str) -> tuple[int | None, np.ndarray]:
    (doc,) = DOCUMENT.unpack_from(payload)
    return None if doc == NO_NUMBER else doc, np.frombuffer(payload, kind, offset=DOCUMENT.size).astype("<u4")


def write_token_records(
    documents: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> str:
    """Write one record per document and return the folder of the files.

    Every id list ends with ``END_ID``.  A null text has only that id, a null document number sorts first
    and is stored as the smallest 64-bit integer, and repeated documents are written as often as they
    stand there.  An empty table gives a folder without records.
    """
    wide = encoder(tokenizer_path).tokenizer.get_vocab_size() > 1 << 16
    kind = "<u4" if wide else "<u2"

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for batch in batches:
            out, size = [], 0
            for doc, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1)), strict=True):
                payload = pack_document(doc, np.append(np.frombuffer(ids, "<u4"), END_ID).astype(kind))
                out.append(frame(payload))
                size += len(payload)
                if size > 4 << 20:
                    yield pa.record_batch([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])
        release_memory()

    target = f"{folder}/ids{32 if wide else 16}-{uuid.uuid4().hex}"
    (
        documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
        .repartitionByRange(F.col(id_column).asc_nulls_first())
        .sortWithinPartitions(F.col(id_column).asc_nulls_first())
        .mapInArrow(records, "record binary")
        # The text writer ends each row with a newline, which is the end mark of the format.
        .select(F.col("record").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(target)
    )
    return target


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read and verify all record files; one row per document says where its record and its ids stand.

    ``first_token`` counts the ids of all records before it over all files, which makes any stretch of the
    token stream addressable.  ``ids_crc32`` is taken over the ids as unsigned 32-bit integers.
    """
    kind = "<u4" if os.path.basename(folder.rstrip("/")).startswith("ids32") else "<u2"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, before = [], 0
                for at, payload in unframe(content.as_py()):
                    doc, ids = unpack_document(payload, kind)
                    rows.append((doc, path, at, len(payload) + FRAME_BYTES, before, len(ids), zlib.crc32(ids)))
                    before += len(ids)
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in INDEX_SCHEMA.split(", ")])

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("shard"), "content")
    )
    found = files.mapInArrow(index, INDEX_SCHEMA)
    # File names sort as their documents do.  There is one row per file here, not per document.
    totals = found.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return found.join(starts, "shard").withColumn("first_token", F.col("first_token") + F.col("start")).drop("start")


def write_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store the index beside the record files, for readers that shuffle, and return it."""
    target = f"{folder}-index"
    read_index(spark, folder).write.parquet(target)
    return spark.read.parquet(target)


def tokenized_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into record files and report, from the files, what each document became."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = write_token_records(spark.read.parquet(f"{root}/documents.parquet"), new_folder(spark, "tokens"), path)
    index = write_index(spark, folder)
    return index.select("doc_id", F.col("first_token").alias("start"), "n_tokens", "ids_crc32", "shard", "position", "size")
