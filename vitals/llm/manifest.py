"""A manifest of a dataset from which single rows can be checked: a tree of digests, stored by content.

Each row has a digest, and so has each run of ``FAN_OUT`` neighbouring nodes, level by level, up to one digest
for every source and one for the whole dataset.  A changed, added or lost row changes the root.

The tree is stored as records that map a digest to the digests below it.  ``BLOCK_LEVELS`` levels are kept
together under their top digest, so a task builds or reads a few thousand leaves at a time and the tree of any
dataset takes a few rounds.  To prove a leaf, its rank is followed down from the root, digit by digit; the
siblings that the path leaves aside, in reverse, are the proof.  Whoever has a row and its proof can compute
the root without the other rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.scratch import written

FAN_OUT = 3
BLOCK_LEVELS = 7
BLOCK = FAN_OUT**BLOCK_LEVELS
DIGEST_BYTES = 32
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the tops of all others; source trees have names that begin with "=" or are empty.
TOP = "top"
RECORDS = "top binary, records array<struct<node binary, below binary>>"


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of some values, each with its length before it; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def join_digests(digests: bytes) -> bytes:
    """The digest of several ones side by side, which are hashed as hexadecimal text."""
    return hashlib.sha256(digests.hex().encode()).digest()


def _levels(n: int) -> int:
    """How often n nodes must be joined until one is left."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FAN_OUT), levels + 1
    return levels


def _rounds(n: Column) -> Column:
    """How many blocks stand above each other over n nodes."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(6)), F.lit(0), lambda rounds, i: F.when(n > F.pow(F.lit(BLOCK), i - 1), i).otherwise(rounds)
    )


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in the given order, and add their number ``n``.

    Rows are sorted over all tasks, whatever share of them one tree has; only one row for each task and tree is
    needed to continue the numbers from one task to the next.
    """
    placed = written(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("row", F.monotonically_increasing_id()),
        "ranked",
    )
    task = F.shiftright("row", 33)
    runs = placed.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "task", "first", F.sum("size").over(tree).alias("n"),
        F.coalesce(F.sum("size").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    numbered = placed.withColumn("task", task).join(runs, ["tree", "task"])
    return written(
        numbered.withColumn("rank", F.col("row") - F.col("first") + F.col("before")).drop("row", "task", "first", "before"), "ranked"
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the nodes of each block level by level; all records below its top stay with it."""
    for batch in batches:
        for tree, block, n, nodes in zip(*(batch.column(i) for i in range(4))):
            level = nodes.values.field("digest").to_pylist()
            records = []
            for _ in range(min(BLOCK_LEVELS, _levels(n.as_py()))):
                below = [b"".join(level[i : i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
                level = [join_digests(b) for b in below]
                records += [{"node": node, "below": b} for node, b in zip(level, below)]
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree.as_py(), "rank": block.as_py(), "n": -(-n.as_py() // BLOCK), "top": level[0], "records": records}],
                pa.schema([("tree", pa.string()), ("rank", pa.int64()), ("n", pa.int64()), ("top", pa.binary()),
                           ("records", pa.list_(pa.struct([("node", pa.binary()), ("below", pa.binary())])))]),
            )


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(``tree``, ``n``, ``digest``) of every tree's top, and the blocks of records of each round.

    ``nodes`` holds ``tree``, ``rank``, ``n`` and ``digest``.  A tree of one node is its own top.
    """
    most = nodes.agg(F.max("n")).first()[0] or 0
    sizes = nodes.where("rank = 0").select("tree", "n")
    tops, rounds = nodes.where("n = 1").select("tree", "digest"), []
    while most > 1:
        blocks = nodes.where("n > 1").groupBy("tree", F.expr(f"rank div {BLOCK}").alias("block")).agg(
            F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes")
        )
        rounds.append(written(blocks.mapInArrow(_build_blocks, f"tree string, rank long, n long, {RECORDS}"), "tree"))
        nodes = rounds[-1].select("tree", "rank", "n", F.col("top").alias("digest"))
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))
        most = -(-most // BLOCK)
    return tops.join(sizes, "tree"), rounds


@dataclass
class Manifest:
    """The tree over a dataset.

    ``leaves`` and ``sources`` have ``tree``, ``rank`` and ``digest``, and ``sources`` also the number ``n`` of
    their leaves.  ``records`` holds what is below each digest.  ``heights`` says how many blocks stand above
    each other, at most, in the trees of sources and in the one over them.  ``root`` is None without leaves.
    """

    leaves: DataFrame
    sources: DataFrame
    root: bytes | None
    records: DataFrame
    heights: tuple[int, int]


def build(leaves: DataFrame, keep: tuple[str, ...] = ()) -> Manifest:
    """Build the tree over ``leaves``, which have ``source``, ``doc_id`` and ``digest``; columns in ``keep`` stay.

    Within a source, leaves stand in the order of ``doc_id`` (null first), then of their digest; repeated rows
    are leaves of their own.  A null source is a source of its own and comes first.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = ranked(leaves.select(tree.alias("tree"), "doc_id", "digest", *keep), "doc_id", "digest")
    tops, below = _grow(leaves.select("tree", "rank", "n", "digest"))
    sources = ranked(tops.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest", F.col("n").alias("leaves")), "name")
    whole, above = _grow(sources.select("tree", "rank", "n", "digest"))
    root = whole.first()
    records = leaves.sparkSession.createDataFrame([], RECORDS)
    for blocks in (*below, *above):
        records = records.unionByName(blocks.select("top", "records"))
    # Equal parts of the data have equal digests, and need one record.
    return Manifest(
        leaves.drop("n"), sources.select(F.col("name").alias("tree"), "rank", "digest", F.col("leaves").alias("n")),
        bytes(root.digest) if root else None, records.dropDuplicates(["top"]), (len(below), len(above)),
    )


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the requested ranks from the top of each block to its lowest nodes.

    ``siblings`` holds what the path leaves aside, lowest level first.  ``steps`` has a byte for each level:
    the place among its siblings, and four times their number with the node itself.
    """
    for batch in batches:
        for top, n, siblings, steps, records, requests in zip(*(batch.column(i) for i in range(6))):
            found = dict(zip(records.values.field("node").to_pylist(), records.values.field("below").to_pylist()))
            ranks = [r % BLOCK for r in requests.values.field("rank").to_pylist()]
            paths = {0: (top.as_py(), siblings.as_py(), steps.as_py())}
            for level in reversed(range(min(BLOCK_LEVELS, _levels(n.as_py())))):
                lower = {}
                for number in {r // FAN_OUT**level for r in ranks}:
                    node, aside, places = paths[number // FAN_OUT]
                    below, digit = found[node], number % FAN_OUT
                    at = digit * DIGEST_BYTES
                    lower[number] = (
                        below[at : at + DIGEST_BYTES], below[:at] + below[at + DIGEST_BYTES :] + aside,
                        bytes([digit + 4 * (len(below) // DIGEST_BYTES)]) + places,
                    )
                paths = lower
            ends = [paths[r] for r in ranks]
            yield pa.record_batch(
                [requests.values, *(pa.array(column, pa.binary()) for column in zip(*ends))], ["request", "digest", "siblings", "steps"]
            )


def _follow(manifest: Manifest, reached: DataFrame, requests: DataFrame) -> DataFrame:
    """Go down one block: from ``reached`` nodes to the nodes of ``requests``, which name their ``tree`` and ``rank``.

    ``reached`` has ``tree``, ``rank`` (of the block), ``n`` (nodes at the requested level), ``digest`` and the
    path so far.
    """
    groups = requests.groupBy("tree", F.expr(f"rank div {BLOCK}").alias("block")).agg(
        F.collect_list(F.struct(*requests.columns)).alias("requests")
    )
    asked = groups.join(reached.withColumnsRenamed({"rank": "block", "digest": "top"}), ["tree", "block"])
    asked = asked.join(manifest.records, "top").select("top", "n", "siblings", "steps", "records", "requests")
    request = asked.schema["requests"].dataType.elementType.simpleString()
    out = asked.mapInArrow(_descend, f"request {request}, digest binary, siblings binary, steps binary")
    return out.select("request.*", "digest", "siblings", "steps")


def _follow_tree(manifest: Manifest, tops: DataFrame, requests: DataFrame, height: int) -> DataFrame:
    """Follow requests (``tree``, ``rank``) from the tops of their trees all the way down."""
    tops = tops.withColumn("rounds", _rounds(F.col("n")))
    reached = None
    for level in reversed(range(height)):
        # Trees of this height start here, and higher ones have been started before.
        start = tops.where(F.col("rounds") == level + 1).select("tree", F.lit(0).cast("long").alias("rank"), "digest", "siblings", "steps")
        reached = start if reached is None else reached.unionByName(start)
        size = BLOCK**level
        known = reached.join(tops.select("tree", F.expr(f"(n + {size - 1}L) div {size}L").alias("n")), "tree")
        wanted = requests.select("tree", F.expr(f"rank div {size}L").alias("rank")).distinct() if level else requests
        reached = _follow(manifest, known, wanted)
    single = requests.join(tops.where("n = 1").select("tree", "digest", "siblings", "steps"), "tree")
    return single if reached is None else reached.unionByName(single)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``digest``, ``siblings``, ``steps``, ``subroot`` and ``root`` to requests for leaves.

    Requests name the ``tree`` and ``rank`` of a leaf as ``manifest.leaves`` does; other columns stay.  A leaf
    that doesn't exist gets no row.  ``siblings`` are the digests beside the path from the leaf to the root,
    lowest level first and from left to right, and ``steps`` says where the path runs among them (see ``fold``).
    """
    none = F.lit(b"")
    named = manifest.sources.select(F.lit(TOP).alias("tree"), "rank", F.col("tree").alias("name"), F.col("n").alias("leaves"))
    root = F.lit(manifest.root).cast("binary")
    top = named.groupBy("tree").agg(F.count("*").alias("n")).select("tree", "n", root.alias("digest"), none.alias("siblings"), none.alias("steps"))
    found = _follow_tree(manifest, top, named, manifest.heights[1])
    subroots = written(found.select(F.col("name").alias("tree"), F.col("leaves").alias("n"), "digest", "siblings", "steps"), "subroots")
    leaves = _follow_tree(manifest, subroots, requests, manifest.heights[0])
    return leaves.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").withColumn("root", root)


def fold(digest: bytes, siblings: bytes, steps: bytes) -> bytes:
    """The root that follows from a leaf and its proof."""
    at = 0
    for step in steps:
        place, end = step % 4 * DIGEST_BYTES, at + (step // 4 - 1) * DIGEST_BYTES
        digest = join_digests(siblings[at : at + place] + digest + siblings[at + place : end])
        at = end
    return digest


def folded(digest: Column, siblings: Column, steps: Column) -> Column:
    """``fold`` for columns."""
    return F.udf(fold, "binary", useArrow=True)(digest, siblings, steps)


def audited_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's digest and proof, and whether the proof exposes a copy that lost its line breaks.

    The copies stand in for a damaged second store: half of the documents, by a checksum of their number, are
    checked in a version without newlines.  Those with newlines must fail, all others must pass.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    values = {name: F.col(name) for name in LEAF_COLUMNS}
    damaged = leaf_digest(*(values | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values())
    leaves = documents.select(
        "doc_id", "source", leaf_digest(*values.values()).alias("digest"),
        F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, damaged).alias("copy"),
    )
    manifest = build(leaves, keep=("copy",))
    proofs = prove(manifest, manifest.leaves.select("tree", "rank", "doc_id", "copy"))
    proofs = proofs.withColumn("folded", folded(F.coalesce("copy", "digest"), F.col("siblings"), F.col("steps")))

    def text(column: str) -> Column:
        return F.lower(F.hex(column))

    return proofs.select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), text("root").alias("root"),
        F.sha2(text("siblings"), 256).alias("proof_sha256"), text("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
