"""Group documents whose sets of five-word shingles overlap, by T-occurrence search on an inverted index.

Two documents are linked when their sets have a Jaccard similarity of at least 0.8, so both must hold a
certain number of the same shingles.  The steps, none of which drops or samples anything:

1. Documents with the same set form a class, of which the smallest id goes on.
2. Each sends a fifth of its shingles, its rarest ones as far as known, to an inverted index.  Linked
   documents meet in at least one list.
3. Documents in a list stay together if their shingle counts in 512 hash ranges differ by no more than
   linked ones can.  That parts documents that share a passage but not the rest.  Lists of more than
   ``LONG_LIST`` documents are dealt out in parts and stay together whole, for the next step to part.
4. What is connected so far comes together with whole sets.  There, every document is a query: short lists
   of its shingles are merged, long ones are only probed for the candidates by binary search, and documents
   that reach the required overlap are linked (DivideSkip).  Groups too large for a task are cut into
   blocks, which are searched with a few documents common to all.  What that leaves outside of the largest
   component is then compared with every block.
5. Linked classes are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta
from vitals.llm.components import components
from vitals.llm.scratch import written

RANGES = 512
#: Shingles in more than this share of the documents are put last in the order of rarity.
FREQUENT_SHARE = 2e-4
TOKENS_COUNTED_AT_ONCE = 3_000_000
BLOCK_SHINGLES = 3_000_000
#: No task compares more documents of one inverted list than this.
LONG_LIST = 10_000
#: About so many documents of a group in several blocks are searched with each of them.
PIVOTS = 20
#: Copies of one document are looked up in so many places.
COPY_SHARES = 64
#: Weight of probing against merging when lists are divided into short and long.
PROBE_COST = 0.0085


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[pa.Table]:
    """Join batches that are sorted by a key so that no group is cut; yields tables of many whole groups.

    With ``most``, a group of more rows comes in several tables, which all begin with its first row.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1], "left"))
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = [batch.slice(last)]
        elif waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = [batch]
        else:
            waiting.append(batch)
        if most and sum(b.num_rows for b in waiting) > most:
            yield pa.Table.from_batches(waiting)
            waiting = [waiting[0].slice(0, 1)]
    if waiting:
        yield pa.Table.from_batches(waiting)


def starts_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)


# Shingle sets ---------------------------------------------------------------------------------------------


def _frequent(texts: DataFrame) -> np.ndarray:
    """Shingles that many documents have, in ascending order.

    Tasks report what they see repeatedly, so only rare shingles are never counted.  There are at most as
    many as a document has on average, divided by ``FREQUENT_SHARE``.  They only set an order: results are the
    same whatever is found here.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            tokens = np.sort(np.concatenate([*seen, np.zeros(0, np.uint64)]))
            runs = starts_of(tokens)
            n = np.diff(runs)
            often = n >= max(3, int(documents * FREQUENT_SHARE))
            return pa.record_batch([pa.array(tokens[runs[:-1][often]].view(np.int64)), pa.array(n[often])], ["token", "n"])

        seen, size, documents = [], 0, 0
        for batch in batches:
            for block in ta.blocks(batch.column(0)):
                seen.append(ta.shingle_sets(block)[0])
                size += len(seen[-1])
                documents += block.count
                if size > TOKENS_COUNTED_AT_ONCE:
                    yield report()
                    seen, size, documents = [], 0, 0
        yield report()

    least = max(8, int(texts.count() * FREQUENT_SHARE))
    found = texts.select("text").mapInArrow(counted, "token long, n long")
    table = found.groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("token").toArrow()
    return np.sort(table.column("token").to_numpy().view(np.uint64))


def _short(tokens: np.ndarray) -> bytes:
    """The upper five bytes of each hash, which is enough to look for candidates."""
    return (tokens >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _long(data: bytes) -> np.ndarray:
    tokens = np.zeros((len(data) // 5, 8), np.uint8)
    tokens[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return tokens.view(np.int64).ravel()


def _profiles(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: size and hash of its set, its rarest shingles, and its counts per hash range."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = shared.value
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                tokens, edges = ta.shingle_sets(block)
                last = np.zeros(len(tokens), bool)
                if len(often):
                    last = often[np.minimum(np.searchsorted(often, tokens), len(often) - 1)] == tokens
                rows = []
                for a, b in zip(edges.tolist(), edges[1:].tolist()):
                    own, late, n = tokens[a:b], last[a:b], b - a
                    ordered = np.concatenate([own[~late], own[late]])
                    counts = np.bincount((own >> np.uint64(55)).astype(int), minlength=RANGES)
                    rows.append((
                        n, int(ta.mix(own).sum().view(np.int64)), int(ta.mix(own ^ np.uint64(0xABCDEF)).sum().view(np.int64)),
                        _short(ordered[: n - (4 * n + 4) // 5 + 1 if n else 0]), np.minimum(counts, 255).astype(np.uint8).tobytes(),
                    ))
                ids = batch.column(0).slice(block.first, block.count)
                yield pa.record_batch([ids, *map(pa.array, zip(*rows))], ["id", "n", "hash", "check", "rarest", "ranges"])

    return texts.mapInArrow(profiled, "id long, n long, hash long, check long, rarest binary, ranges binary")


# Candidates -----------------------------------------------------------------------------------------------


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        tokens = [_long(x.as_py()) for x in batch.column("rarest")]
        for i in range(0, len(ids), 500):
            part = tokens[i : i + 500]
            owners = np.repeat(ids[i : i + 500], [len(t) for t in part])
            yield pa.record_batch([pa.array(np.concatenate(part)), pa.array(owners)], ["token", "id"])


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The inverted lists with more than one document, without repeats of the same list.

    Parts of a long list all have its smallest document, and are marked as cut.
    """
    before = None
    for table in whole_groups(batches, "token", LONG_LIST):
        tokens, ids = (table.column(c).to_numpy() for c in ("token", "id"))
        runs = starts_of(tokens)
        found = set()
        for i in np.flatnonzero(np.diff(runs) > 1):
            a, b = runs[i], runs[i + 1]
            found.add((np.unique(ids[a:b]).tobytes(), bool(tokens[a] == before or b - a > LONG_LIST)))
        before = tokens[-1]
        found = [x for x in found if len(x[0]) > 8]
        yield pa.record_batch([pa.array([x[0] for x in found], pa.binary()), pa.array([x[1] for x in found], pa.bool_())], ["members", "cut"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("members")]
        lengths = [len(m) for m in members]
        lists, cut = (np.repeat(batch.column(c).to_numpy(zero_copy_only=False), lengths) for c in ("list", "cut"))
        ids = np.concatenate([*members, np.zeros(0, np.int64)])
        yield pa.record_batch([pa.array(lists), pa.array(ids), pa.array(cut, pa.bool_())], ["list", "id", "cut"])


def _may_be_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie together the documents of each list that their sizes and range counts don't keep apart.

    Those of a cut list are all tied to its smallest one, because their partners may be in another part.
    """
    for table in whole_groups(batches, "list"):
        lists, ids, sizes, cut = (table.column(c).to_numpy() for c in ("list", "id", "n", "cut"))
        ranges = np.frombuffer(b"".join(table.column("ranges").to_pylist()), np.uint8).reshape(-1, RANGES).astype(np.int16)
        runs, ties = starts_of(lists), []
        for a, b in zip(runs, runs[1:]):
            if cut[a]:
                ties += [(i, ids[a:b].min()) for i in ids[a:b]]
                continue
            left = np.arange(a, b)
            while len(left) > 1:
                ahead, left = [left[0]], left[1:]
                while ahead and len(left):
                    i = ahead.pop()
                    total = sizes[left] + sizes[i]
                    near = 9 * np.abs(ranges[left] - ranges[i]).sum(1) <= total
                    near &= 9 * np.abs(sizes[left] - sizes[i]) <= total
                    ties += [(ids[i], ids[j]) for j in left[near]]
                    ahead += left[near].tolist()
                    left = left[~near]
        yield pa.record_batch([pa.array([t[k] for t in ties], pa.int64()) for k in (0, 1)], ["a", "b"])


# Search -----------------------------------------------------------------------------------------------------


class Links:
    """Disjoint sets of row numbers."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = int(self.parent[i])
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def search_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of set numbers with a similarity of at least 0.8 that connect all sets so linked.

    Sets that earlier pairs already connect aren't compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    tokens, columns = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    owners = np.repeat(np.arange(len(sets)), sizes)
    by_token = np.argsort(columns, kind="stable")
    lists = owners[by_token]  # the inverted lists, one after the other, each in ascending order
    list_edges = np.searchsorted(columns[by_token], np.arange(len(tokens) + 1))
    links = Links(len(sets))
    for query in range(1, len(sets)):
        own = columns[edges[query] : edges[query + 1]]
        smallest = int(np.searchsorted(sizes, -(-4 * sizes[query] // 5)))
        if smallest >= query:
            continue
        begin, end = list_edges[own], list_edges[own + 1]
        length = end - begin
        needed = -(-4 * (sizes + sizes[query]) // 9)  # overlap that a similarity of 0.8 takes
        least = int(needed[smallest])
        n_long = min(len(own) - 1, int(least / (PROBE_COST * np.log2(length.max() + 1) + 1)))
        by_length = np.argsort(length, kind="stable")
        short, long = by_length[: len(own) - n_long], by_length[len(own) - n_long :]
        overlap = np.bincount(np.concatenate([lists[begin[i] : end[i]] for i in short]), minlength=len(sets))[:query]
        found = smallest + np.flatnonzero(overlap[smallest:] >= np.maximum(1, needed[smallest:query] - n_long))
        mine = links.root(query)
        found = np.array([i for i in found if links.root(i) != mine], int)
        count = overlap[found]
        for nth, i in enumerate(long):
            if not len(found):
                break
            one = lists[begin[i] : end[i]]
            at = np.searchsorted(one, found)
            count = count + (one[np.minimum(at, len(one) - 1)] == found)
            if nth % 16 == 15:
                hopeful = count + (n_long - nth - 1) >= needed[found]
                found, count = found[hopeful], count[hopeful]
        for i in found[count >= needed[found]]:
            if links.join(query, int(i)):
                yield int(order[query]), int(order[i])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        tasks, ids, sets = table.column("task").to_numpy(), table.column("id").to_numpy(), table.column("set")
        runs, found = starts_of(tasks), []
        for a, b in zip(runs, runs[1:]):
            own = [np.frombuffer(x.as_py(), np.uint64) for x in sets.slice(a, b - a)]
            found += [(ids[a + i], ids[a + j]) for i, j in search_links(own)]
        yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _sorted_by(df: DataFrame, key: str, work: Callable, schema: str, then: tuple[str, ...] = ()) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *then).mapInArrow(work, schema)


def _whole_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the wanted documents, with the wanted columns."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column("text")):
                tokens, edges = ta.shingle_sets(block)
                sets = [tokens[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                part = batch.slice(block.first, block.count)
                yield pa.record_batch([part.column("id"), part.column("component"), pa.array(sets)], ["id", "component", "set"])

    joined = texts.join(wanted, "id").select("id", "component", "text")
    return joined.mapInArrow(packed, "id long, component long, set binary").where(F.length("set") > 0)


def _links(sets: DataFrame) -> DataFrame:
    """(``node``, ``component``) of all sets (``id``, ``component``, ``set``) linked within their component."""
    n_blocks = F.ceil(F.sum(F.length("set")) / (8 * BLOCK_SHINGLES)).cast("int")
    blocks = sets.groupBy("component").agg(n_blocks.alias("n_blocks"), F.count("*").alias("n_sets"))
    placed = sets.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    pivot = (F.col("n_blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("n_sets")) < PIVOTS)
    every = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    tasks = placed.withColumn("block", F.explode(F.when(pivot, every).otherwise(F.array("own"))))
    links = components(_sorted_by(tasks.select(F.xxhash64("component", "block").alias("task"), "id", "set"), "task", _linked, "a long, b long"))

    # Documents of one component needn't be compared again, so only those outside of the largest one go on.
    large = placed.where("n_blocks > 1")
    labels = large.select("id", "component", F.length("set").alias("size")).join(
        links.select(F.col("node").alias("id"), F.col("component").alias("found")), "id", "left"
    ).withColumn("found", F.coalesce("found", "id"))
    largest = labels.groupBy("component", "found").agg(F.count("*").alias("n")).groupBy("component").agg(F.max_by("found", "n").alias("main"))
    outside = written(labels.join(largest, "component").where("found != main").select("id", "component", "size"), "outside")
    if outside.isEmpty():
        return links
    parts = outside.groupBy("component").agg(F.ceil(F.sum("size") / (8 * BLOCK_SHINGLES)).cast("int").alias("n_parts"))
    left_out = outside.select("id", F.lit(True).alias("left_out")).distinct()
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.col("n_parts")).cast("int")
    with_parts = F.transform(F.sequence(F.lit(0), F.col("n_parts") - 1), lambda p: F.xxhash64("component", "own", p))
    with_blocks = F.transform(every, lambda b: F.xxhash64("component", b, "part"))
    tasks = (
        large.join(parts, "component").join(left_out, "id", "left").withColumn("part", part)
        .withColumn("task", F.explode(F.when(F.col("left_out"), F.array_union(with_parts, with_blocks)).otherwise(with_parts)))
    )
    more = _sorted_by(tasks.select("task", "id", "set"), "task", _linked, "a long, b long")
    return components(more.unionAll(links.select("node", "component")))


def _with_first(known: DataFrame) -> DataFrame:
    """(``id``, ``first``) of all documents; ``first`` is the smallest id with the same set.

    A class of many copies is spread over ``COPY_SHARES`` places, and only those meet.
    """
    same = ["n", "hash", "check"]
    spread = known.select("id", *same, F.pmod(F.xxhash64("id"), F.lit(COPY_SHARES)).alias("share"))
    places = spread.select(*same, "share").distinct()
    firsts = known.groupBy(same).agg(F.min("id").alias("first"))
    return spread.join(places.join(firsts, same), [*same, "share"]).select("id", "first")


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``id``, ``n_shingles``, ``component``) for every row; a component is the smallest id linked with it.

    A document with fewer than five words has its whole word sequence as one shingle.  One without words,
    like a null text, has none and is linked with nothing.  Rows with the same id all get the smallest of
    their components.  Rows without an id are left alone: their component is null.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = written(_profiles(texts, _frequent(texts)), "profiles")
    known = profiles.where("id IS NOT NULL AND n > 0")
    firsts = written(
        known.groupBy("n", "hash", "check").agg(F.min_by(F.struct("id", "rarest", "ranges"), "id").alias("one")).select("n", "one.*"), "classes"
    )

    postings = firsts.select("id", "rarest").mapInArrow(_postings, "token long, id long")
    lists = _sorted_by(postings, "token", _shared_lists, "members binary, cut boolean", ("id",)).distinct()
    members = lists.withColumn("list", F.xxhash64("members", "cut")).mapInArrow(_members, "list long, id long, cut boolean")
    near = _sorted_by(members.join(firsts.select("id", "n", "ranges"), "id"), "list", _may_be_linked, "a long, b long")
    groups = components(near).select(F.col("node").alias("id"), "component")

    sets = written(_whole_sets(texts, groups), "sets")
    links = _links(sets)

    placed = _with_first(known).join(links.withColumnRenamed("node", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component"))
    placed = placed.groupBy("id").agg(F.min("component").alias("component"))
    return profiles.select("id", F.col("n").alias("n_shingles")).join(placed, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every group; rows without an id are all kept."""
    groups = similar_groups(documents, id_column, text_column)
    later = groups.where("component != id").select(F.col("id").alias(id_column)).distinct()
    return documents.join(later, id_column, "left_anti")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = similar_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
