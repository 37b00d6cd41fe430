"""Results of the corpus jobs against brute force, over one table of documents made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vitals.llm import decontamination, line_dedup, packing, quality_rules, similar_documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
VOCABULARY = {"aa": "the and with this house water green stone".split(), "bb": "der und mit dies haus wasser blau berg".split()}
FOOTER = "All of this footer text stands in MANY documents"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _rows() -> list[tuple]:
    """Odd texts, groups of near copies with one to thirty changed words, and lines that many documents have."""
    pick = random.Random(8)
    texts: list[str | None] = [None, "", " \n\t", "one two", "ONE two", "\n\n", "# * $ <|> word\nword\n\nword", "é 漢字 é 漢字 é 漢字\v\n"]
    for kind in ("aa", "bb"):
        for _ in range(6):
            base = [pick.choice(VOCABULARY[kind]) + str(pick.randrange(40)) for _ in range(pick.choice([12, 60, 300]))]
            for changes in (0, 0, 1, 2, 5, 30):
                words = list(base)
                for _ in range(changes):
                    words[pick.randrange(len(words))] = pick.choice(VOCABULARY[kind]) + "x"
                lines = [" ".join(words[i : i + 20]) for i in range(0, len(words), 20)]
                texts.append("\n".join([*lines, pick.choice([f"  {FOOTER}\t", FOOTER.upper(), "short"])]))
    texts.append(" ".join(pick.choices(VOCABULARY["aa"], k=9000)))
    return [(i, "s", None if i < 8 else ("aa", "bb")[i >= 44], None, t) for i, t in enumerate(texts)]


ROWS = _rows()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(5).write.parquet(f"{folder}/documents.parquet")
    item = " ".join((ROWS[-1][4] or "").split()[4000:4040])
    items = [(1, item), (2, None), (3, "words that stand nowhere in any of these documents at all"), (4, (ROWS[10][4] or "").split("\n")[0])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _shingles(text: str | None) -> set[tuple]:
    words = WORDS.findall(_lower(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shared_lines(spark, root):
    holders: dict[str, set[int]] = {}
    for doc, *_, text in ROWS:
        for line in (text or "").split("\n"):
            holders.setdefault(_lower(line.strip(SPACE)), set()).add(doc)
    want = set()
    for doc, *_, text in ROWS:
        lines = (text or "").split("\n")
        keys = [_lower(line.strip(SPACE)) for line in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == doc]
        want.add((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = line_dedup.documents_without_shared_lines(spark, root)
    assert {tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()} == want
    assert any(n for _, _, n, _ in want)


def test_groups_of_similar_documents(spark, root):
    sets = {doc: _shingles(text) for doc, *_, text in ROWS}
    component = {doc: doc for doc in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    found = similar_documents.similar_document_groups(spark, root).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(sets[d]), component[d]) for d in sets}


def test_long_lists_come_in_parts_that_stay_connected(monkeypatch):
    monkeypatch.setattr(similar_documents, "LONG_LIST", 10)
    tokens, ids = np.repeat([1, 2, 3, 4], [3, 95, 1, 10]), np.concatenate([np.arange(3), np.arange(95), [7], np.arange(200, 210)])
    rows = pa.record_batch([pa.array(tokens), pa.array(ids)], ["token", "id"])
    for size in (1, 4, 7, 200):
        parts = similar_documents._shared_lists(rows.slice(i, size) for i in range(0, len(ids), size))
        found = [(set(np.frombuffer(r["members"], np.int64).tolist()), r["cut"]) for b in parts for r in b.to_pylist()]
        whole, cut = [m for m, c in found if not c], [m for m, c in found if c]
        assert sorted(map(min, whole)) == [0, 200] and set().union(*cut) == set(range(95)) and all(0 in m for m in cut)
        assert size == 200 or max(map(len, cut)) <= 2 * 10

    listed = pa.record_batch([pa.array([5] * 4), pa.array([9, 3, 8, 7]), pa.array([10] * 4), pa.array([True] * 4), pa.array([
        np.full(512, i, np.uint8).tobytes() for i in range(0, 200, 50)])], ["list", "id", "n", "cut", "ranges"])
    (ties,) = similar_documents._may_be_linked(iter([listed]))
    assert set(ties.column("a").to_pylist()) == {9, 3, 8, 7} and set(ties.column("b").to_pylist()) == {3}


def test_quality_measures(spark, root):
    want = {}
    for doc, *_, text in ROWS:
        text = text or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        want[doc] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
    for r in quality_rules.judged_documents(spark, root).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want[r.doc_id], r
        assert not (r.base_failed and r.kept)


def test_benchmark_items(spark, root):
    items = {r.item_id: _shingles(r.text) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()}
    inside = {doc: _shingles(text) for doc, *_, text in ROWS}
    want = {(d, i) for d in inside for i, s in items.items() if s and len(s & inside[d]) >= 0.8 * len(s)}
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(spark, root).collect()}
    assert found == want and {i for _, i in want} == {1, 4}


def test_packed_ids(spark, root):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {doc: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for doc, *_, text in ROWS}
    pieces = packing.packed_documents(spark, root).collect()
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
    for by, at in (("doc_id", "start"), ("sequence_id", "offset")):
        end: dict[int, int] = {}
        for p in sorted(pieces, key=lambda p: p[at]):
            assert p[at] == end.get(p[by], 0)
            end[p[by]] = p[at] + p.length
        assert end == {d: len(x) for d, x in ids.items()} if by == "doc_id" else max(end.values()) <= 2048


def test_pipeline_stages_take_effect(spark, root):
    """Each stage returns the columns of documents, drops what it's for and leaves the rest."""
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, root), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    languages, lines, groups, clean = kept
    assert {0, 1, 2, 5}.isdisjoint(languages) and set(range(8, len(ROWS))) <= set(languages)
    assert sum(FOOTER.lower() in t.lower() for t in lines.values()) == 1 < sum(FOOTER.lower() in t.lower() for t in languages.values())
    sets = [s for s in map(_shingles, groups.values()) if s]
    assert len(groups) < len(lines) and not any(5 * len(a & b) >= 4 * len(a | b) for i, a in enumerate(sets) for b in sets[:i])
    assert len(ROWS) - 1 in groups and len(ROWS) - 1 not in clean
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(clean)


@pytest.mark.parametrize("job", [
    line_dedup.documents_without_shared_lines, similar_documents.similar_document_groups, quality_rules.judged_documents,
    decontamination.leaked_items, packing.packed_documents, corpus_pipeline.run,
])
def test_no_documents_give_no_rows(spark, empty_root, job):
    assert job(spark, empty_root).count() == 0
