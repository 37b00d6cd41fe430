"""Corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from vitals.llm import decontamination, language_id, line_dedup, packing, quality_rules, repeated_spans, similar_documents
from vitals.llm import textarrays as ta
from vitals.llm import token_records, toxicity, url_rules
from vitals.llm.tokens import encoder, pack_ids

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgho", k=pick.randint(2, 8))) for _ in range(n)]


def _texts() -> list[str | None]:
    base = _words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    shared = " ".join(_words(2, 12))
    return [
        None, "", " \n\t ", "one two", "One TWO", " ".join(base), " ".join(base), " ".join(near), "\n".join([shared, "a"]),
        f"  {shared.upper()}\t\nb\n", f"{shared}\n{shared}", "é 漢字  double  spaces\n\n", " ".join(_words(3, 6000)),
        "one <|endoftext|> two<|startoftext|>three",  # made up for the test: marks that tokenizers have ids for
    ]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows, two with the same id and text, and an extra column with a clashing name."""
    rows = [(i, t, "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, id string").cache()


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_shared_lines_stay_in_the_last_document(documents):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_shared_lines(documents).collect()}
    assert got[8] == (2, 1, "a") and got[9] == (3, 1, "b\n") and got[10][1] == 0 and got[0] == (1, 0, "")


def test_token_records_give_back_every_id(spark, documents, tokenizers, scratch):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = token_records.read_index(spark, token_records.write_token_records(documents, scratch, path)).collect()
    plain = Tokenizer.from_file(path)
    want = sorted([*enumerate(_texts()), (5, _texts()[5])], key=lambda r: r[0])
    at = 0
    for row, (doc, text) in zip(sorted(rows, key=lambda r: r.first_token), want, strict=True):
        n = len(plain.encode(text or "", add_special_tokens=False).ids) + 1
        assert (row.doc_id, row.first_token, row.n_tokens) == (doc, at, n)
        at += n
    with pytest.raises(ValueError):
        list(token_records.unframe(token_records.frame(b"payload")[:-1] + b"?\n"))


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_ids_equal_the_tokenizer(tokenizers, name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizers}/{name}.json")
    want = [pack_ids(plain.encode(t or "", add_special_tokens=False).ids) for t in _texts()]
    assert list(encoder(f"{tokenizers}/{name}.json").encode(pa.array(_texts()))) == want


def test_packing_places_every_token_once(documents, tokenizers):
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=40)
    pieces = packing.pack(documents.dropDuplicates(["doc_id"]), f"{tokenizers}/word_bpe_49k.json", limits).collect()
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for parts in sequences.values():
        total = sum(p.length for p in parts)
        assert total <= 64 and total & (total - 1) == 0 and len(parts) <= 3 and sum(p.loss_tokens for p in parts) <= 40
    for doc in range(len(_texts())):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert sum(p.length for p in own) == own[0].doc_tokens
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]


def test_repeated_spans_equal_brute_force(documents):
    texts, seen = _texts(), set()
    got = {r.doc_id: r for r in repeated_spans.drop_repeated_spans(documents).collect()}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        assert bytes(got[doc].kept) == bytes(b for i, b in enumerate(data) if i not in gone), doc
        seen.update(windows)


def test_spans_are_not_forced_through_the_driver(spark, documents):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = repeated_spans.drop_repeated_spans(documents)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_passage_in_all_documents_does_not_meet_in_one_place(spark):
    passage = "\n".join(" ".join(_words(s, 6)) for s in range(20, 30))
    texts = [f"{' '.join(_words(100 + i, 9))}\n{passage}" for i in range(400)]
    batch = pa.record_batch([pa.array(range(400)), pa.array(texts)], ["id", "text"])
    hashes, size = (
        repeated_spans.from_planes([x for b in repeated_spans._marks(1)(iter([batch])) for x in b.column(c).to_pylist()], k)
        for c, k in (("hash", "<u8"), ("size", "<i4"))
    )
    assert np.unique(hashes[size >= 0], return_counts=True)[1].max() <= 2

    (block,) = ta.blocks(batch.column("text"))
    _, anchor, first, count = repeated_spans.anchors(block)
    frequent = repeated_spans._frequent_anchors(spark.createDataFrame([(t,) for t in texts], "text string"))
    _, _, count, meet = repeated_spans._settle_in_block(block, np.arange(400), frequent, block.owner(first), first, count, anchor)
    assert np.unique(anchor, return_counts=True)[1].max() >= 400
    assert np.unique(meet[count > 0], return_counts=True)[1].max() < 10


def test_similar_documents_are_grouped(documents):
    got = {r.id: (r.n_shingles, r.component) for r in similar_documents.similar_groups(documents).collect()}
    assert got[0] == (0, 0) and got[2] == (0, 2) and got[3] == (1, 3) and got[4] == (1, 3)
    assert got[5] == (116, 5) and got[6][1] == 5 and got[7][1] == 5 and got[12] == (5996, 12)


def test_large_groups_are_not_copied_for_each_pair_of_blocks(spark, monkeypatch):
    pick, sent, sort = random.Random(6), [], similar_documents._sorted_by

    def counted(df, key, work, schema):
        if work is similar_documents._linked:
            sent.append(df.count())
        return sort(df, key, work, schema)

    def some(base: range, n: int) -> list[bytes]:
        return [np.array(sorted(pick.sample(base, 95)), np.uint64).tobytes() for _ in range(n)]

    monkeypatch.setattr(similar_documents, "_sorted_by", counted)
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", 1000)
    near, other = some(range(100), 400), some(range(200, 300), 3)
    sets = spark.createDataFrame([(i, 0, x) for i, x in enumerate([*near, *other])], "id long, component long, set binary").cache()
    found = {r.node: r.component for r in similar_documents._links(sets).collect()}
    assert found == {i: 0 if i < 400 else 400 for i in range(403)}
    assert sum(sent) < 403 * 10


def test_benchmark_items_are_found_in_long_documents(spark, documents):
    inside = " ".join(_texts()[12].split()[3000:3030])
    items = spark.createDataFrame([(1, inside), (2, None), (3, " ".join(_words(9, 30))), (1, inside)], "item_id long, text string")
    found = decontamination.find_leaks(documents, items)
    assert {(r.doc_id, tuple(x.item_id for x in r.leaks)) for r in found.where("size(leaks) > 0").collect()} == {(12, (1, 1))}
    assert decontamination.find_leaks(documents, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_quality_measures_equal_brute_force(documents):
    for row in quality_rules.ledger(documents).collect():
        text = _texts()[row.doc_id] or ""
        words = WORDS.findall(text)
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert bool(row.failed & quality_rules.POLICIES["base"].mask) == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))


def test_languages_and_toxicity_on_held_out_texts(spark):
    pick = random.Random(4)
    kinds = {"aa": "the and with this house water".split(), "bb": "der und mit dies haus wasser".split()}
    rows = [(i, " ".join(pick.choices(kinds[k], k=30)) + (" vile" if i % 3 == 0 else ""), k) for i in range(300) for k in [("aa", "bb")[i % 2]]]
    known = spark.createDataFrame(rows[:200], "doc_id long, text string, lang string")
    new = spark.createDataFrame([*rows[200:], (999, "12 !", None), (998, None, None)], known.schema)
    found = language_id.identify(new, language_id.train(known)).collect()
    assert all(r.lang_pred == (r.lang or "und") for r in found)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    scored = toxicity.score(new, toxicity.train(known, labels)).where("doc_id < 900").collect()
    assert all((r.p_toxic > 0.5) == (r.doc_id % 3 == 0) for r in scored)


def test_longest_site_rule_wins(spark):
    rules = (url_rules.prefix_rule("block", "site.org/a"), url_rules.prefix_rule("allow", "site.org/ab/"), url_rules.word_rule("block", "ads"))
    urls = ["http://x.SITE.org/ab/1?q", "https://site.org/abc", "http://mysite.org/a", "http://ads.net", None, "no address"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [r.verdict for r in url_rules.judge(pages, rules).orderBy("page_id").collect()]
    assert got == ["allow", "block", "allow", "block", "allow", "allow"]
