"""Token counts, phrases and the manifest against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitals.llm import language_id, manifest, phrases, token_counts, toxicity, url_rules

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, n long"


def _rows() -> list[tuple]:
    pick = random.Random(5)
    rows = []
    for i in range(90):
        words = pick.choices(["new", "york", "Old", "town", "hall", "a", "b\t", "é,"], [6, 6, 2, 3, 3, 9, 2, 2], k=pick.randint(0, 60))
        text = " ".join(words) + pick.choice(["", ".\n", "  new york "])
        rows.append((i, pick.choice(["web", "web", "web", "book", None]), pick.choice(["en", "de", None]), len(text), text, "x", i))
    rows += [(90, "lone", None, None, None, "x", 0), (91, "web", "en", 0, "", "x", 0), rows[3], (None, "web", "en", 2, "\nnew york", "x", 0)]
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: nulls, an empty text, a repeated row, and extra columns with names that the operators use."""
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5).cache()


def test_token_counts_come_from_the_tokenizer_once(spark, documents, scratch, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    want = Counter((r[0], len((r[4] or "").encode()), len(plain.encode(r[4] or "").ids)) for r in _rows())
    assert Counter(map(tuple, token_counts.count_tokens(documents, scratch, path).collect())) == want
    monkeypatch.setattr(token_counts, "_encode_missing", lambda *_: pytest.fail("encoded a text again"))
    assert Counter(map(tuple, token_counts.count_tokens(documents, scratch, path).collect())) == want
    empty = documents.limit(0)
    assert token_counts.count_tokens(empty, scratch, path).count() == 0


def _phrases(least: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, _, lang, _, text, *_ in _rows():
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((1000 * a * found[()] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, found[p[:k]], found[p[k:]], found[()], score))
    return out


@pytest.mark.parametrize("least,shard_bytes", [(3, 1 << 20), (20, 100)])
def test_phrases_equal_brute_force(documents, least, shard_bytes):
    found = phrases.mine(documents, least=least, shard_bytes=shard_bytes)
    assert {tuple(r) for r in found.select("lang", "phrase", "a", "l", "r", "n", "score").collect()} == _phrases(least)
    ranked = phrases.best(found, kept=4).collect()
    assert sorted({r["rank"] for r in ranked}) == [1, 2, 3, 4]


def test_candidates_do_not_grow_with_the_number_of_portions(documents):
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    whole, cut = (phrases.candidates(texts, least=20, portion_bytes=size) for size in (1 << 20, 100))
    assert [a.tobytes() for a in whole] == [b.tobytes() for b in cut]
    assert 0 < sum(int(word).bit_count() for word in whole[0][whole[0] > 0]) < 150


def test_no_texts_have_no_phrases(documents):
    assert phrases.best(phrases.mine(documents.limit(0))).count() == 0


def _join(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _top(level: list[str]) -> str:
    while len(level) > 1:
        level = [_join(level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0]


def test_proofs_lead_to_the_root_and_expose_changes(spark, documents):
    columns = [documents[c] for c in manifest.LEAF_COLUMNS]
    leaves = documents.select("doc_id", "source", manifest.leaf_digest(*columns).alias("digest"))
    # One source needs more than one block of leaves.
    many = spark.range(1000, 1001 + manifest.BLOCK).select(F.col("id").alias("doc_id"), F.lit("web").alias("source"))
    leaves = leaves.unionByName(many.withColumn("digest", manifest.leaf_digest(F.col("doc_id"))))
    built = manifest.build(leaves)
    trees: dict[str, list] = {}
    for r in leaves.collect():
        trees.setdefault("" if r.source is None else "=" + r.source, []).append((-1 if r.doc_id is None else r.doc_id, r.digest.hex()))
    tops = {name: _top([d for _, d in sorted(nodes)]) for name, nodes in trees.items()}
    assert built.root.hex() == _top([tops[name] for name in sorted(tops)])

    proofs = manifest.prove(built, built.leaves.select("tree", "rank", "doc_id")).collect()
    assert len(proofs) == leaves.count() and built.heights == (2, 1)
    for p in proofs:
        assert p.subroot.hex() == tops[p.tree] and manifest.fold(p.digest, p.siblings, p.steps) == built.root
        assert manifest.fold(hashlib.sha256(b"changed").digest(), p.siblings, p.steps) != built.root
    assert manifest.prove(built, built.leaves.where("rank = 1").select("tree", "rank")).count() == 3


def test_an_empty_dataset_has_no_root(documents):
    leaves = documents.limit(0).select("doc_id", "source", manifest.leaf_digest(documents.text).alias("digest"))
    built = manifest.build(leaves)
    assert built.root is None and manifest.prove(built, built.leaves.select("tree", "rank")).count() == 0


def test_nothing_is_toxic_without_labels(spark, documents):
    chain = toxicity.train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(documents, chain).where("p_toxic > 0.1").count() == 0


def test_rules_work_beside_a_column_named_winner(spark):
    pages = spark.createDataFrame([("http://a.org/x", 1), (None, 2)], "url string, winner int")
    got = {r.winner: (r.rule, r.verdict) for r in url_rules.judge(pages, url_rules.SITE_RULES).collect()}
    assert got == {1: ("org/", "allow"), 2: (None, "allow")}


def test_a_rare_language_is_learned(spark):
    rows = [(i, "the house and the garden are green", "en") for i in range(400)]
    rows += [(i, "das haus und der garten sind schön", "de") for i in range(400, 404)]
    model = language_id.train_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), at_most=20)
    assert model.languages == ["de", "en"]
