"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after the other, and each model sees the probabilities of the categories
before it as further features.  In training those come from models that haven't seen the document
(out-of-fold predictions), so that later models learn to trust them no more than they deserve.

A text is the set of its words and of their first five letters, which catches inflected forms.  Models
are fitted on a bounded sample of labelled documents; every document is then scored whole, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta

BUCKETS = 1 << 20
STEM_BYTES = 5
KEPT_FEATURES = 4000
#: In standard deviations: how far a word's count in toxic texts is from what chance gives.
LEAST_SURPRISE = 4
FOLDS = 4
TRAINING_DOCUMENTS = 10_000
#: A toxic text with at least so many different words that only toxic texts use counts as severe.
SEVERE_WORDS = 4
#: The share of toxic texts that is assumed where no label says otherwise.
RARE = 0.001

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def features(block: ta.Block) -> Iterator[np.ndarray]:
    """The distinct word and stem buckets of each text."""
    block = block.mapped(_LETTERS)
    starts, ends = block.words()
    total = block.prefix_hash()
    words = block.span_hashes(starts, ends, total) >> np.uint64(44)
    stems = block.span_hashes(starts, np.minimum(ends, starts + STEM_BYTES), total) >> np.uint64(45)
    edges = np.searchsorted(starts, block.bounds)
    for a, b in zip(edges, edges[1:]):
        # Words and stems share the buckets: the stems take the odd ones.
        yield np.unique(np.concatenate([words[a:b] & ~np.uint64(1), stems[a:b] << np.uint64(1) | np.uint64(1)]))


@dataclass
class Linear:
    """A logistic model over word buckets and the log-odds of earlier categories."""

    buckets: np.ndarray
    weights: np.ndarray
    chained: np.ndarray
    bias: float

    def log_odds(self, texts: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        table = np.zeros(BUCKETS)
        table[self.buckets] = self.weights
        words = np.array([table[t].sum() for t in texts])
        return np.clip(words + earlier @ self.chained + self.bias, -30, 30)


def fit(texts: list[np.ndarray], earlier: np.ndarray, truth: np.ndarray, steps: int = 300) -> Linear:
    """Fit one model on the words that tell the two sides apart best."""
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.concatenate([*texts, np.zeros(0, np.uint64)]).astype(np.int64)
    n = len(truth)
    seen = np.bincount(column, minlength=BUCKETS)
    seen_positive = np.bincount(column, truth[row], minlength=BUCKETS)
    rate = truth.sum() / n if truth.any() else RARE
    surprise = (seen_positive - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    surprise[seen < 3] = 0
    buckets = np.argsort(-np.abs(surprise), kind="stable")[:KEPT_FEATURES]
    buckets = buckets[np.abs(surprise[buckets]) >= LEAST_SURPRISE]
    place = np.full(BUCKETS, -1)
    place[buckets] = np.arange(len(buckets))
    column = place[column]
    row, column = row[column >= 0], column[column >= 0]

    k = earlier.shape[1]
    w, bias = np.zeros(len(buckets) + k), np.log(rate / max(1e-9, 1 - rate)) if rate < 1 else 5.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(row, w[column], minlength=n) + earlier @ w[len(buckets) :] + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - truth) / max(1, n)
        slope = np.concatenate([np.bincount(column, error[row], minlength=len(buckets)), earlier.T @ error, [error.sum()]])
        slope[:-1] += 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w -= move[:-1]
        bias -= move[-1]
    return Linear(buckets, w[: len(buckets)], w[len(buckets) :], float(bias))


@dataclass
class Chain:
    """Models in the order in which they predict their categories."""

    categories: list[str]
    models: list[Linear] = field(default_factory=list)

    def log_odds(self, texts: list[np.ndarray]) -> np.ndarray:
        """Documents x categories."""
        found = np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, model.log_odds(texts, found)])
        return found


def fit_chain(texts: list[np.ndarray], truth: dict[str, np.ndarray]) -> Chain:
    """Fit the categories in the order of ``truth``, which holds 0 or 1 per text and category."""
    chain = Chain(list(truth))
    fold = np.arange(len(texts)) % FOLDS
    earlier = np.zeros((len(texts), 0))
    for wanted in truth.values():
        chain.models.append(fit(texts, earlier, wanted))
        unseen = np.zeros(len(texts))
        for i in range(FOLDS):
            inside, outside = np.flatnonzero(fold == i), np.flatnonzero(fold != i)
            if len(inside) and len(outside):
                model = fit([texts[j] for j in outside], earlier[outside], wanted[outside])
                unseen[inside] = model.log_odds([texts[j] for j in inside], earlier[inside])
        earlier = np.column_stack([earlier, unseen])
    return chain


def _severe(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Toxic texts with several different words that occur in toxic texts only."""
    n = np.zeros((2, BUCKETS), int)
    for text, side in zip(texts, toxic.astype(int)):
        n[side, text] += 1
    marker = (n[1] >= 3) & (n[0] == 0) & (np.arange(BUCKETS) % 2 == 0)
    return toxic * np.array([marker[t].sum() >= SEVERE_WORDS for t in texts], float).reshape(-1)


def train(documents: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit the chain on about ``at_most`` labelled documents, picked by a hash of their id.

    ``labels`` flags toxic documents (``doc_id``, ``toxic``); rows without a flag are left out.  The second
    category, severe, is derived from those flags and the texts.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, at_most / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("toxicity")), F.lit(1 << 20)) < int(share * (1 << 20))
    sample = labels.where(chosen).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(2)):
                rows = [batch.column(i).slice(block.first, block.count) for i in (0, 1)]
                words = pa.array([f.astype(np.int32) for f in features(block)], pa.list_(pa.int32()))
                yield pa.record_batch([*rows, words], ["doc_id", "toxic", "words"])

    # The sample has a fixed size, so it is small beside the documents at any scale.
    joined = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    table = joined.mapInArrow(extracted, "doc_id long, toxic double, words array<int>").toArrow().sort_by("doc_id")
    words = table.column("words").combine_chunks()
    texts = [t.values.to_numpy().astype(np.int64) for t in words]
    toxic = table.column("toxic").to_numpy()
    return fit_chain(texts, {"toxic": toxic, "severe": _severe(texts, toxic)})


def score(documents: DataFrame, chain: Chain, text_column: str = "text") -> DataFrame:
    """Add the probability of each category, as ``p_<category>``, to every row.

    A null or empty text has no words and scores like any text without telling words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in chain.categories]

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def scored(texts: pd.Series) -> pd.DataFrame:
        column = pa.array(texts, pa.string(), from_pandas=True)
        odds = [shared.value.log_odds(list(features(block))) for block in ta.blocks(column)]
        return pd.DataFrame(1 / (1 + np.exp(-np.concatenate(odds))), columns=names)

    out = documents.withColumn("__p", scored(F.col(text_column).cast("string")))
    return out.withColumns({n: F.col(f"__p.{n}") for n in names}).drop("__p")


def toxic_documents(spark: SparkSession, root: str, threshold: float = 0.2) -> DataFrame:
    """Every document with its category probabilities and the verdict."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    chain = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score(documents, chain).select(
        "doc_id", (F.col("p_toxic") >= threshold).alias("toxic"), (F.col("p_severe") >= threshold).alias("severe"),
        "p_toxic", "p_severe",
    )
