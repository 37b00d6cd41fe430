"""Quality rules kept as a ledger: each rule is evaluated once, policies are applied to stored bits.

``measure`` reads the texts once and stores per document what the rules need, and ``ledger`` adds one
integer whose bits say which rules fail.  A policy is a set of rules.  Trying another one, or finding out
what a rule costs, needs only the bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta

MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
]

#: Rules in the order of their bits, as conditions on the measures.  Append only: stored bits keep their sense.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}
BASE = ("few_words", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """A named version of what may not fail."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule in self.rules)


POLICIES = {p.name: p for p in (Policy("base", BASE), Policy("2024-06", tuple(RULES)))}
CURRENT = "2024-06"

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(0x61, 0x7B))


def _measures(block: ta.Block) -> list[np.ndarray]:
    data, n = block.data, block.count
    starts, ends = block.words()
    total = block.prefix_hash()
    owner = block.owner(starts)
    hashes = block.span_hashes(starts, ends, total)
    windows, first_word = ta.windows(hashes, owner)
    twice = first_word[ta.repeated(ta.mix(windows + owner[first_word].astype(np.uint64)))]
    in_repeat = _covered(len(starts), twice)

    line_starts, line_ends = block.lines()
    line_owner = np.searchsorted(block.bounds[1:], line_ends, "left")
    solid = ~ta.SPACE[data]
    with_word = block.count_in_spans(solid, line_starts, line_ends) > 0
    lines = ta.mix(block.span_hashes(line_starts, line_ends, total) + line_owner.astype(np.uint64))[with_word]
    _, distinct = np.unique(lines, return_index=True)
    owners = line_owner[with_word]
    return [
        np.bincount(owner, minlength=n),
        block.count_in_texts(solid & ((data & 0xC0) != 0x80)),
        block.count_in_texts(_SYMBOL[data]),
        np.bincount(owners, minlength=n) - np.bincount(owners[distinct], minlength=n),
        np.bincount(owner[in_repeat], minlength=n),
        np.bincount(line_owner, minlength=n),
        block.count_in_texts(_LETTER[data]),
        block.count_in_texts(_CAPITAL[data]),
    ]


def _covered(n_words: int, windows: np.ndarray) -> np.ndarray:
    """Words that lie in any of the windows that start at the given words."""
    covered = np.zeros(n_words, bool)
    for i in range(ta.SHINGLE_WORDS):
        covered[windows + i] = True
    return covered


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of measures per document; a null text measures like an empty one, and repeated rows stay."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                ids = batch.column(0).slice(block.first, block.count)
                yield pa.record_batch([ids, *map(pa.array, _measures(block))], ["doc_id", *MEASURES])

    columns = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return columns.mapInArrow(measured, ", ".join(f"{c} long" for c in ["doc_id", *MEASURES]))


def ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measures and failure bits of every document."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measure(documents, id_column, text_column).withColumn(
        "failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")
    )


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: how many documents fail it, and how many fail nothing else of it."""
    found = F.col("failed").bitwiseAND(F.lit(policy.mask))
    patterns = entries.groupBy(found.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
        for i, rule in enumerate(RULES) if rule in policy.rules
    ])
    return (
        patterns.select("failed", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_only"),
        )
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the current policy."""
    entries = ledger(spark.read.parquet(f"{root}/documents.parquet"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(POLICIES["base"])).alias("base_failed"),
        (passes(POLICIES["base"]) & passes(POLICIES[CURRENT])).alias("kept"),
        "failed",
    )
