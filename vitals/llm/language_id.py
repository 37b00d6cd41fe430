"""Language identification with error-correcting output codes over byte n-grams.

Every language has a codeword of bits, and one binary classifier per bit tells from n-gram frequencies on
which side of that bit a text lies.  Decoding compares all answers with all codewords and takes the one
with the least loss, where bits that separate the languages well weigh more.  A wrong answer or two then
doesn't change the result.  When two codewords come close, the text is flagged as ambiguous.

A classifier's weight for an n-gram is the log-ratio of its mean frequency in texts of languages with the
bit set and in the others.  Training counts n-grams in the tasks, so only one number per language and
n-gram comes to the driver, whatever the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm import textarrays as ta

BUCKETS = 1 << 16
#: Labelled documents of each language that training uses, at most and about.
TRAINING_DOCUMENTS = 5_000
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.2

#: Letters in lower case, other bytes of ASCII as a space, and the bytes of other letters as they are.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:0x80] = 0x20
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)


def _grams(block: ta.Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram within a text, and where each text's begin."""
    data = _LETTERS[block.data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F) & (data[1:] >= 0x80)) + 1
    data[accented] += 0x20  # capitals of Latin-1
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(16)
    blank = grams == 0x202020
    inside = np.ones(len(grams), bool)
    for back in (1, 2):
        edges = block.bounds[1:-1] - back
        inside[edges[(edges >= 0) & (edges < len(grams))]] = False
    inside &= ~blank
    at = np.zeros(len(grams) + 1, np.int64)
    np.cumsum(inside, out=at[1:])
    return buckets[inside], at[np.minimum(block.bounds, len(grams))]


def codewords(n_languages: int) -> np.ndarray:
    """Rows of +1 and -1, one per language, far apart from each other.

    Up to five languages get every way to split them in two.  More get the best of several random codes.
    """
    if n_languages <= 5:
        splits = np.arange(1, 1 << max(0, n_languages - 1))
        return np.where(splits[None, :] >> np.arange(n_languages)[:, None] & 1, 1, -1).astype(np.int8)
    bits = int(np.ceil(10 * np.log2(n_languages)))
    random = np.random.default_rng(7)
    best, apart = None, -1
    for _ in range(50):
        code = random.choice(np.array([-1, 1], np.int8), (n_languages, bits))
        code = code[:, np.abs(code.sum(0)) < n_languages]
        distance = (code.shape[1] - code.astype(int) @ code.T) // 2 + np.eye(n_languages, dtype=int) * bits
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits, scaled so that a typical text scores +1 or -1
    offsets: np.ndarray  # bits
    trust: np.ndarray  # bits

    def predict(self, block: ta.Block) -> tuple[list[str], np.ndarray]:
        """The nearest language of each text, and how clearly it wins (0 to 1)."""
        buckets, at = _grams(block)
        n = np.diff(at)
        if not self.languages:
            return [UNKNOWN] * block.count, np.zeros(block.count)
        sums = np.zeros((block.count, len(self.trust)))
        has = np.flatnonzero(n)
        if len(has) and len(self.trust):
            sums[has] = np.add.reduceat(self.weights[buckets], at[has], axis=0)
        answers = sums / np.maximum(n, 1)[:, None] - self.offsets
        loss = np.stack([(self.trust * np.logaddexp(0, -3 * answers * word)).sum(1) for word in self.code])
        best = loss.argmin(0)
        ordered = np.sort(loss, 0)
        clear = (ordered[1] - ordered[0]) / (ordered[1] + ordered[0]) if len(loss) > 1 else np.ones(block.count)
        return [self.languages[i] for i in best], np.clip(clear, 0, 1)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit the classifiers on labelled texts; rows without a text or a label are left out."""
    labelled = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for block in ta.blocks(batch.column(0)):
                buckets, at = _grams(block)
                for i in np.flatnonzero(np.diff(at)).tolist():
                    share = shares.setdefault(languages[block.first + i], np.zeros(BUCKETS))
                    np.add.at(share, buckets[at[i] : at[i + 1]], 1 / (at[i + 1] - at[i]))
        for language, share in shares.items():
            seen = np.flatnonzero(share)
            yield pa.record_batch([pa.array([language] * len(seen)), pa.array(seen), pa.array(share[seen])], ["lang", "bucket", "share"])

    counts = labelled.select(F.col(text_column).cast("string"), F.col(language_column).cast("string")).mapInArrow(
        counted, "lang string, bucket long, share double"
    )
    # Rounded, so that the order of addition can't change a weight.
    table = counts.groupBy("lang", "bucket").agg(F.round(F.sum("share"), 6).alias("share")).toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    shares = np.zeros((len(languages), BUCKETS))
    shares[[languages.index(x) for x in table["lang"]], table["bucket"]] = table["share"]
    shares = (shares + 1e-3) / (shares + 1e-3).sum(1, keepdims=True)
    code = codewords(len(languages))
    n_bits = code.shape[1]
    weights, offsets, trust = np.zeros((BUCKETS, n_bits), np.float32), np.zeros(n_bits), np.zeros(n_bits)
    for bit in range(n_bits):
        one = code[:, bit] > 0
        weight = np.log(shares[one].mean(0)) - np.log(shares[~one].mean(0))
        expected = shares @ weight
        low, high = expected[one].min(), expected[~one].max()
        half = max((low - high) / 2, 1e-3)
        weights[:, bit], offsets[bit], trust[bit] = weight / half, (low + high) / 2 / half, half
    return LanguageModel(languages, code, weights, offsets, trust)


def identify(
    documents: DataFrame, model: LanguageModel, text_column: str = "text",
    columns: tuple[str, str, str] = ("lang_pred", "score", "ambiguous"),
) -> DataFrame:
    """Add the predicted language, its score and whether another one comes close.

    Reads nothing but the text, and all of it.  A null text, and one without any letter, is ``und`` with
    score 0.  Columns of the input that have the names of the new ones are replaced.
    """
    label, score, close = columns
    text = F.col(text_column).cast("string")
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts):
        import pandas as pd

        found, scores = [], []
        for block in ta.blocks(pa.array(texts, pa.string(), from_pandas=True)):
            languages, clear = shared.value.predict(block)
            found += languages
            scores += clear.tolist()
        return pd.DataFrame({"lang": found, "score": scores})

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    answer = predicted(text)
    out = documents.withColumn("__answer", F.struct(answer.alias("a"), has_letter.alias("known")))
    known = F.col("__answer.known") & (F.col("__answer.a.lang") != UNKNOWN)
    return out.withColumns({
        label: F.when(known, F.col("__answer.a.lang")).otherwise(UNKNOWN),
        score: F.when(known, F.col("__answer.a.score")).otherwise(0.0),
        close: ~known | (F.col("__answer.a.score") < AMBIGUOUS_BELOW),
    }).drop("__answer")


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all documents that training never sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def train_on_sample(documents: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on labelled documents outside the held-out part, picked by a hash of their id.

    Every language gives about ``at_most`` documents, or all it has, so rare ones are learned too.
    """
    labelled = documents.where(~held_out() & F.col("lang").isNotNull())
    # One row per language, like the model itself.
    shares = {row.lang: at_most / row["count"] for row in labelled.groupBy("lang").count().collect() if row["count"] > at_most}
    chosen = F.lit(True)
    if shares:
        share = F.try_element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), "lang")
        chosen = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 20)) < F.coalesce(share, F.lit(1.0)) * (1 << 20)
    return train(labelled.where(chosen))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with the held-out part marked."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    answers = identify(documents.select("doc_id", "text"), train_on_sample(documents))
    return answers.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
