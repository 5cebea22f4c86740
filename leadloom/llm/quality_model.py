"""Text quality by logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (McMahan et
al., "Ad click prediction: a view from the trenches", 2013) on a bounded sample
of labelled documents, and every text is scored as one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.sources.tables import read_table

BITS = 20
THRESHOLD = 0.7
# Labelled documents that the model learns from, at most.
TRAINING_ROWS = 16_384
EPOCHS = 2
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01

_BIAS, _AGAIN, _SAME = 0, 1, 2
_TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
_REMEMBERED = 1 << 20


class _WordIds(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


_ids = _WordIds()


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of a text and their values.

    Words and runs of signs count alone and in pairs. Pairs that the text used
    before, and pairs of one word with itself, also count together under a
    feature of their own, whichever words they are.
    """
    tokens = _TOKEN.findall((text or "").lower())
    if not tokens:
        return np.array([_BIAS]), np.array([1.0])
    ids = np.fromiter(map(_ids.__getitem__, tokens), np.uint64, len(tokens))
    pairs = ids[:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[1:]
    pairs ^= pairs >> np.uint64(29)
    mask = np.uint64((1 << BITS) - 1)
    found, counts = np.unique(np.concatenate((ids, pairs)) & mask, return_counts=True)
    values = counts / np.sqrt(len(tokens))
    again = 1 - len(np.unique(pairs)) / max(len(pairs), 1)
    same = float((ids[1:] == ids[:-1]).mean()) if len(pairs) else 0.0
    where = np.concatenate(([_BIAS, _AGAIN, _SAME], found.astype(np.int64) + 3))
    return where, np.concatenate(([1.0, 5 * again, 5 * same], values))


def train(batches: Iterator[tuple[list[str | None], list[int]]]) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates on texts and 0/1 labels."""
    rows = [(*features(text), label) for texts, labels in batches for text, label in zip(texts, labels, strict=True)]
    z, n = np.zeros((1 << BITS) + 3), np.zeros((1 << BITS) + 3)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for where, values, label in rows:
            w = weights(where)
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
            squares = n[where] + gradient**2
            z[where] += gradient - (np.sqrt(squares) - np.sqrt(n[where])) / ALPHA * w
            n[where] = squares
    return weights(slice(None)).astype(np.float32)


def training_sample(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their quality label, for at most ``rows`` labelled documents chosen by a hash of their id."""
    chosen = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id", "quality").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit(sample: DataFrame) -> np.ndarray:
    """Train on a bounded sample in one task; only the weights come to the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = train((list(b["text"]), list(b["quality"])) for b in batches)
        yield pd.DataFrame({"weights": [weights.tobytes()]})

    ordered = sample.repartition(1).sortWithinPartitions("place", "doc_id", "text")
    return np.frombuffer(ordered.select("text", "quality").mapInPandas(run, "weights binary").first()[0], np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Chance from 0 to 1 that ``text`` is of good quality; null and empty texts get the model's prior."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            sums = [float(w[where] @ values) for where, values in map(features, texts)]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return score(text)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    weights = fit(training_sample(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
