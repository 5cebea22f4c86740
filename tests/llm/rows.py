"""Small document tables with odd rows. All texts, addresses and keys are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, found string, quality string"


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """Rows with ids from 1, then a repeated row and one without any value; some extra columns clash with results."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), "x", "y", "z") for i, (t, s) in enumerate(zip(texts, sources, strict=True), 1)]
    return spark.createDataFrame([*rows, rows[-1], (None,) * 8], SCHEMA).repartition(3)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


def prose(seed: int, words: int) -> str:
    """Words of one to four syllables with a full stop after every eighth."""
    import random

    draw = random.Random(seed)
    made = ["".join(draw.choice(("ta", "ri", "mo", "ken", "lu", "sha", "per", "in")) for _ in range(draw.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % 8 == 7) for i, w in enumerate(made)) + "."
