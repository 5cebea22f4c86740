"""Benchmark decontamination with an FM-index per shard of training text.

The test items are cut into phrases of ten words. Every task indexes its
documents shard by shard and searches all phrases at once. Words that no test
item uses cannot be part of a phrase, so only stretches of test words that are
long enough for a phrase enter the index. Found phrases are merged into the
spans to remove.

The phrases go to the executors in blocks of bounded size. A test set larger
than one block takes one pass over the documents per block, each continuing
from the checkpointed findings of the one before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.fm_index import FMIndex
from leadloom.llm.words import hashed, redact
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

PHRASE_WORDS = 10
BLOCK_BYTES = 32 << 20
# Words that one index holds at most, apart from the last document's.
SHARD_WORDS = 1 << 20

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_KEEP = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = "n_words bigint, hits array<int>, items array<string>, spans array<int>"


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_KEEP).split()


@dataclass
class Phrases:
    """Phrases of a block of test items as rows of word ids, and the items that hold each phrase."""

    vocabulary: dict[bytes, int]
    rows: np.ndarray
    first_item: np.ndarray
    items: list[str | None]
    shortest: int

    @classmethod
    def of(cls, benchmark: list[tuple[str | None, str | None]], size: int = PHRASE_WORDS) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set] = {}
        for item, text in benchmark:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in text_words(text)]
            for at in range(max(1, len(ids) - size + 1) if ids else 0):
                holders.setdefault(tuple(ids[at : at + size]), set()).add(item)
        rows = np.zeros((len(holders), size), np.int64)
        for row, phrase in zip(rows, holders, strict=True):
            row[size - len(phrase) :] = phrase
        counts = [len(h) for h in holders.values()]
        items = [item for h in holders.values() for item in h]
        shortest = min(map(len, holders), default=0)
        return cls(vocabulary, rows, np.concatenate(([0], np.cumsum(counts, dtype=np.int64))), items, shortest)


def _search_shard(phrases: Phrases, shard: list[tuple[int, int, np.ndarray]]) -> dict[int, tuple[set, set]]:
    """Hit words and items by document of ``(document, first word, word ids)`` stretches."""
    found: dict[int, tuple[set, set]] = {}
    if not shard:
        return found
    index = FMIndex([ids for _, _, ids in shard])
    starts = np.cumsum([0] + [len(ids) + 1 for _, _, ids in shard])
    phrase, position = index.search(phrases.rows)
    stretch = np.searchsorted(starts, position, side="right") - 1
    lengths = (phrases.rows > 0).sum(axis=1)
    for p, s, at in zip(phrase.tolist(), stretch.tolist(), (position - starts[stretch]).tolist(), strict=True):
        document, first, _ = shard[s]
        words, items = found.setdefault(document, (set(), set()))
        words.update(range(first + at, first + at + int(lengths[p])))
        items.update(phrases.items[phrases.first_item[p] : phrases.first_item[p + 1]])
    return found


def _find(phrases: Phrases, texts: pd.Series, hits: pd.Series, items: pd.Series) -> pd.DataFrame:
    n_words, found, shard, held = [], {}, [], 0
    lookup = phrases.vocabulary.get
    for document, text in enumerate(texts):
        words = text_words(text)
        n_words.append(len(words))
        if phrases.shortest and len(words) >= phrases.shortest:
            ids = np.array([lookup(w, 0) for w in words], np.int64)
            edges = np.flatnonzero(np.diff(np.concatenate(([0], ids > 0, [0]))))
            starts, ends = edges[::2], edges[1::2]
            for s, e in zip(starts, ends, strict=True):
                if e - s >= phrases.shortest:
                    shard.append((document, int(s), ids[s:e]))
                    held += int(e - s)
        if held >= SHARD_WORDS:
            found |= _search_shard(phrases, shard)
            shard, held = [], 0
    found |= _search_shard(phrases, shard)
    rows = []
    for document, (n, old_hits, old_items) in enumerate(zip(n_words, hits, items, strict=True)):
        words, names = found.get(document, (set(), set()))
        hit = sorted(words.union(int(w) for w in old_hits))
        names = sorted({str(i) for i in names if i is not None}.union(old_items))
        rows.append((n, hit, names, _word_spans(texts.iloc[document], hit) if hit else []))
    return pd.DataFrame(rows, columns=["n_words", "hits", "items", "spans"])


def _word_spans(text: str, hit: list[int]) -> list[int]:
    """Character spans of runs of hit words, as start, end, start, end..."""
    places = [m.span() for m in _WORD.finditer(text)]
    spans: list[int] = []
    for before, word in zip([-2, *hit], hit, strict=False):
        if word == before + 1:
            spans[-1] = places[word][1]
        else:
            spans += places[word]
    return spans


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in groups that the driver can hold, by a hash of their rows."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def _search(phrases: Broadcast):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, hits, items in batches:
            yield _find(phrases.value, texts, hits, items)

    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` with a struct column ``found`` about passages that test items share with each text.

    Fields: ``n_words``; ``hits``, the indexes of words inside any phrase of a
    test item; ``items``, the ids (as text, sorted) of items with such a
    phrase; ``spans``, start and end of each run of hit words in characters,
    one after the other. An item of fewer than ten words is one phrase; one
    without words has none. A null text has no words. An item without an id
    marks words but is not listed; repeated items count once. An input column
    named ``found`` is replaced.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    none = F.struct(F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    frame = documents.withColumn("found", none)
    for number, block in enumerate(_blocks(benchmark, block_bytes)):
        if number:
            frame = frame.checkpoint()
        search = _search(spark.sparkContext.broadcast(Phrases.of(block)))
        frame = frame.withColumn("found", search("text", "found.hits", "found.items"))
    return frame


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the given character spans (start, end, start, end...)."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        return pd.Series(
            [redact(t, [(int(s), int(e), "") for s, e in zip(x[::2], x[1::2], strict=True)]) for t, x in zip(texts, all_spans, strict=True)],
            dtype=object,
        )

    return cut(text, spans)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items that every document shares with the benchmark."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(documents, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("bigint").alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        hashed(F.array_join("found.items", ",")).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )
