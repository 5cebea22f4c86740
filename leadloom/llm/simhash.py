"""Near-duplicate texts by 64-bit SimHash and a byte-position inverted index.

Every text gets a fingerprint of its word shingles. Two fingerprints that
differ in at most ``d`` bits differ in at most ``d`` of their eight bytes, so
they share at least ``8 - d`` bytes at the same positions. The index posts each
distinct fingerprint under combinations of positional bytes, chosen so that
any pair with that many shared bytes meets in at least one posting list; a
meeting pair is kept when the tally of its shared bytes reaches the guaranteed
minimum, and is then verified bit by bit.

A single byte would post a 256th of the corpus under one key. Three bytes post
a 16-millionth, which keeps the lists short without losing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.components import component_labels
from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BYTES = 8
# Shingles whose bits are counted at once, so one very long text needs little memory.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit number; 0 when it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    n = len(words) - size + 1
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at : min(at + BLOCK, n)].tolist(), ends[at + size - 1 : at + size - 1 + BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """:func:`text_fingerprint` as a column expression over Arrow batches."""

    @F.pandas_udf("bigint")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return run(text)


def posting_positions(min_shared: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``min_shared`` positions contain one of them.

    From four shared bytes on, Turan's twenty triples are enough: with the
    positions in three groups, those inside one group and those with two in a
    group and one in the next. Below that, all combinations are needed.
    """
    if min_shared < 4:
        return list(combinations(range(BYTES), min_shared))
    group = (0, 0, 0, 1, 1, 1, 2, 2)

    def covers(triple: tuple[int, ...]) -> bool:
        count = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in count or any(count[g] == 2 and count[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(BYTES), 3) if covers(t)]


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _close(a: str, b: str, max_distance: int) -> Column:
    """Tally the bytes shared at equal positions, then verify the bits."""
    shared = sum((F.when(_byte(F.col(a), p) == _byte(F.col(b), p), 1).otherwise(0) for p in range(BYTES)), F.lit(0))
    return (shared >= BYTES - max_distance) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_distance)


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits of each other.

    ``fingerprints`` has distinct ``fp`` and the number of texts ``copies``
    that have it. Two fingerprints are connected by the links exactly when
    they are connected through pairs within the distance, yet a posting list
    full of near copies is not expanded into all its pairs. First each member
    is compared with the list's most copied fingerprint. Members joined by
    those comparisons form groups, and only members outside a list's largest
    group are then compared with the rest of the list.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError("max_distance must be from 0 to 7: beyond that no shared byte is guaranteed")
    fp = F.col("fp")
    keys = [
        F.struct(
            F.lit(i).alias("list"),
            sum((_byte(fp, p) * F.lit(1 << 8 * k) for k, p in enumerate(positions)), F.lit(0)).alias("bytes"),
        )
        for i, positions in enumerate(posting_positions(BYTES - max_distance))
    ]
    key = ["list", "bytes"]
    postings = fingerprints.select("fp", "copies", F.explode(F.array(*keys)).alias("key")).select("fp", "copies", "key.*")
    pivots = (
        postings.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("members"), F.max(F.struct("copies", "fp")).alias("most"))
        .where("members > 1")
        .select(*key, F.col("most.fp").alias("pivot"))
    )
    shared = skew_join(postings.select("fp", *key), pivots, key).checkpoint()
    stars = shared.where(F.col("fp") != F.col("pivot")).where(_close("fp", "pivot", max_distance))
    stars = stars.select(F.col("fp").alias("a"), F.col("pivot").alias("b")).distinct().checkpoint()

    groups = component_labels(stars).withColumnsRenamed({"node": "fp", "component": "group"})
    members = skew_join(shared.select("fp", *key), groups, "fp", "left").withColumn("group", F.coalesce("group", "fp"))
    members = members.checkpoint()
    sizes = members.groupBy(*key, "group").agg(F.count(F.lit(1)).alias("n"))
    largest = (
        sizes.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "group")).alias("most"))
        .where("groups > 1")
        .select(*key, F.col("most.group").alias("largest"))
    )
    mixed = skew_join(members, largest, key).checkpoint()
    outside = mixed.where(F.col("group") != F.col("largest")).select(*key, F.col("fp").alias("a"), F.col("group").alias("of"))
    others = mixed.select(*key, F.col("fp").alias("b"), "group")
    across = outside.join(others, key).where(F.col("of") != F.col("group")).where(_close("a", "b", max_distance))
    return stars.unionByName(across.select("a", "b").distinct())


def near_duplicates(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    ``doc_id`` reachable through fingerprints within ``max_distance`` bits.
    Null and empty texts have fingerprint zero and link like any other. A null
    ``doc_id`` keeps its row and never names a component that has another id;
    repeated rows are repeated in the result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()
    labels = component_labels(near_links(distinct.select("fp", "copies"), max_distance))
    labels = labels.withColumnsRenamed({"node": "fp", "component": "root"})
    rooted = distinct.join(labels, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = skew_join(rooted, smallest, "root").select("fp", "component_id")
    text = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return skew_join(prints, classes, "fp").select("doc_id", text.alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
