"""Exact search for the vectors with the largest inner products, without random access.

Every dimension is a list of the vectors sorted by their value there. A query
reads each list from the end that suits the sign of its own value, all to the
same depth. What was read gives each vector a lower and an upper bound: values
not read yet lie between the last one read and the end of the list (after
Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2003).
Reading stops once few vectors can still reach the best ``k`` lower bounds;
only the final scores of those are then worked out.

Vectors and queries meet in cells of bounded size, one cell for each block of
vectors and block of queries, so memory does not grow with the tables.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.llm.vectors import finite_vectors, matrix
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

TOP = 5
SCALE = 256
QUERY_EVERY = 50
BLOCK_ROWS = 4096
BLOCK_QUERIES = 4096
# Queries whose bounds are held at once.
BATCH = 256
# Shares of each list that are read before the bounds are compared.
DEPTHS = (0.5, 0.7, 0.85, 1.0)
# Reading stops when at most this share of the vectors can still qualify.
FEW = 0.02

FOUND = "query_id bigint, vec_id bigint, score bigint"


class SortedLists:
    """A block of vectors as one sorted list per dimension."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float64)
        self.sorted = np.sort(self.rows, axis=0)

    def bounds(self, queries: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after reading ``share`` of every list."""
        depth = max(1, math.ceil(share * len(self.rows)))
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        # Positive weights read from the largest value down, negative ones from the smallest up.
        high, low = self.sorted[-depth], self.sorted[depth - 1]
        upper = up @ np.maximum(self.rows, high).T + down @ np.minimum(self.rows, low).T
        if depth == len(self.rows):
            return upper, upper
        least = np.where(self.rows >= high, self.rows, self.sorted[0])
        most = np.where(self.rows <= low, self.rows, self.sorted[-1])
        return up @ least.T + down @ most.T, upper


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int = TOP
) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of the ``k`` best rows of each query, its own row left out."""
    lists, found = SortedLists(rows), []
    # Bounds are sums of floating-point products; this much covers their rounding.
    slack = 2.0**-44 * rows.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    for start in range(0, len(queries), BATCH):
        reading = np.arange(start, min(start + BATCH, len(queries)))
        for share in DEPTHS:
            lower, upper = lists.bounds(queries[reading].astype(np.float64), share)
            own = query_ids[reading][:, None] == ids
            kth = np.partition(np.where(own, -np.inf, lower), -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            able = (upper >= kth[:, None] - slack) & ~own
            ready = (able.sum(axis=1) <= max(k, FEW * len(ids))) | (share == DEPTHS[-1])
            for at, candidates in zip(reading[ready], able[ready], strict=True):
                near = np.flatnonzero(candidates)
                scores = rows[near] @ queries[at]
                best = np.lexsort((ids[near], -scores))[:k]
                found += zip([int(query_ids[at])] * len(best), ids[near][best].tolist(), scores[best].tolist(), strict=True)
            reading = reading[~ready]
            if not len(reading):
                break
    return found


def _search_cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    sides = [t.column("x").combine_chunks() for t in (queries, vectors)]
    width = max((n for side in sides for n in side.value_lengths().to_pylist()), default=0)
    found = []
    if len(queries) and len(vectors):
        q_ids, ids = (t.column("vec_id").to_numpy() for t in (queries, vectors))
        found = best_matches(q_ids, matrix(sides[0], width), ids, matrix(sides[1], width))
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(c, pa.int64()) for c in columns), strict=True)))


def top_matches(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the :data:`TOP` vectors of largest inner product for each query.

    Both inputs have ``vec_id`` and ``x``, whole numbers small enough for
    64-bit scores. Of equal scores the smaller id comes first, and a query
    never finds its own id. Rows without an id are left out; of rows that share
    one, the largest vector counts. Shorter vectors end in zeros.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors, queries = (
        t.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("x").alias("x")).checkpoint() for t in (vectors, queries)
    )
    blocks, query_blocks = math.ceil(vectors.count() / BLOCK_ROWS) or 1, math.ceil(queries.count() / BLOCK_QUERIES) or 1

    def cells(side: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        meets = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return side.select("vec_id", "x", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), meets)

    asked = cells(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    held = cells(vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    found = asked.cogroup(held).applyInArrow(_search_cell, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector (by id) among all others."""
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings"), SCALE)
    return top_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
