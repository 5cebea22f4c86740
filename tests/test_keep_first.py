"""keep_first against a plain "first row per key" on random rows with nulls, copies and a hot key."""

import random

import pytest
from pyspark.sql import functions as F

from leadloom.operators.dedup import keep_first, order_key


def rows(seed, n=400):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = None if rnd.random() < 0.1 else ("hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 40)}")
        link = None if rnd.random() < 0.2 else rnd.randint(0, 3)
        out.append((key, rnd.randint(1, 3), rnd.randint(0, 50), link, f"v{i}"))
    out.extend(out[: n // 10])  # exact copies of some rows
    return out


def first_per_key(data, sort_key):
    best = {}
    for r in data:
        k = r[0]
        if k not in best or sort_key(r) < sort_key(best[k]):
            best[k] = r
    return best


@pytest.mark.parametrize("seed", [11, 12])
def test_first_in_export_order_nulls_first(spark, seed):
    data = rows(seed)
    df = spark.createDataFrame(data, "key string, export_no int, row_no int, link_ord int, payload string")
    got = {r["key"]: (r["export_no"], r["row_no"], r["link_ord"]) for r in
           keep_first(df.repartition(5), ["key"], ["export_no", "row_no", "link_ord"]).collect()}

    def export_order(r):
        return (r[1], r[2], r[3] is not None, r[3] if r[3] is not None else 0, r[4])

    want = first_per_key(data, export_order)
    assert got == {k: (v[1], v[2], v[3]) for k, v in want.items()}


def test_nulls_last_and_last(spark):
    data = rows(5)
    df = spark.createDataFrame(data, "key string, export_no int, row_no int, link_ord int, payload string")
    nl = {r["key"]: r["link_ord"] for r in keep_first(df, ["key"], order_key("link_ord", nulls_last=True)).collect()}
    for k, v in nl.items():
        links = [r[3] for r in data if r[0] == k]
        non_null = [x for x in links if x is not None]
        assert v == (min(non_null) if non_null else None)
    last = {r["key"]: r["row_no"] for r in keep_first(df, ["key"], [F.col("row_no")], ["key", "row_no"], last=True).collect()}
    for k, v in last.items():
        assert v == max(r[2] for r in data if r[0] == k)
