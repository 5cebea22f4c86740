"""Scalar column functions on hand-written values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from leadloom.functions import text

SLUGS = [(" Acme, Inc. ", "acmeinc"), ("\tBolt & Co ", "bolt&co"), ("a\tb-c", "a\tb-c"), (" ., ", ""), (None, None)]
NAMES = [
    ("Solo", "Solo", ""),
    ("Ann  Lee", "Ann", " Lee"),
    (" Lead", "", "Lead"),
    ("Dr. Bo Park, PhD", "Dr.", "Bo Park, PhD"),
    (None, "", ""),
]
DOMAINS = [("a@Acme.example", "Acme.example"), ("a@b@c", "b"), ("a@", ""), ("no-at-sign", None), (None, None)]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", SLUGS)
def test_company_slug(spark, value, expected):
    assert _one(spark, value, text.company_slug) == expected


@pytest.mark.parametrize("value,first,last", NAMES)
def test_name_split(spark, value, first, last):
    assert _one(spark, value, text.first_name) == first
    assert _one(spark, value, text.last_name) == last


def test_name_split_matches_python_split(spark):
    samples = ["a b c", "a", "", " ", "  x  y ", "é ü", "x\ty z"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    rows = df.select("v", text.first_name("v").alias("f"), text.last_name("v").alias("l")).collect()
    for r in rows:
        assert r["f"] == r["v"].split(" ")[0]
        assert r["l"] == " ".join(r["v"].split(" ")[1:])


@pytest.mark.parametrize("value,expected", DOMAINS)
def test_email_domain(spark, value, expected):
    assert _one(spark, value, text.email_domain) == expected


def test_ws_is_python_whitespace():
    assert sorted(text.WS) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


def test_strip_ws_matches_python_strip(spark):
    samples = ["　a b ", "\x85x\xa0", "\t\n", "plain", "​zero-width​"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    for r in df.select("v", text.strip_ws("v").alias("s")).collect():
        assert r["s"] == r["v"].strip()


def test_na_tokens_become_null_but_near_tokens_stay(spark):
    values = [*text.NA_TOKENS, " NA", "na", "None ", "Nan", "value"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", text.na_to_null("v").alias("n")).collect()}
    for t in text.NA_TOKENS:
        assert got[t] is None
    for keep in (" NA", "na", "None ", "Nan", "value"):
        assert got[keep] == keep


def test_url_helpers(spark):
    df = spark.createDataFrame([("HTTPS://X/in/a//",), ("x/in/b?u=1",), (None,)], "v string")
    rows = df.select(text.lower_no_slash("v").alias("l"), text.drop_query("v").alias("q")).collect()
    assert [r["l"] for r in rows] == ["https://x/in/a/", "x/in/b?u=1", None]
    assert [r["q"] for r in rows] == ["HTTPS://X/in/a//", "x/in/b", None]
