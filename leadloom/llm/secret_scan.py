"""Secrets in text: known forms, and strings that a battery of randomness tests finds random.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal runs. For every other long string of key characters the
encoding is inferred from its alphabet, and three tests ask whether it could
be ordinary text: chi-squared uniformity over the alphabet, runs of character
classes, and serial correlation of neighbours. Long strings are tested with
more power than short ones, and there are far more short ones, so the rate of
false discoveries is controlled (Benjamini-Hochberg) within each encoding and
length band over the whole corpus.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.words import SPANS, count_kind, hashed, redact, spans_text
from leadloom.sources.tables import read_table

KINDS = ("assign", "access", "hex")
MIN_RANDOM_LENGTH = 20
FALSE_DISCOVERY_RATE = 0.01
MAX_SERIAL_Z = 3.0
# Share of neighbours of different class (digit, upper, lower, sign) in ordinary compound words.
ORDINARY_CHANGES = 0.08
# Name, characters, and the chance that two characters of ordinary strings agree.
ENCODINGS = (
    ("hex", frozenset("0123456789abcdef"), 0.13),
    ("hex", frozenset("0123456789ABCDEF"), 0.13),
    ("base32", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), 0.08),
    ("base64", frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="), 0.065),
)

_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

SCAN = f"spans {SPANS}, strings array<struct<start:int,end:int,band:string,score:int>>"


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Known forms as ``(kind, start, end)`` in code points, by start, then kind."""
    found = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _kind_of_character(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3


def randomness(string: str) -> tuple[str, int] | None:
    """Encoding and length band of a string with ten times -log10 of its chance as ordinary text.

    None for strings of digits only and for strings outside all encodings.
    """
    n, counts = len(string), Counter(string)
    used = set(counts)
    match = next(((name, chars, agree) for name, chars, agree in ENCODINGS if used <= chars), None)
    if match is None or string.isdigit():
        return None
    name, chars, agree = match
    size = len(chars)
    band = f"{name}:{n.bit_length()}"
    # Uniformity: ordinary strings give a noncentral chi-squared that grows with their length.
    chi2 = sum(c * c for c in counts.values()) * size / n - n
    shift = n * (size * agree - 1)
    z = (chi2 - (size - 1 + shift)) / math.sqrt(2 * (size - 1 + 2 * shift))
    uniform = -math.log10(max(0.5 * math.erfc(-z / math.sqrt(2)), 1e-40))
    # Runs: Chernoff's bound on so many class changes.
    kinds = [_kind_of_character(c) for c in string]
    rate = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / (n - 1)
    runs = 0.0
    if rate > ORDINARY_CHANGES:
        rest = (1 - rate) * math.log((1 - rate) / (1 - ORDINARY_CHANGES)) if rate < 1 else 0.0
        runs = (n - 1) * (rate * math.log(rate / ORDINARY_CHANGES) + rest) / math.log(10)
    # Serial correlation: alphabets in order and repeated patterns are no secrets.
    places = {c: i for i, c in enumerate(sorted(chars))}
    codes = [places[c] for c in string]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False)) / spread if spread else 1.0
    if abs(serial) * math.sqrt(n) > MAX_SERIAL_Z:
        return band, 0
    return band, int(10 * min(uniform, runs))


def scan_text(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, str, int]]]:
    """Known secrets of a text, and its tested strings outside them as ``(start, end, band, score)``."""
    if not text or max(map(len, text.split()), default=0) < 12 and "=" not in text and ":" not in text:
        return [], []
    known = known_secrets(text)
    strings = []
    for m in _LONG.finditer(text):
        start, end = m.span()
        if not any(s < end and start < e for _, s, e in known) and (tested := randomness(m[0])):
            strings.append((start, end, *tested))
    return known, strings


def _scan(text: Column) -> Column:
    @F.pandas_udf(SCAN)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan_text(t) for t in texts], columns=["spans", "strings"])

    return run(text)


def discovery_limits(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, int]:
    """Least score per band at which strings count as random, over all of ``documents``.

    Only a histogram of scores leaves the executors: at most 401 rows for each
    encoding and each doubling of length.
    """
    tested = documents.select(F.explode(_scan(F.col("text"))["strings"]).alias("s"))
    bands: dict[str, Counter] = {}
    for band, score, n in tested.groupBy("s.band", "s.score").count().collect():
        bands.setdefault(band, Counter())[score] = n
    limits = {}
    for band, scores in bands.items():
        total, above = sum(scores.values()), 0
        for score in sorted(scores, reverse=True):
            above += scores[score]
            if 10 ** (-score / 10) <= rate * above / total:
                limits[band] = score
    return limits


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``documents`` with ``secrets``, an array of ``(kind, start, end)`` spans in code points, by start.

    Kinds are ``assign``, ``access``, ``hex`` and, for strings that only the
    randomness tests find, ``random``. A null or empty text has none. An input
    column named ``secrets`` is replaced; repeated rows get equal results.
    """
    limits = discovery_limits(documents, rate)
    least = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else None
    found = documents.withColumn("secrets", _scan(F.col("text")))
    spans = F.col("secrets.spans")
    if least is None:
        return found.withColumn("secrets", spans)

    def span(s: Column) -> Column:
        return F.struct(F.lit("random").alias("kind"), s["start"].alias("start"), s["end"].alias("end"))

    random = F.filter("secrets.strings", lambda s: F.coalesce(s["score"] >= F.try_element_at(least, s["band"]), F.lit(False)))

    def by_start(a: Column, b: Column) -> Column:
        return F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)

    every = F.when(F.size(random) == 0, spans).otherwise(F.array_sort(F.concat(spans, F.transform(random, span)), by_start))
    return found.withColumn("secrets", every)


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each span replaced by ``mask``."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        return pd.Series(
            [redact(t, [(s["start"], s["end"], mask) for s in x]) for t, x in zip(texts, all_spans, strict=True)],
            dtype=object,
        )

    return replace(text, spans)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in KINDS],
        hashed(spans_text(known)).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )
