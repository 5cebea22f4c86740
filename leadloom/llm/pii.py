"""Personal data in text, and the words around it that would give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. Removing them is not enough where another word of the text, such as a
name, always comes with the same address. How much a word tells is estimated from the whole
corpus: the pointwise mutual information of the word and the protected value,
as a share of the information that the value itself carries. Words above a
first threshold are generalised to a neutral term, and above a second they are
removed (after Sanchez and Batet, "C-sanitized", 2016). A word counts only if
it meets the value in more texts than chance explains.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.words import SPANS, count_kind, hashed, redact, spans_text
from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

KINDS = ("email", "ip", "card", "phone")
# Share of a value's information that a word may tell.
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
# Texts that must show a word together with a value: one meeting is no evidence.
LEAST_TEXTS = 2
# Odds, over all words of the corpus, that any of them meets a value this often by chance.
CHANCE = 0.05

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TERM_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SCAN = f"spans {SPANS}, entities array<bigint>, words array<struct<term:string,start:int,end:int,free:boolean>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Each address is found from its "@" outwards, so a long run of letters is read once.
    free, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        while domain and start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def personal_values(text: str) -> list[tuple[str, int, int]]:
    """Personal data by form as ``(kind, start, end)`` in code points, by kind, then start."""
    found = [("email", *span) for span in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"]
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def _key(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "replace")), "big", signed=True)


def scan_text(text: str | None) -> tuple[list, list, list]:
    """Personal values of a text, their keys, and, if there are any, all its words: free ones stand outside the values."""
    values = personal_values(text or "")
    if not values:
        return [], [], []
    words, taken, at = [], sorted((a, b) for _, a, b in values), 0
    for m in _TERM.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        words.append((m[0], start, end, at == len(taken) or taken[at][0] >= end))
    return values, list({_key(text[a:b]) for a, b in taken}), words


def _scan(text: Column) -> Column:
    @F.pandas_udf(SCAN)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan_text(t) for t in texts], columns=["spans", "entities", "words"])

    return run(text)


def _word_counts(documents: DataFrame) -> DataFrame:
    """``(term, in_documents)``: in how many documents each word occurs, summed in each task before the shuffle."""
    words = documents.select(F.explode(F.array_distinct(F.split("text", _TERM_GAP))).alias("term"))
    return words.groupBy("term").agg(F.count(F.lit(1)).alias("in_documents"))


def _entity_groups(holders: DataFrame) -> DataFrame:
    """``(key, entity, with_value)``: the values of each text, those that always come together as one.

    Every figure of a value depends only on the texts that hold it. So the
    thousands of addresses of a directory page count as one value, and pairs of
    values and words stay few. Values in fewer than ``LEAST_TEXTS`` texts are
    left out.
    """
    held = holders.select("key", F.explode("entities").alias("value"))
    same_texts = F.xxhash64(F.bit_xor("key"), F.bit_xor(F.xxhash64("key")), F.count(F.lit(1)))
    figures = held.groupBy("value").agg(F.count(F.lit(1)).alias("with_value"), same_texts.alias("entity"))
    return skew_join(held, figures.where(F.col("with_value") >= LEAST_TEXTS), "value").drop("value").distinct()


def disclosing_terms(holders: DataFrame, documents: DataFrame) -> DataFrame:
    """``(key, actions)``: for each text with words that tell too much about one of its values, those words' actions.

    ``holders`` has a row ``(key, copies, entities, terms)`` for each different
    text that holds values. Copies of those texts count once; only the 64-bit
    keys of texts are compared for that, never the texts.
    """
    total = documents.count() - (holders.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    values = _entity_groups(holders).checkpoint()
    every_word = _word_counts(documents).checkpoint()
    vocabulary = max(every_word.count(), 1)
    terms = holders.select("key", "copies", F.explode("terms").alias("term"))
    repeated = terms.where("copies > 1").groupBy("term").agg(F.sum(F.col("copies") - 1).alias("repeated"))
    # Only texts that share a value with another text can show more than one meeting.
    terms = terms.select("key", "term").join(values.select("key").distinct(), "key", "left_semi")
    met = terms.groupBy("term").agg(F.count(F.lit(1)).alias("in_holders")).where(F.col("in_holders") >= LEAST_TEXTS)
    in_texts = F.col("in_documents") - F.coalesce("repeated", F.lit(0))
    known = met.join(every_word, "term").join(repeated, "term", "left").select("term", in_texts.alias("in_texts"))
    # A word can only tell enough if it is rare for how often the value occurs; other pairs are not made.
    most = F.col("with_value") * F.pow(F.lit(total) / F.col("with_value"), F.lit(1.0001 - GENERALISE_AT))
    pairs = skew_join(terms, known, "term").join(values, "key").where(F.col("in_texts") <= most).checkpoint()
    figures = pairs.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("together"), F.first("with_value").alias("with_value"), F.first("in_texts").alias("in_texts")
    )
    information = F.log(F.lit(total) / F.col("with_value"))
    usual, seen = F.col("in_texts") / total, F.col("together") / F.col("with_value")
    # Chernoff's bound on the odds that a word of this frequency is in so many of the value's texts.
    missing = F.when(seen < 1, (1 - seen) * F.log((1 - seen) / (1 - usual))).otherwise(0)
    odds = -F.col("with_value") * (seen * F.log(seen / usual) + missing)
    proven = (F.col("together") >= LEAST_TEXTS) & (seen > usual) & (odds + math.log(vocabulary) <= math.log(CHANCE))
    told = F.when(proven & (information > 0), F.log(seen / usual) / information)
    action = F.when(told >= REMOVE_AT, "remove").when(told >= GENERALISE_AT, "generalise")
    telling = figures.select("entity", "term", action.alias("action")).where("action IS NOT NULL")
    marked = skew_join(pairs.select("key", "entity", "term"), telling, ["entity", "term"])
    marked = marked.groupBy("key", "term").agg(F.max("action").alias("action"))  # "remove" comes last
    return marked.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("term", "action"))).alias("actions"))


def find_personal_data(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of ``documents`` with ``personal``, an array of ``(kind, start, end)`` spans.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``, then ``generalise``
    and ``remove`` for words that disclose one of them, each by start in code
    points. A null or empty text has none; repeated rows get equal results. An
    input column named ``personal`` is replaced.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = [c for c in columns if c != "personal"]
    scanned = documents.select(*columns, _scan(F.col("text")).alias("personal"), F.xxhash64("text").alias("__key"))
    scanned = scanned.withColumn("__key", F.when(F.size("personal.spans") > 0, F.col("__key"))).checkpoint()
    holders = scanned.where("__key IS NOT NULL").select(
        F.col("__key").alias("key"), "personal.entities", F.array_distinct("personal.words.term").alias("terms")
    )
    same = holders.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    different = holders.dropDuplicates(["key"]).join(same, "key").checkpoint()
    telling = disclosing_terms(different, documents.select("text"))
    joined = skew_join(scanned, telling.withColumnRenamed("key", "__key"), "__key", "left")
    words = F.filter("personal.words", lambda w: w["free"] & F.map_contains_key("actions", w["term"]))
    marks = F.transform(words, lambda w: F.struct(F.element_at("actions", w["term"]).alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    every = F.concat("personal.spans", F.coalesce(F.array_sort(marks), F.array().cast(SPANS)))
    return joined.select(*columns, every.alias("personal"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with values and telling words replaced by their kind, or removed."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        words = {k: f"[{k.upper()}]" for k in KINDS} | {"generalise": "[TERM]", "remove": ""}
        return pd.Series(
            [redact(t, [(s["start"], s["end"], words[s["kind"]]) for s in x]) for t, x in zip(texts, all_spans, strict=True)],
            dtype=object,
        )

    return replace(text, spans)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the values, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    values = F.filter("personal", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *[count_kind(F.col("personal"), kind).alias(f"n_{kind}") for kind in KINDS],
        hashed(spans_text(values)).alias("base_sha256"),
        spans_text(F.col("personal")).alias("spans"),
    )
