"""Line-first cleaning with DataFrame functions only.

Every line of a text is judged by itself: lines that break a punctuation,
navigation or boilerplate rule are removed, and a document that loses too much
of its text that way is rejected. Few-word texts and texts that keep repeating
the same passages are rejected whatever their lines look like.

Boilerplate is what many texts share although the rest of them differs: a
footer, a licence note, a cookie banner, in any language. Near copies of one
text share lines too, but they are one text in many versions, and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.words import WHITE, split_words
from leadloom.sources.tables import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# A document is rejected when removed lines held more than this share of its words.
MAX_REMOVED_SHARE = 0.3
# Punctuation: markup symbols per character of a line, and the number of words
# that a line may run on without any punctuation mark.
MAX_SYMBOL_SHARE = 0.05
MAX_UNPUNCTUATED_WORDS = 60
# Navigation: separators of a menu, breadcrumb or table row in one line.
MIN_SEPARATORS = 3
_SYMBOLS = r"[#*$%&|<>]"
_SEPARATORS = r"[|·•»›]"
_ODD = r"[#*$%&|<>·•»›]"
_MARKS = r"[.,;:!?…。！？、，]"
_CLAUSE_ENDS = r"[\n.,;:!?…。！？、，]+"
# Boilerplate: a line that so many different texts hold, and more than this share of
# all lines. No more than 1 / MIN_LINE_SHARE lines can reach that share, so the set fits every task.
MIN_SHARING_TEXTS = 20
MIN_LINE_SHARE = 1 / 10_000
# Share of those texts that must differ beyond the line; versions of one text hardly do.
MIN_UNRELATED_SHARE = 0.5


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def _characters(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))


def repeated_words(words: Column) -> Column:
    """Number of words inside any eight-word passage that the text holds twice or more."""
    window = REPEAT_WINDOW

    def doubled(hashes: Column, reach: int) -> Column:
        # The hash of a passage joins those of its halves; the shift keeps their order.
        return _let(hashes, lambda h: F.transform(h, lambda x, at: x.bitwiseXOR(F.shiftleft(F.get(h, at + reach), reach))))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def covered(found: Column) -> Column:
        # Equal passages stand side by side once sorted.
        order = F.array_sort(F.transform(found, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        twice = _let(order, lambda o: F.filter(o, lambda x, i: same(x, F.get(o, i - 1)) | same(x, F.get(o, i + 1))))
        starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
        return F.aggregate(
            starts,
            start,
            lambda sum_, at: F.struct(
                (at + window).alias("end"), (sum_["words"] + at + window - F.greatest(at, sum_["end"])).alias("words")
            ),
            lambda sum_: sum_["words"],
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for reach in (1, 2, 4):
        hashes = doubled(hashes, reach)
    passages = F.slice(hashes, 1, F.size(words) - window + 1)
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(_let(passages, count))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE)))


def shared_lines(documents: DataFrame) -> list[int]:
    """Hashes of the boilerplate lines of ``documents``, at most ``1 / MIN_LINE_SHARE`` of them.

    Copies of a text count once. Versions of a text mostly agree in the smallest
    and in the largest hash of all their clauses, as edits here and there seldom
    change them. Both are compared, since one may be that of the shared line.
    """
    texts = documents.select("text").where(F.btrim("text", F.lit(WHITE)) != "")
    n_lines = texts.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 0
    if n_lines < MIN_SHARING_TEXTS:
        return []
    clauses = F.transform(F.split("text", _CLAUSE_ENDS), lambda clause: F.when(clause != "", F.xxhash64(clause)))
    held_lines = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    # Hashed before the lines are set apart, which would repeat the work for each of them.
    hashed = texts.select(
        F.xxhash64("text").alias("text"),
        clauses.alias("clauses"),
        F.array_remove(held_lines, F.xxhash64(F.lit(""))).alias("lines"),
    )
    ends = hashed.select("text", F.array_min("clauses").alias("low"), F.array_max("clauses").alias("high"), "lines")
    lines = ends.select("text", "low", "high", F.explode("lines").alias("line"))
    unrelated = F.greatest(F.countDistinct("low"), F.countDistinct("high"))
    held = lines.groupBy("line").agg(F.countDistinct("text").alias("texts"), unrelated.alias("unrelated"))
    many = F.col("unrelated") >= max(MIN_SHARING_TEXTS, n_lines * MIN_LINE_SHARE)
    shared = held.where(many & (F.col("unrelated") >= F.col("texts") * MIN_UNRELATED_SHARE))
    return [row["line"] for row in shared.select("line").collect()]


def judge_line(line: Column, boilerplate: list[int]) -> Column:
    """A line with its number of markup symbols and whether it breaks a rule: ``(line, symbols, fails)``.

    ``boilerplate`` has the hashes of the lines that many texts share.
    """

    def verdict(symbols: Column) -> Column:
        marked_up = symbols > F.length(line) * MAX_SYMBOL_SHARE
        navigation = line.rlike(_ODD) & (_characters(line, _SEPARATORS) >= MIN_SEPARATORS)
        # A word and its gap take two characters at least.
        long = F.length(line) > 2 * MAX_UNPUNCTUATED_WORDS
        run_on = long & ~line.rlike(_MARKS) & (F.size(split_words(line)) > MAX_UNPUNCTUATED_WORDS)
        fails = marked_up | navigation | run_on
        if boilerplate:
            fails = fails | _line_hash(line).isin(boilerplate)
        return F.struct(line.alias("line"), symbols.alias("symbols"), fails.alias("fails"))

    return _let(F.when(line.rlike(_SYMBOLS), _characters(line, _SYMBOLS)).otherwise(F.lit(0)), verdict)


def judge_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with one more column ``quality``, a struct of measures, verdict and cleaned text.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``cleaned`` (the text
    without failed lines; the text itself when no line fails). A null text has
    no words and is rejected; repeated rows are judged alike; an input column
    named ``quality`` is replaced, all others are kept as they are. Boilerplate
    is sought in all of ``documents`` first, which runs two Spark jobs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    boilerplate = shared_lines(documents)
    judged_lines = F.transform(F.split(text, "\n"), lambda line: judge_line(line, boilerplate))
    measured = documents.withColumn("__words", split_words(text)).withColumn("__judged", judged_lines)
    filled = F.filter(F.transform("__judged", lambda x: x["line"]), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    measured = measured.withColumn("__lines", filled)
    n_words = F.size("__words").cast("bigint")
    repeat = repeated_words(F.col("__words")).cast("bigint")
    failed = F.filter("__judged", lambda x: x["fails"])
    removed = F.aggregate(failed, F.lit(0), lambda sum_, x: sum_ + F.size(split_words(x["line"])))
    judged = measured.withColumn(
        "__measures",
        F.struct(
            n_words.alias("n_words"),
            F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
            F.aggregate("__judged", F.lit(0), lambda sum_, x: sum_ + x["symbols"]).cast("bigint").alias("n_symbols"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
            repeat.alias("n_repeat_words"),
            removed.alias("removed"),
        ),
    )
    m = F.col("__measures")
    base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    cleaned = F.array_join(F.transform(F.filter("__judged", lambda x: ~x["fails"]), lambda x: x["line"]), "\n")
    quality = F.struct(
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"),
        (~base_failed & (m["removed"] <= m["n_words"] * MAX_REMOVED_SHARE)).alias("kept"),
        F.when(m["removed"] == 0, F.col("text")).otherwise(cleaned).alias("cleaned"),
    )
    return judged.withColumn("quality", quality).drop("__words", "__lines", "__judged", "__measures")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    judged = judge_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col("quality")[c].alias(c) for c in measures])
