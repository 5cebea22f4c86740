"""Spelling variants: each word's most used form that is one letter away.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Near words are found with pivotal grams (after Deng, Li and
Feng, "A pivotal prefix based filtering algorithm for string similarity
search", 2014). The bigrams of a word are ordered by how rare they are. Its
*prefix* is the rarest three, which always hold two that do not overlap; the
rarest such two are its *pivots*. One edit can break only one pivot. So of two
near words, the one whose prefix ends earlier in the order has an unbroken
pivot in the prefix of the other, and that bigram's place is limited by the
text around it, which differs on one side only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form must be used this many times as often as the word it replaces.
FORM_RATIO = 5
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Of three bigrams of a word, two never overlap.
PREFIX_GRAMS = 3


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def letter_runs(documents: DataFrame) -> DataFrame:
    """Every run of letters in the texts, as column ``run`` with the columns of ``documents`` but ``text``."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]+"), F.lit(0))
    return documents.select(*[c for c in documents.columns if c not in ("text", "run")], F.explode(runs).alias("run"))


def word_counts(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: how often each run of at least ``min_letters`` letters occurs, from ``min_count`` on.

    Only A-Z are lower-cased. Repeated rows count each time, null runs never.
    """
    written = runs.where(F.length("run") >= min_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    counts = written.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two ``(place, uses)`` bigrams that do not overlap and have the fewest uses in all.

    Goes through the bigrams in text order once. For each it needs only the
    rarest bigram that ends before it, so a pair is never tried twice.
    """
    pair, one, last = None, None, None
    for at, uses in grams:
        ended = one if last and last[1] == at - 1 else min(filter(None, (one, last)), default=None)
        if ended and (not pair or ended[0] + uses < pair[0]):
            pair = ended[0] + uses, ended[1], at
        one, last = min(filter(None, (one, last)), default=None), (uses, at)
    return pair[1:]


def _keys(word: str, at: int) -> Iterator[int]:
    """Hashes of what two near words have in common if the bigram at ``at`` is in both and unbroken.

    They are equal on one side of it. On the other side they have one edit, so
    they are equal in the first or in the last half of that side.
    """
    for side, same, rest in (("<", word[: at + 2], word[at + 2 :]), (">", word[at:], word[:at])):
        # Rests whose lengths differ by one have one of these two halves in common.
        for half in {len(rest) // 2, max(len(rest) - 1, 0) // 2}:
            for piece in {rest[:half], rest[len(rest) - half :]}:
                yield xxhash.xxh64_intdigest(f"{side}{half} {same} {piece}") - (1 << 63)


def signature(word: str, uses: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """``(letters, asked, listed)``: a bit for each letter with an odd count, and the keys of pivots and of the prefix."""
    letters = 0
    for c in word:
        letters ^= 1 << ord(c) % 63
    grams = sorted((uses[word[i : i + 2]], word[i : i + 2], i) for i in range(len(word) - 1))
    # Every use of the prefix's last bigram belongs to the prefix.
    prefix = sorted((i, n) for n, gram, i in grams if (n, gram) <= grams[PREFIX_GRAMS - 1][:2])
    asked = {k for at in pivots(prefix) for k in _keys(word, at)}
    return letters, list(asked), list({k for at, _ in prefix for k in _keys(word, at)})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of near words, in both directions.

    ``words`` has distinct ``word`` of at least four of the letters that
    :func:`word_counts` gives, and ``n``. Those letters are 90, so there are at
    most 8,100 bigrams; their counts go to every task.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))
    uses = {r[0]: r[1] for r in words.select(F.explode(pairs).alias("gram")).groupBy("gram").count().collect()}

    @F.pandas_udf("letters bigint, asked array<bigint>, listed array<bigint>")
    def signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([signature(w, uses) for w in batch], columns=["letters", "asked", "listed"])

    known = words.select("word", "n", signatures("word").alias("s")).checkpoint()
    asked = known.select("word", "n", "s.letters", F.explode("s.asked").alias("key"))
    listed = known.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("s.letters").alias("near_letters"), F.explode("s.listed").alias("key")
    )
    # One edit changes the count of two letters at most; this spares most of the exact comparisons.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    one_edit = alike & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    one, other = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    found = skew_join(listed, asked, "key").where(one_edit).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return found.distinct().select(both_ways).select("pair.a.*", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for words with a form: where following the forms ends. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = skew_join(roots, further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")).checkpoint()


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word.

    ``form`` is the most used near word (of equals, the first in code-point
    order) if it is used at least ``ratio`` times as often, else null. ``root``
    is where following the forms ends: the word itself if it has none.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    judged = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    has_form = F.col("form_n") >= ratio * F.col("n")
    judged = judged.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.form")).alias("form"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
