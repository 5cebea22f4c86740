"""Mixing sources to target weights by Pareto order sampling.

Each source has a target size in words. A target of ``r`` times the source's
size gives every document ``floor(r)`` certain whole copies. The rest is an
sample of fixed size with probability proportional to size: every document draws
random odds, which are divided by its inclusion odds, and documents enter in the order of
this quotient until the words that are still needed are reached (Rosen, "On
sampling with probability proportional to size", 1997).

Only sizes, sources and quotients are shuffled. The place where a source's
sample ends is found from a histogram of its quotients, so a source with much
of all documents is neither sorted nor gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.llm.words import split_words
from leadloom.operators.joins import skew_join
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2
SEED = 42
# Steps of the histogram of quotients; a source's sample may miss its size by one step.
STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Weights are dealt in order of source name, null last. Targets share
    ``share`` times all words by weight; a target stops at ``max_copies``
    times its source's size, and its excess is shared out again by weight.
    That comes to one level: every target is its weight times the level, or
    its limit if that is less. ``share`` may not exceed ``max_copies``.
    """
    if share > max_copies:
        raise ValueError("the mix asks for more words than max_copies of every document hold")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", dealt).withColumn("limit", F.col("source_size") * float(max_copies))
    every = Window.partitionBy(F.lit(1))
    by_limit = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_limit.rowsBetween(0, Window.unboundedFollowing)
    words = F.sum("source_size").over(every) * share
    level = (words - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(from_here)
    levelled = limited.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return levelled.select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))


def inclusion_rates(by_size: DataFrame) -> DataFrame:
    """``(name, rate)`` from ``(name, size, words, needed)``, one row for each size of a source's documents.

    A document of ``size`` words has the inclusion probability ``rate * size``,
    or 1 if that is more, so that a source's expected words are those needed.
    With the largest documents certain, the others share what is left; the
    highest rate that this gives is the one where none of them exceeds 1.
    """
    by = Window.partitionBy("name").orderBy(F.desc("size"))
    certain = F.coalesce(F.sum("words").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("size").cast("double")).over(by.rowsBetween(0, Window.unboundedFollowing))
    rates = by_size.withColumn("rate", F.when(rest > 0, (F.col("needed") - certain) / rest))
    return rates.groupBy("name").agg(F.greatest(F.coalesce(F.max("rate"), F.lit(0.0)), F.lit(0.0)).alias("rate"))


def _quotient(doc_id: Column, size: Column, rate: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as a histogram step from 0 to STEPS - 1."""
    drawn = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    inclusion = F.least(F.lit(1.0), F.greatest(size, F.lit(1)) * rate)
    # drawn / (1 - drawn) over inclusion / (1 - inclusion), as a share of itself plus 1
    over, under = drawn * (1 - inclusion), (1 - drawn) * inclusion
    return F.least(F.floor(over / (over + under) * STEPS), F.lit(STEPS - 1)).cast("int")


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """``(doc_id, size, source_size, target, copies)``: how often the mix takes every document.

    ``size`` counts words, ``source_size`` and ``target`` those of the
    document's source. Null and empty texts have size 0 and never count
    towards a target; a null source is a source of its own. The random odds
    depend on ``doc_id`` and ``seed`` alone, so reruns agree, and rows that share a
    ``doc_id`` in one source are taken or left together.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    size = F.size(split_words(F.col("text"))).cast("bigint")
    # A null source is named "n" and others get the prefix "s", so joins match them all.
    name = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n"))
    drawn = documents.select("doc_id", name.alias("name"), size.alias("size"))
    drawn = drawn.checkpoint()
    by_size = drawn.groupBy("name", "size").agg(F.sum("size").alias("words")).checkpoint()
    sizes = by_size.groupBy("name").agg(F.sum("words").alias("source_size"))
    source = F.when(F.col("name") != "n", F.expr("substring(name, 2)"))
    targets = source_targets(sizes.select(source.alias("source"), "source_size"), weights, share, max_copies)
    targets = targets.select(
        F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n")).alias("name"), "source_size", "target"
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("int")).checkpoint()
    needed = F.col("target") - F.col("whole") * F.col("source_size")
    rates = inclusion_rates(by_size.join(targets.select("name", needed.alias("needed")), "name"))
    step = _quotient(F.col("doc_id"), F.col("size"), F.col("rate"), seed)
    drawn = skew_join(drawn, rates, "name").select("doc_id", "name", "size", step.alias("step")).checkpoint()
    steps = drawn.groupBy("name", "step").agg(F.sum("size").alias("words"))

    # The sample ends after the step that brings its words closest to what is needed.
    so_far = F.sum("words").over(Window.partitionBy("name").orderBy("step"))
    ends = steps.withColumn("so_far", so_far).join(targets, "name")
    ends = ends.withColumn("miss", F.abs(F.col("so_far") - needed))
    best = ends.groupBy("name").agg(F.min(F.struct("miss", "step")).alias("end"), F.first(needed).alias("needed"))
    last = F.when(F.col("end.miss") < F.col("needed"), F.col("end.step")).otherwise(-1)
    plan = targets.join(best.select("name", last.alias("last")), "name").checkpoint()
    copies = F.col("whole") + F.when(F.col("step") <= F.col("last"), 1).otherwise(0)
    return skew_join(drawn, plan, "name").select("doc_id", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
