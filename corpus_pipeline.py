"""The corpus pipeline: from raw documents to a training mix, in stages that each read what the last one wrote.

1. quality rules: failed lines leave each text, and rejected documents go;
2. near duplicates: one document of each group stays;
3. decontamination: passages shared with the benchmark are cut out;
4. secrets: found secrets are masked;
5. mix: every document is repeated as often as its source's target asks.

Each stage is ``stage(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. Columns that the stages do not know
pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import decontaminate, line_rules, mixing, secret_scan, simhash
from leadloom.sources.tables import read_table, scratch_dir


def _with_text(docs: DataFrame, source: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``source``, with a new text and its length."""
    renewed = source.withColumn("text", text)
    if "n_chars" in docs.columns:
        renewed = renewed.withColumn("n_chars", F.length("text").cast("bigint"))
    return renewed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cleaned texts of the documents that the line rules keep."""
    judged = line_rules.judge_lines(docs).where("quality.kept")
    return _with_text(docs, judged, F.col("quality.cleaned"))


def _row_key(*others: str) -> Column:
    """What tells rows apart even where ids are missing or repeated; rows without an id come last."""
    missing = F.col("doc_id").isNull().alias("missing")
    return F.struct(missing, "doc_id", F.xxhash64("text").alias("text"), *others)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Rows equal in id and text stay together."""
    rows = docs.withColumn("__row", _row_key())
    groups = simhash.near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(gone, "__row", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark; a text with nothing else goes."""
    found = decontaminate.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    left = found.where((F.size("found.hits") == 0) | (F.size("found.hits") < F.col("found.n_words")))
    return _with_text(docs, left, decontaminate.without_spans(F.col("text"), F.col("found.spans")))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    found = secret_scan.find_secrets(docs)
    return _with_text(docs, found, secret_scan.masked(F.col("text"), F.col("secrets")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A row for each copy of a document that the mix takes, numbered from 1 in ``copy``, which replaces such a column."""
    rows = docs.drop("copy").withColumn("__row", _row_key("source"))
    mixed = mixing.mix_sources(rows.select(F.col("__row").alias("doc_id"), "source", "text")).where("copies > 0")
    copies = mixed.select(F.col("doc_id").alias("__row"), F.col("copies").alias("__copies")).distinct()
    taken = rows.join(copies, "__row").withColumn("copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return taken.drop("__row", "__copies")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the session's checkpoint folder and read again."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
