"""Landed files as the exporting tools write them, and SQL over the landed tables.

The scraper exports reactions as headed CSV (quoted fields may span lines),
and the post link sheet exports as a headerless three-column grid. Both are
read as text with Spark's CSV reader and carry their file order as data:
``row_no`` / ``link_ord`` is the position of a record in its file, which is
what decides "first row wins" downstream.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadloom.sources.schemas import EXPORT_COLUMNS, REACTIONS, TABLE_SCHEMAS
from leadloom.sources.tables import read_table

_CSV = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _with_positions(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the record's position in its file, from 0, and ``__file``.

    With ``multiLine`` a CSV file is never split across tasks, so ids taken
    right at the scan increase in file order within each file; subtracting
    the file's smallest id gives the position. The per-file minimum is a
    grouped aggregate over files joined back by file.
    """
    ided = df.withColumn("__file", F.col("_metadata.file_path")).withColumn("__id", F.monotonically_increasing_id())
    first = ided.groupBy("__file").agg(F.min("__id").alias("__first"))
    return ided.join(first, "__file").withColumn(name, F.col("__id") - F.col("__first")).drop("__id", "__first")


def _header_layouts(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """``(column names, files)`` for each different first line among the files of ``path``."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
    )
    first = F.min_by("value", "id").alias("header")
    headers = lines.where("start = 0").groupBy("file").agg(first)
    layouts = headers.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()
    return [(next(csv.reader([r["header"].removeprefix("\ufeff")]), []), r["files"]) for r in layouts]


def read_export_csv(spark: SparkSession, path: str, export_no: int | None = None) -> DataFrame:
    """Read scraper export CSV files (headed, all text) into the reactions layout.

    Columns are taken by name in each file, so files may order them differently
    and extra columns are ignored; a missing export column is null. NA tokens
    stay as text (the jobs treat them as null). ``exported_at`` is the file's
    landing time; ``scraped_at`` is read from a ``scraped_at`` column when the
    export has one. ``export_no`` is the given number, or else the file's rank
    among the files of ``path`` by name, from 1.
    """
    parts = []
    for names, files in _header_layouts(spark, path):
        # Spark names the columns of one schema for all files, so each layout is a read of its own files.
        schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names))])
        raw = spark.read.schema(schema).options(header="true", **_CSV).csv(path)
        raw = raw.where(F.col("_metadata.file_path").isin(files))
        place = {name: F.col(f"c{i}") for i, name in reversed(list(enumerate(names)))}
        absent = F.lit(None).cast("string")
        picked = raw.select(
            *[place.get(c, absent).alias(c) for c in EXPORT_COLUMNS],
            place.get("scraped_at", absent).try_cast("timestamp_ntz").alias("scraped_at"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"),
        )
        parts.append(_with_positions(picked, "row_no"))
    if not parts:
        return spark.createDataFrame([], REACTIONS)
    placed = reduce(DataFrame.unionByName, parts)
    if export_no is None:
        # Ranked over the distinct file names only: one row per landed file.
        files = placed.select("__file").distinct()
        ranked = files.select("__file", F.dense_rank().over(Window.orderBy("__file")).alias("export_no"))
        placed = placed.join(ranked, "__file")
    else:
        placed = placed.withColumn("export_no", F.lit(export_no))
    return placed.select(
        F.col("export_no").cast("bigint"),
        F.col("row_no").cast("bigint"),
        "exported_at",
        "scraped_at",
        *EXPORT_COLUMNS,
    )


def read_link_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the post link sheet exported as a headerless grid: columns by position, blanks as ``""``.

    The first sheet row (the sheet's own header) stays as data, as in the
    sheet; ``link_ord`` is the row's position.
    """
    raw = spark.read.options(header="false", **_CSV).csv(path)
    cols = raw.columns
    named = raw.select(*[F.coalesce(F.col(cols[i]), F.lit("")).alias(n) for i, n in enumerate(("link", "post", "id"))])
    return _with_positions(named, "link_ord").select(F.col("link_ord").cast("bigint"), "link", "post", "id")


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(TABLE_SCHEMAS)) -> None:
    """Register the landed tables as temporary views under their table names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, data_dir: str, query: str, names: Iterable[str] = tuple(TABLE_SCHEMAS)) -> DataFrame:
    """The result of a Spark SQL ``query`` over the landed tables registered as views."""
    register_views(spark, data_dir, names)
    return spark.sql(query)
