"""Type-2 history of each person's headline across exports.

A person's rows, in export order, are cut into maximal runs of the same
headline; each run is one history row valid from the export of its first row
until the export where the next run starts. The history of new exports is
merged into a stored history by closing the open row and inserting the new
runs.

A stored history may instead follow one headline per export, starting from the
contacts already stored: see :func:`merge_exports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.operators.dedup import keep_first
from leadloom.plans import ingest
from leadloom.plans import sql as _sql
from leadloom.sources.tables import read_table, scratch_dir
from leadloom.sources.versions import current_version, rewrite

HISTORY_COLUMNS = ["profileLink", "occupation", "valid_from_export", "valid_to_export", "is_current"]


# Rows of one export per ordering block: run detection sorts at most this many
# rows of one person in one window partition, however active the person is.
BLOCK_ROWS = 1 << 16


def _runs(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """History rows from ``(profileLink, occupation, export_no, row_no)`` rows.

    A row starts a run when its headline differs from the previous row of the
    same person in ``(export_no, row_no)`` order. Rows are first compared
    inside blocks of ``(person, export_no, row_no // block_rows)``. Only rows
    where the headline may change and the last row of each block are then
    ordered per person, so someone with a third of all rows is spread over
    many tasks. A null ``export_no`` comes before all others.
    """
    block = F.floor(F.col("row_no") / F.lit(block_rows))
    in_block = Window.partitionBy("profileLink", "export_no", block).orderBy("row_no")
    of_person = Window.partitionBy("profileLink").orderBy("export_no", "row_no")

    def changed(before: str):
        return F.col(before).isNull() | (F.col(before) != F.col("occupation"))

    edges = rows.select(
        "profileLink", "occupation", "export_no", "row_no",
        F.lag("occupation").over(in_block).alias("before"),
        F.lead("row_no").over(in_block).isNull().alias("last"),
    ).where(changed("before") | F.col("last"))
    starts = edges.withColumn("before", F.lag("occupation").over(of_person)).where(changed("before"))
    valid_to = F.lead("export_no").over(of_person)
    return starts.select(
        "profileLink",
        "occupation",
        F.col("export_no").alias("valid_from_export"),
        valid_to.alias("valid_to_export"),
        valid_to.isNull().alias("is_current"),
    )


def headline_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("profileLink").isNotNull() & F.col("occupation").isNotNull()).select(
        "profileLink", "occupation", "export_no", "row_no"
    )


def occupation_history_of(clean: DataFrame) -> DataFrame:
    """The full headline history of every person in the export."""
    return _runs(headline_rows(clean))


def merge_history(history: DataFrame, clean_new: DataFrame) -> DataFrame:
    """Merge the rows of later exports into a stored ``history``.

    Closed rows stay as they are. Each open row re-enters as a row at its
    ``valid_from_export`` ordered before every new row, so an unchanged
    headline extends it, and a changed one closes it at the export where the
    change appears and inserts the new runs.
    """
    closed = history.where(~F.col("is_current"))
    open_rows = history.where(F.col("is_current")).select(
        "profileLink", "occupation", F.col("valid_from_export").alias("export_no"), F.lit(-1).cast("bigint").alias("row_no")
    )
    merged = _runs(open_rows.unionByName(headline_rows(clean_new)))
    return closed.select(*HISTORY_COLUMNS).unionByName(merged)


HISTORY_SCHEMA = "profileLink string, occupation string, valid_from_export bigint, valid_to_export bigint, is_current boolean"


EXPORTS_SCHEMA = "export_no bigint"


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the history stored at ``path``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{current_version(spark, path)}/history")


def merge_exports(
    spark: SparkSession, path: str, clean: DataFrame, start: DataFrame | None = None
) -> DataFrame:
    """Merge exports into the history stored at ``path`` and return the whole history.

    ``clean`` has rows of one or more exports. Open rows are closed where the
    headline changed and new runs are inserted; closed rows are untouched. A
    missing table begins with the rows of ``start``, or empty. The numbers of
    merged exports are stored beside the history and become current together
    with it, so an export that is merged again changes nothing, and a run that
    stops leaves the old table. An export that was never merged but is older
    than one that was is refused: its changes belong between rows that are
    closed already, so the history has to be built anew from all exports.
    """
    old = current_version(spark, path)
    if old.endswith("/version-0"):
        history = start if start is not None else spark.createDataFrame([], HISTORY_SCHEMA)
        merged = spark.createDataFrame([], EXPORTS_SCHEMA)
    else:
        history = read_history(spark, path)
        merged = spark.read.schema(EXPORTS_SCHEMA).parquet(f"{old}/exports")
    exports = clean.select("export_no").distinct()
    new = exports.join(merged, "export_no", "left_anti")
    newest = merged.agg(F.max("export_no")).first()[0]
    oldest = new.agg(F.min("export_no")).first()[0]
    if newest is not None and oldest is not None and oldest < newest:
        raise ValueError(f"export {oldest} is older than export {newest}, which the history already holds")

    def write(folder: str) -> None:
        rows = clean.join(new, "export_no", "left_semi")
        merge_history(history, rows).write.parquet(f"{folder}/history")
        merged.unionByName(new).coalesce(1).write.parquet(f"{folder}/exports")

    if oldest is not None or old.endswith("/version-0"):
        rewrite(spark, path, write)
    return read_history(spark, path)


def reactor_occupation_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Headline history of every person across exports, merged into the history stored at ``path``.

    ``path`` defaults to a fresh table below the checkpoint folder.
    """
    clean = ingest.clean_export(read_table(spark, data_dir, "reactions"))
    return merge_exports(spark, path or scratch_dir(spark, "headline-history"), clean)


def stored_headlines(contacts: DataFrame) -> DataFrame:
    """One open history row for each stored contact with a headline, the smallest text if there are several."""
    known = contacts.where(F.col("profileLink").isNotNull() & F.col("occupation").isNotNull())
    return known.groupBy("profileLink").agg(F.min("occupation").alias("occupation")).select(
        "profileLink",
        "occupation",
        F.lit(None).cast("bigint").alias("valid_from_export"),
        F.lit(None).cast("bigint").alias("valid_to_export"),
        F.lit(True).alias("is_current"),
    )


def last_headlines(clean: DataFrame) -> DataFrame:
    """The row of each person's last headline in every export; rows without a headline do not count."""
    return keep_first(headline_rows(clean), ["profileLink", "export_no"], ["row_no"], last=True)


def headline_history_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Job changes since a contact was stored: exports merged into a history that starts from the stored contacts.

    A person has one headline per export, the last one. ``path`` defaults to a
    fresh table below the checkpoint folder.
    """
    clean = ingest.clean_export(read_table(spark, data_dir, "reactions"))
    start = stored_headlines(read_table(spark, data_dir, "stored_contacts"))
    return merge_exports(spark, path or scratch_dir(spark, "headline-history"), last_headlines(clean), start)


# Reference SQL: runs of equal headlines per person in export order.
REACTOR_OCCUPATION_HISTORY_SQL = f"""
WITH r AS (
  SELECT profileLink, occupation, export_no, row_no,
         lag(occupation) OVER (PARTITION BY profileLink ORDER BY export_no, row_no) AS prev
  FROM ({_sql.CLEAN_EXPORT}) WHERE profileLink IS NOT NULL AND occupation IS NOT NULL
), s AS (
  SELECT profileLink, occupation, export_no, row_no FROM r WHERE prev IS NULL OR prev <> occupation
)
SELECT profileLink, occupation, export_no AS valid_from_export,
       lead(export_no) OVER (PARTITION BY profileLink ORDER BY export_no, row_no) AS valid_to_export,
       lead(export_no) OVER (PARTITION BY profileLink ORDER BY export_no, row_no) IS NULL AS is_current
FROM s
"""

# Reference SQL: the last headline per export, after the stored one.
HEADLINE_HISTORY_MERGE_SQL = f"""
WITH h AS (
  SELECT profileLink, export_no, arg_max(occupation, row_no) AS occupation
  FROM ({_sql.CLEAN_EXPORT}) WHERE profileLink IS NOT NULL AND occupation IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT profileLink, NULL, min(occupation) FROM stored_contacts
  WHERE profileLink IS NOT NULL AND occupation IS NOT NULL GROUP BY profileLink
), s AS (
  SELECT *, lag(occupation) OVER (PARTITION BY profileLink ORDER BY export_no NULLS FIRST) AS prev FROM h
), t AS (SELECT * FROM s WHERE prev IS NULL OR prev <> occupation)
SELECT profileLink, occupation, export_no AS valid_from_export,
       lead(export_no) OVER (PARTITION BY profileLink ORDER BY export_no NULLS FIRST) AS valid_to_export,
       lead(export_no) OVER (PARTITION BY profileLink ORDER BY export_no NULLS FIRST) IS NULL AS is_current
FROM t
"""
