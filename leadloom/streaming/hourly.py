"""Streaming hourly reactions per post, with a one-day lateness allowance.

The watermark of an export is the latest ``scraped_at`` of all lower-numbered
exports minus the allowance. A row that is older than it (or has no
``scraped_at``) is dropped, every other row counts in the hour holding its
``scraped_at``.

Spark's built-in watermark judges lateness by the end of the row's window, so
a late row whose hour is still open would be counted; the rule here is per
row. The job therefore keeps its watermarks as data: each export has its
hourly counts, its latest ``scraped_at`` and the watermark used. When an export
lands late, the exports after it whose watermark changes are counted again, so
the result does not depend on the order of landing, and a replayed batch
changes nothing. All exports of a batch are counted in one pass.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from leadloom.functions.text import na_to_null
from leadloom.operators.dedup import keep_first
from leadloom.plans import sql as _sql
from leadloom.streaming.landed import read_exports, run_per_batch

ALLOWED_LATENESS = datetime.timedelta(hours=24)
LATENESS = f"INTERVAL {int(ALLOWED_LATENESS.total_seconds() // 3600)} HOURS"

COUNTS = StructType(
    [
        StructField("postUrl", StringType()),
        StructField("window_start", TimestampNTZType()),
        StructField("reactions", LongType()),
        StructField("export_no", LongType()),
        StructField("batch", LongType()),
    ]
)
PROGRESS = StructType(
    [
        StructField("max_scraped", TimestampNTZType()),
        StructField("watermark", TimestampNTZType()),
        StructField("export_no", LongType()),
        StructField("batch", LongType()),
    ]
)


class HourlyState:
    """Hourly counts and progress marks per export under one folder.

    Each batch adds a partition to both tables, the marks last. An export that
    was counted again is in several batches: the last one with its marks holds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def create(self) -> HourlyState:
        """Create the empty state tables (a restart keeps the existing ones)."""
        for name, schema in (("counts", COUNTS), ("progress", PROGRESS)):
            self.write(name, self.spark.createDataFrame([], schema))
        return self

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def counts(self) -> DataFrame:
        return self._read("counts", COUNTS).join(self.progress().select("export_no", "batch"), ["export_no", "batch"])

    def progress(self) -> DataFrame:
        return keep_first(self._read("progress", PROGRESS), ["export_no"], ["batch"], last=True)

    def write(self, name: str, df: DataFrame) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{self.root}/{name}")
        )


def count_exports(state: HourlyState, landed: DataFrame, exports: list[int]) -> None:
    """Count the given exports of ``landed``, and again those whose watermark they change."""
    marks = {r["export_no"]: r for r in state.progress().collect()}
    batch = max((r["batch"] for r in marks.values()), default=0) + 1
    latest = landed.where(F.col("export_no").isin(exports)).groupBy("export_no").agg(F.max("scraped_at").alias("latest"))
    found = {r["export_no"]: r["latest"] for r in latest.collect()}
    known = {e: r["max_scraped"] for e, r in marks.items()} | found
    newest, due = None, []
    for export_no in sorted(known):
        watermark = newest - ALLOWED_LATENESS if newest else None
        newest = max(filter(None, (newest, known[export_no])), default=None)
        if export_no in found or marks[export_no]["watermark"] != watermark:
            due.append((known[export_no], watermark, export_no, batch))
    if not due:
        return
    progress = state.spark.createDataFrame(due, PROGRESS).coalesce(1)
    rows = landed.where(F.col("export_no").isin([d[2] for d in due])).where("scraped_at IS NOT NULL")
    rows = rows.join(F.broadcast(progress.select("export_no", "watermark", "batch")), "export_no")
    rows = rows.where("watermark IS NULL OR scraped_at >= watermark")
    hour = F.date_trunc("hour", "scraped_at").cast("timestamp_ntz").alias("window_start")
    counts = rows.groupBy(na_to_null("postUrl").alias("postUrl"), hour, "export_no", "batch")
    state.write("counts", counts.agg(F.count(F.lit(1)).alias("reactions")))
    state.write("progress", progress)


def stream_hourly(spark: SparkSession, root: str, state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Count every announced export below ``root`` that is not yet counted; returns the hourly counts so far."""
    state = HourlyState(spark, state_dir).create()

    def handle(exports: list[int]) -> None:
        count_exports(state, read_exports(spark, root), exports)

    run_per_batch(spark, root, handle, checkpoint_dir, "post_reactions_hourly")
    return final_counts(state)


def final_counts(state: HourlyState) -> DataFrame:
    """``(postUrl, window_start, reactions)`` summed over all processed files."""
    return state.counts().groupBy("postUrl", "window_start").agg(F.sum("reactions").cast("bigint").alias("reactions"))


# Reference SQL over the whole export: each row is judged against the latest
# scraped_at of the earlier files.
POST_REACTIONS_HOURLY_SQL = f"""
WITH r AS (
  SELECT {_sql.na("postUrl")} AS postUrl, scraped_at, export_no FROM reactions
), marks AS (
  SELECT DISTINCT e.export_no,
         (SELECT max(scraped_at) FROM reactions x WHERE x.export_no < e.export_no) - {LATENESS} AS watermark
  FROM reactions e
)
SELECT r.postUrl, date_trunc('hour', r.scraped_at) AS window_start, count(*) AS reactions
FROM r JOIN marks m ON m.export_no = r.export_no
WHERE r.scraped_at IS NOT NULL AND (m.watermark IS NULL OR r.scraped_at >= m.watermark)
GROUP BY 1, 2
"""
