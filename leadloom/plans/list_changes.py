"""Who joined or left a CRM list between two reads of it.

A list is read page by page again and again. A read that stopped before its
end lacks members that are still in the list, so only complete reads are
compared, each with the complete read before it. Partial reads are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.plans import sql as _sql
from leadloom.sources import crm
from leadloom.sources.tables import read_table, scratch_dir


def read_walks(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(walks, members)`` as :func:`leadloom.sources.crm.read_members` gives them, per ``list_id`` and ``read_no``."""
    # Every read is walked like a list of its own.
    walks, members = crm.read_members(reads.withColumn("list_id", F.struct("list_id", "read_no")))
    return (
        walks.select("list_id.*", "accepted_pages", "stop_page", "stop_reason", "complete"),
        members.select("list_id.*", "vid"),
    )


def partial_reads_of(walks: DataFrame) -> DataFrame:
    """``(list_id, read_no, stop_page, stop_reason)`` of reads that stopped before the end of their list."""
    return walks.where("NOT complete").select("list_id", "read_no", "stop_page", "stop_reason")


def list_changes_of(walks: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member (``vid``) that only one of two successive complete reads of a list has.

    Every member row counts for its own read and for the next one, so both
    reads of a pair meet in one grouped aggregate instead of a full join.
    """
    of_list = Window.partitionBy("list_id").orderBy("read_no")
    pairs = walks.where("complete").select(
        "list_id", "read_no", F.lag("read_no").over(of_list).alias("before"), F.lead("read_no").over(of_list).alias("after")
    )
    known = members.where("vid IS NOT NULL").join(pairs, ["list_id", "read_no"])
    has = F.struct(F.col("read_no"), F.col("before").alias("since_read"), F.lit(True).alias("now"))
    had = F.struct(F.col("after").alias("read_no"), F.col("read_no").alias("since_read"), F.lit(False).alias("now"))
    seen = known.select("list_id", "vid", F.inline(F.array(has, had))).where("read_no IS NOT NULL AND since_read IS NOT NULL")
    sides = seen.groupBy("list_id", "read_no", "since_read", "vid").agg(F.max("now").alias("now"), F.min("now").alias("only_now"))
    change = F.when(F.col("now"), "joined").otherwise("left")
    return sides.where(F.col("now") == F.col("only_now")).select("list_id", "read_no", "since_read", "vid", change.alias("change"))


def crm_list_changes(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Members that joined or left each CRM list between complete reads.

    Partial reads are written to ``report_path``, by default a fresh table
    below the checkpoint folder.
    """
    walks, members = read_walks(read_table(spark, data_dir, "crm_list_reads"))
    partial_reads_of(walks).write.mode("append").parquet(report_path or scratch_dir(spark, "partial-reads"))
    return list_changes_of(walks, members)


# Reference SQL: every read is walked as a list of its own, then compared with the complete read before it.
CRM_LIST_CHANGES_SQL = (
    _sql.CRM_CTES.replace(
        "FROM crm_pages",
        "FROM (SELECT {'l': list_id, 'r': read_no} AS list_id, page_no, status, body FROM crm_list_reads)",
    )
    + """, complete AS (
  SELECT list_id.l AS l, list_id.r AS r FROM visited GROUP BY list_id HAVING bool_and(present AND coalesce(usable, false))
), pairs AS (SELECT l, r, lag(r) OVER (PARTITION BY l ORDER BY r) AS since FROM complete),
vids AS (SELECT DISTINCT list_id.l AS l, list_id.r AS r, vid FROM members WHERE vid IS NOT NULL)
SELECT p.l AS list_id, p.r AS read_no, p.since AS since_read, v.vid, 'joined' AS change
FROM pairs p JOIN vids v USING (l, r)
WHERE p.since IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vids o WHERE o.l = p.l AND o.r = p.since AND o.vid = v.vid)
UNION ALL
SELECT p.l, p.r, p.since, v.vid, 'left'
FROM pairs p JOIN vids v ON v.l = p.l AND v.r = p.since
WHERE NOT EXISTS (SELECT 1 FROM vids o WHERE o.l = p.l AND o.r = p.r AND o.vid = v.vid)
"""
)
