"""Maintenance of the stored tables: keyed merges and compaction, each written as a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators.dedup import keep_first
from leadloom.operators.joins import skew_join
from leadloom.plans import ingest
from leadloom.sources.tables import ensure_checkpoint_dir, read_table
from leadloom.sources.warehouse import LOAD_COLUMN, Warehouse


def merge_sheet_into_posts(stored_posts: DataFrame, links: DataFrame) -> DataFrame:
    """Fill ``postId``/``postName`` of stored posts whose id is null from the sheet.

    A keyed merge on ``postUrl`` against the sheet row with the smallest
    ``link_ord``: rows are neither added nor removed, duplicates stay, and
    ``updated`` marks the changed rows. Other columns pass through.
    """
    sheet = keep_first(links, ["link"], ["link_ord"], ["link", "post", "id"])
    j = stored_posts.join(sheet, (stored_posts["postUrl"] == sheet["link"]) & stored_posts["postId"].isNull(), "left")
    updated = F.col("link").isNotNull()
    passthrough = [c for c in stored_posts.columns if c not in ("postUrl", "platform", "postId", "postName")]
    return j.select(
        "postUrl",
        "platform",
        F.when(updated, F.col("id")).otherwise(F.col("postId")).alias("postId"),
        F.when(updated, F.col("post")).otherwise(F.col("postName")).alias("postName"),
        updated.alias("updated"),
        *passthrough,
    )


def rewrite_posts_from_sheet(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Merge the sheet into the warehouse's posts table and make the result its new version.

    Returns the merged rows (stored columns and ``updated``).
    """
    ensure_checkpoint_dir(warehouse.spark)
    merged = merge_sheet_into_posts(warehouse.read_all("posts"), links).checkpoint()
    warehouse.replace("posts", merged)
    return merged.drop(LOAD_COLUMN)


def posts_sheet_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts after filling null post ids and names from the sheet."""
    return merge_sheet_into_posts(read_table(spark, data_dir, "stored_posts"), read_table(spark, data_dir, "post_links"))


def fill_contact_posts(stored: DataFrame, contacts: DataFrame) -> DataFrame:
    """Give stored contacts without a post the ``postId`` that ``contacts`` has for their profile link.

    ``contacts`` has one row per profile link. Rows that have a post, rows
    whose link is null or unknown, and ids that are null or ``""`` change
    nothing. Rows are neither added nor removed; ``updated`` marks the changed
    ones. Other columns pass through.
    """
    known = contacts.where("postId <> ''").select("profileLink", F.col("postId").alias("found"))
    lacking = stored.where("postId IS NULL AND profileLink IS NOT NULL")
    filled = skew_join(lacking, known, "profileLink", "left").withColumn("postId", F.col("found"))
    filled = filled.withColumn("updated", F.col("found").isNotNull())
    others = stored.where("postId IS NOT NULL OR profileLink IS NULL").withColumn("updated", F.lit(False))
    return filled.select(others.columns).unionByName(others)


def rewrite_contact_posts(warehouse: Warehouse, reactions: DataFrame, links: DataFrame) -> DataFrame:
    """Fill the posts of the warehouse's contacts from the export and the sheet of today; returns all contacts."""
    ensure_checkpoint_dir(warehouse.spark)
    fresh = ingest.contacts(ingest.attribute(ingest.clean_export(reactions), links))
    filled = fill_contact_posts(warehouse.read_all("contacts"), fresh).checkpoint()
    warehouse.replace("contacts", filled)
    return filled.drop(LOAD_COLUMN)


def compact_tables(warehouse: Warehouse) -> DataFrame:
    """Compact every stored table; ``(table_name, rows_before, rows_after)``.

    Later loads append what they would have appended without it, because no
    key is lost.
    """
    counts = [(table, *warehouse.compact(table)) for table in warehouse.tables]
    return warehouse.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


CONTACT_POST_BACKFILL_SQL = f"""
SELECT s.* REPLACE (coalesce(s.postId, f.postId) AS postId), s.postId IS NULL AND f.postId IS NOT NULL AS updated
FROM stored_contacts s
LEFT JOIN (SELECT profileLink, postId FROM ({ingest.CONTACTS_TABLE_SQL}) WHERE postId <> '') f ON s.profileLink = f.profileLink
"""

STORED_TABLES_COMPACTION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM stored_{t}) AS rows_before, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM stored_{t})) AS rows_after"
    for t in Warehouse.tables
)

POSTS_SHEET_MERGE_SQL = """
WITH n AS (SELECT link, arg_min(post, link_ord) AS post, arg_min(id, link_ord) AS id FROM post_links GROUP BY link)
SELECT p.postUrl, p.platform,
       CASE WHEN p.postId IS NULL AND n.link IS NOT NULL THEN n.id ELSE p.postId END AS postId,
       CASE WHEN p.postId IS NULL AND n.link IS NOT NULL THEN n.post ELSE p.postName END AS postName,
       (p.postId IS NULL AND n.link IS NOT NULL) AS updated
FROM stored_posts p LEFT JOIN n ON n.link = p.postUrl
"""
