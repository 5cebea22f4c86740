"""One stored table of CRM contacts with their latest known properties.

Each read of the CRM asks only for the properties that its run needs, and reads
break off or overlap. The store keeps the latest reading of every property of
every contact, from whatever page it came, so that later runs need not ask
again. A page may be merged twice or late: the order of merges changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.variant import is_json_number, json_text, unwrap_value
from leadloom.plans import sql as _sql
from leadloom.sources.crm import allow_repeated_keys
from leadloom.sources.tables import read_table, scratch_dir
from leadloom.sources.versions import current_version, rewrite

CONTACTS = "vid bigint, property string, value string, fetched_at timestamp_ntz"


def readings_of(pages: DataFrame) -> DataFrame:
    """``(vid, property, value, fetched_at)`` for every property on every usable page.

    Pages count if their status is 200 and their body is a JSON object, also
    those behind a failed page. Contacts without a numeric ``vid`` are left out.
    """
    allow_repeated_keys(pages.sparkSession)
    landed = pages.where("status = 200").select("fetched_at", F.try_parse_json("body").alias("doc"))
    entries = landed.select("fetched_at", F.explode(F.try_variant_get("doc", "$.contacts", "array<variant>")).alias("entry"))
    vid = F.try_variant_get("entry", "$.vid", "variant")
    props = F.try_variant_get("entry", "$.properties", "map<string,variant>")
    known = entries.where(is_json_number(vid)).select(
        F.try_variant_get(vid, "$", "bigint").alias("vid"), "fetched_at", F.explode(props).alias("property", "raw")
    )
    return known.select("vid", "property", json_text(unwrap_value(F.col("raw"))).alias("value"), "fetched_at")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The latest reading per contact and property; of several at one time the greatest value, null last."""
    latest = F.max(F.struct("fetched_at", "value")).alias("latest")
    return readings.groupBy("vid", "property").agg(latest).select("vid", "property", "latest.value", "latest.fetched_at")


def read_contacts(spark: SparkSession, path: str) -> DataFrame:
    """The contacts stored at ``path``; none if nothing was merged yet."""
    folder = current_version(spark, path)
    if folder.endswith("/version-0"):
        return spark.createDataFrame([], CONTACTS)
    return spark.read.schema(CONTACTS).parquet(folder)


def merge_pages(spark: SparkSession, path: str, pages: DataFrame) -> DataFrame:
    """Merge landed pages into the contacts stored at ``path`` and return the whole table.

    The table becomes current only once it is complete, so a run that stops
    leaves the old one.
    """
    readings = readings_of(pages).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    merged = latest_readings(read_contacts(spark, path).unionByName(readings))
    rewrite(spark, path, merged.write.parquet)
    return read_contacts(spark, path)


def crm_contact_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge all landed list pages; ``path`` defaults to a fresh table below the checkpoint folder."""
    path = path or scratch_dir(spark, "crm-contacts")
    for table in ("crm_pages", "crm_list_reads"):
        merge_pages(spark, path, read_table(spark, data_dir, table))
    return read_contacts(spark, path)


CRM_CONTACT_MERGE_SQL = """
WITH pages AS (
  SELECT fetched_at, status, body FROM crm_pages UNION ALL SELECT fetched_at, status, body FROM crm_list_reads
), docs AS (
  SELECT DISTINCT fetched_at, CASE WHEN json_valid(body) THEN body END AS doc FROM pages WHERE status = 200
), entries AS (
  SELECT fetched_at, unnest(json_extract(doc, '$.contacts[*]')) AS e FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.contacts') = 'ARRAY'
), props AS (
  SELECT CAST(json_extract(e, '$.vid') AS BIGINT) AS vid, fetched_at, json_extract(e, '$.properties') AS p,
         unnest(json_keys(json_extract(e, '$.properties'))) AS property
  FROM entries WHERE json_type(e, '$.vid') IN """ + _sql.JSON_NUMBER + """ AND json_type(e, '$.properties') = 'OBJECT'
), raw AS (
  SELECT vid, fetched_at, property, json_extract(p, '/' || replace(replace(property, '~', '~0'), '/', '~1')) AS r FROM props
), unwrapped AS (
  SELECT *, CASE WHEN json_type(r) = 'OBJECT' AND list_contains(json_keys(r), 'value')
                 THEN json_extract(r, '$.value') ELSE r END AS u FROM raw
), readings AS (SELECT vid, property, """ + _sql.json_text("u") + """ AS value, fetched_at FROM unwrapped)
SELECT vid, property, value, fetched_at FROM readings
QUALIFY row_number() OVER (PARTITION BY vid, property ORDER BY fetched_at DESC, value DESC NULLS LAST) = 1
"""
