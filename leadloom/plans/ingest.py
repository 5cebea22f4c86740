"""Ingest: normalise the reaction export into contacts, companies and posts.

The export is attributed to posts through the link sheet, split into the three
warehouse tables with "first row in export order wins" semantics, reduced to
rows whose keys are not stored yet, and appended to the warehouse.

Export order is carried as data: ``(export_no, row_no)`` from the landed file,
then the sheet row ``link_ord`` (unmatched rows first) to separate the copies
that a link listed twice produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.text import company_slug, na_to_null
from leadloom.operators.dedup import keep_first
from leadloom.operators.delta import new_rows
from leadloom.plans import sql
from leadloom.sources.schemas import COMPANY_COLUMNS, CONTACT_COLUMNS, EXPORT_COLUMNS, POST_COLUMNS
from leadloom.sources.tables import read_table
from leadloom.sources.warehouse import LOAD_COLUMN, Warehouse

PLATFORM = "LinkedIn"
ORDER = ("export_no", "row_no", "link_ord")
ORD_COLUMNS = list(ORDER)

CLEAN_COLUMNS = ["export_no", "row_no", "scraped_at", *EXPORT_COLUMNS]
ATTRIBUTED_COLUMNS = ["export_no", "row_no", "link_ord", *EXPORT_COLUMNS, "postName", "postId", "platform"]


# --------------------------------------------------------------------------- operators


def clean_export(reactions: DataFrame) -> DataFrame:
    """The export with NA tokens in the ten export columns turned into nulls; other columns kept."""
    return reactions.select(
        *[na_to_null(c).alias(c) if c in EXPORT_COLUMNS else F.col(c) for c in reactions.columns]
    )


def link_sheet(links: DataFrame) -> DataFrame:
    """The sheet columns used for attribution, named as in the warehouse."""
    return links.select("link_ord", "link", F.col("post").alias("postName"), F.col("id").alias("postId"))


def attribute(clean: DataFrame, links: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Left-join reactions to the link sheet on the exact post URL and tag the platform.

    A reaction matching k sheet rows yields k rows; none yields one row with
    null ``link_ord``, ``postName`` and ``postId``. Spark broadcasts the sheet
    when its size allows, and splits hot posts when it does not.
    """
    sheet = link_sheet(links)
    joined = clean.join(sheet, clean["postUrl"] == sheet["link"], "left")
    cols = [c for c in clean.columns if c not in ("postName", "postId", "platform")]
    return joined.select(*cols, "link_ord", "postName", "postId", F.lit(platform).alias("platform"))


def company_winners(attributed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """First complete company row per ``companyUrl`` (and per value of the columns ``per``), with its order columns.

    Complete means ``companyId`` (the name slug), ``companyName``,
    ``companyUrl`` and ``followersCount`` are all non-null; ``""`` is a value.
    The completeness filter runs before the grouping, so the many person rows
    with a null ``companyUrl`` never reach the shuffle.
    """
    with_id = attributed.withColumn("companyId", company_slug("companyName"))
    complete = with_id.where(
        F.col("companyId").isNotNull()
        & F.col("companyName").isNotNull()
        & F.col("companyUrl").isNotNull()
        & F.col("followersCount").isNotNull()
    )
    return keep_first(complete, [*per, "companyUrl"], ORDER, [*ORD_COLUMNS, *COMPANY_COLUMNS])


def companies(attributed: DataFrame) -> DataFrame:
    """The companies table: one row per company URL among complete rows."""
    return company_winners(attributed).select(*COMPANY_COLUMNS)


def contacts(
    attributed: DataFrame, winners: DataFrame | None = None, extra: tuple[str, ...] = (), per: Sequence[str] = ()
) -> DataFrame:
    """The contacts fact table.

    First attributed row per ``profileLink`` (nulls one group), minus the rows
    that are themselves the winning row of a company; ``companyId`` is always
    null. A company whose first row was incomplete, or that reacted under a
    second link, therefore stays a contact. ``extra`` attributed columns of the
    winning row (such as ``postUrl``) are appended to the output. With ``per``,
    each value of those columns gets a table of its own.
    """
    winners = company_winners(attributed, per) if winners is None else winners
    kept = list(dict.fromkeys([*ORD_COLUMNS, *CONTACT_COLUMNS[:-1], *extra]))
    first = keep_first(attributed, [*per, "profileLink"], ORDER, kept)
    taken = winners.select(*[F.col(c).alias(f"__w_{c}") for c in ORD_COLUMNS])
    cond = None
    for c in ORD_COLUMNS:
        term = first[c].eqNullSafe(taken[f"__w_{c}"])
        cond = term if cond is None else cond & term
    people = first.join(taken, cond, "left_anti")
    extras = [c for c in extra if c not in CONTACT_COLUMNS]
    return people.select(*CONTACT_COLUMNS[:-1], F.lit(None).cast("string").alias("companyId"), *extras)


def posts(attributed: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """The posts table: first attributed row per ``postUrl`` (reacted posts only), for each value of ``per``."""
    return keep_first(attributed, [*per, "postUrl"], ORDER, [*per, *POST_COLUMNS])


# Key and null-safety of the novelty test of each stored table: contacts by
# profile link and posts by URL (a null matches a stored null), companies by
# slug id.
NOVELTY = {"contacts": ("profileLink", True), "companies": ("companyId", False), "posts": ("postUrl", True)}


def new_contacts(contacts_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Contacts whose ``profileLink`` is not stored (a null link matches a stored null)."""
    return new_rows(contacts_df, stored, ["profileLink"], null_safe=True)


def new_companies(companies_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Companies whose slug id is not stored: novelty is by ``companyId``, not URL."""
    return new_rows(companies_df, stored, ["companyId"], null_safe=False)


def new_posts(posts_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Posts whose URL is not stored (a null URL matches a stored null)."""
    return new_rows(posts_df, stored, ["postUrl"], null_safe=True)


# --------------------------------------------------------------------------- the ingest job


def run_ingest(
    reactions: DataFrame,
    links: DataFrame,
    warehouse: Warehouse,
    load_id: int,
    platform: str = PLATFORM,
) -> DataFrame:
    """Append the unseen contacts, companies and posts of one export to ``warehouse``.

    Deltas are computed against every other load and written as
    load ``load_id`` (contacts, then companies, then posts), so re-running the
    same load after a failure rewrites it instead of appending twice. Returns
    ``(table_name, rows_loaded)`` for the three tables, counted by the writes
    themselves. The attributed export feeds all three tables, so it is
    persisted (recomputable from its source if an executor is lost).
    """
    spark = reactions.sparkSession
    attributed = attribute(clean_export(reactions), links, platform).persist(StorageLevel.MEMORY_AND_DISK)
    counts = []
    try:
        winners = company_winners(attributed)
        tables = {
            "contacts": contacts(attributed, winners),
            "companies": winners.select(*COMPANY_COLUMNS),
            "posts": posts(attributed),
        }
        for table in warehouse.tables:
            key, null_safe = NOVELTY[table]
            delta = new_rows(tables[table], warehouse.read(table, except_load=load_id), [key], null_safe=null_safe)
            counts.append((table, warehouse.append(table, delta, load_id)))
    finally:
        attributed.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint")


def ingest_exports(reactions: DataFrame, links: DataFrame, warehouse: Warehouse, exports: list[int]) -> None:
    """Ingest several exports that the warehouse lacks, each as a load of its own, with one pass over the stored keys.

    The result is that of :func:`run_ingest` for one export after the other in
    ascending order: a key belongs to the load of the first export that has it.
    Only the stored rows with a key of these exports are looked at further, so
    the stored side is read by its key column and, where the new keys are few,
    never shuffled.
    """
    ours = reactions.where(F.col("export_no").isin(exports))
    attributed = attribute(clean_export(ours), links).persist(StorageLevel.MEMORY_AND_DISK)
    held = [attributed]
    try:
        per = ("export_no",)
        winners = company_winners(attributed, per)
        tables = {
            "contacts": contacts(attributed, winners, extra=per, per=per),
            "companies": winners.select(*COMPANY_COLUMNS, *per),
            "posts": posts(attributed, per),
        }
        for table in warehouse.tables:
            key, null_safe = NOVELTY[table]
            first = F.min("export_no").over(Window.partitionBy(key))
            rows = tables[table].withColumn("first_export", first).where(F.col("export_no") == F.col("first_export"))
            rows = rows.drop("first_export").persist(StorageLevel.MEMORY_AND_DISK)
            held.append(rows)
            asked = rows.select(F.col(key).alias("asked")).distinct()
            stored = warehouse.read(table).select(key)
            met = stored.join(asked, F.col(key).eqNullSafe(F.col("asked")), "left_semi")
            fresh = new_rows(rows, met, [key], null_safe=null_safe).withColumnRenamed("export_no", LOAD_COLUMN)
            # A load's rows are brought together, so that it becomes one file and not one for each task.
            warehouse.append_loads(table, fresh.hint("rebalance", LOAD_COLUMN))
    finally:
        for frame in held:
            frame.unpersist()


# --------------------------------------------------------------------------- jobs over landed tables


def _attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute(clean_export(read_table(spark, data_dir, "reactions")), read_table(spark, data_dir, "post_links"))


def clean_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with its declared schema and NA tokens as nulls."""
    return clean_export(read_table(spark, data_dir, "reactions")).select(*CLEAN_COLUMNS)


def attributed_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reaction with the post id and name from the link sheet, tagged with the platform."""
    return _attributed(spark, data_dir).select(*ATTRIBUTED_COLUMNS)


def companies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies that reacted: first complete row per company URL, slug as ``companyId``."""
    return companies(_attributed(spark, data_dir))


def contacts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts fact table: each person credited to their first reaction."""
    return contacts(_attributed(spark, data_dir))


def posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts table: first attributed row per post URL."""
    return posts(_attributed(spark, data_dir))


def new_contacts_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts delta: contacts of this export whose profile link is not stored."""
    return new_contacts(contacts(_attributed(spark, data_dir)), read_table(spark, data_dir, "stored_contacts"))


def new_companies_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companies delta: companies of this export whose slug id is not stored."""
    return new_companies(companies(_attributed(spark, data_dir)), read_table(spark, data_dir, "stored_companies"))


def new_posts_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts delta: posts of this export whose URL is not stored."""
    return new_posts(posts(_attributed(spark, data_dir)), read_table(spark, data_dir, "stored_posts"))


def warehouse_from_stored(spark: SparkSession, data_dir: str, root: str) -> Warehouse:
    """Create a warehouse at ``root`` holding the landed ``stored_*`` tables as its prior state."""
    seeds = {t: read_table(spark, data_dir, f"stored_{t}") for t in Warehouse.tables}
    return Warehouse(spark, root).create(seeds)


# --------------------------------------------------------------------------- reference SQL

CLEAN_REACTIONS_SQL = f"SELECT {', '.join(CLEAN_COLUMNS)} FROM ({sql.CLEAN_EXPORT})"

ATTRIBUTED_REACTIONS_SQL = f"SELECT {', '.join(ATTRIBUTED_COLUMNS)} FROM ({sql.ATTRIBUTED})"

_COMPANY_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY companyUrl ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM (SELECT *, {sql.slug("companyName")} AS companyId FROM ({sql.ATTRIBUTED}))
  WHERE companyId IS NOT NULL AND companyName IS NOT NULL AND companyUrl IS NOT NULL
    AND followersCount IS NOT NULL
) WHERE rn = 1
"""

COMPANIES_TABLE_SQL = f"SELECT companyId, companyName, companyUrl, followersCount FROM ({_COMPANY_WINNERS_SQL})"

CONTACTS_TABLE_SQL = f"""
SELECT c.sourceUserId, c.name, c.occupation, c.profileLink, c.degree, c.companyUrl, c.postId,
       c.reactionType, c.platform, CAST(NULL AS VARCHAR) AS companyId
FROM (
  SELECT *, row_number() OVER (PARTITION BY profileLink ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM ({sql.ATTRIBUTED})
) c
WHERE c.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ({_COMPANY_WINNERS_SQL}) w
  WHERE w.export_no = c.export_no AND w.row_no = c.row_no AND w.link_ord IS NOT DISTINCT FROM c.link_ord
)
"""

POSTS_TABLE_SQL = f"""
SELECT postUrl, platform, postId, postName FROM (
  SELECT *, row_number() OVER (PARTITION BY postUrl ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM ({sql.ATTRIBUTED})
) WHERE rn = 1
"""

NEW_CONTACTS_SQL = f"""
SELECT * FROM ({CONTACTS_TABLE_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM stored_contacts s WHERE s.profileLink IS NOT DISTINCT FROM c.profileLink)
"""

NEW_COMPANIES_SQL = f"""
SELECT * FROM ({COMPANIES_TABLE_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM stored_companies s WHERE s.companyId = c.companyId)
"""

NEW_POSTS_SQL = f"""
SELECT * FROM ({POSTS_TABLE_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM stored_posts s WHERE s.postUrl IS NOT DISTINCT FROM p.postUrl)
"""

INGEST_REACTIONS_SQL = f"""
SELECT 'contacts' AS table_name, count(*) AS rows_loaded FROM ({NEW_CONTACTS_SQL})
UNION ALL SELECT 'companies', count(*) FROM ({NEW_COMPANIES_SQL})
UNION ALL SELECT 'posts', count(*) FROM ({NEW_POSTS_SQL})
"""

# Per-export tables, as each landed file is ingested on its own rows.
_EXPORT_COMPANY_WINNERS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY export_no, companyUrl ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM (SELECT *, {sql.slug("companyName")} AS companyId FROM ({sql.ATTRIBUTED}))
  WHERE companyId IS NOT NULL AND companyName IS NOT NULL AND companyUrl IS NOT NULL
    AND followersCount IS NOT NULL
) WHERE rn = 1
"""

_EXPORT_CONTACTS_SQL = f"""
SELECT c.* FROM (
  SELECT *, row_number() OVER (PARTITION BY export_no, profileLink ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM ({sql.ATTRIBUTED})
) c
WHERE c.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ({_EXPORT_COMPANY_WINNERS_SQL}) w
  WHERE w.export_no = c.export_no AND w.row_no = c.row_no AND w.link_ord IS NOT DISTINCT FROM c.link_ord
)
"""

_EXPORT_POSTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY export_no, postUrl ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM ({sql.ATTRIBUTED})
) WHERE rn = 1
"""

# Ingesting the files one by one appends, for file k, the rows whose key is
# neither stored before the run nor held by the table of any earlier file:
# every key of an earlier file's table is stored by the time file k runs.
INGEST_REACTIONS_STREAM_SQL = f"""
WITH ec AS ({_EXPORT_CONTACTS_SQL}), eco AS ({_EXPORT_COMPANY_WINNERS_SQL}), ep AS ({_EXPORT_POSTS_SQL}),
exports AS (SELECT DISTINCT export_no FROM reactions),
loads AS (
  SELECT export_no, 'contacts' AS table_name FROM ec c
  WHERE NOT EXISTS (SELECT 1 FROM stored_contacts s WHERE s.profileLink IS NOT DISTINCT FROM c.profileLink)
    AND NOT EXISTS (SELECT 1 FROM ec e WHERE e.export_no < c.export_no AND e.profileLink IS NOT DISTINCT FROM c.profileLink)
  UNION ALL
  SELECT export_no, 'companies' FROM eco c
  WHERE NOT EXISTS (SELECT 1 FROM stored_companies s WHERE s.companyId = c.companyId)
    AND NOT EXISTS (SELECT 1 FROM eco e WHERE e.export_no < c.export_no AND e.companyId = c.companyId)
  UNION ALL
  SELECT export_no, 'posts' FROM ep p
  WHERE NOT EXISTS (SELECT 1 FROM stored_posts s WHERE s.postUrl IS NOT DISTINCT FROM p.postUrl)
    AND NOT EXISTS (SELECT 1 FROM ep e WHERE e.export_no < p.export_no AND e.postUrl IS NOT DISTINCT FROM p.postUrl)
)
SELECT x.export_no, t.table_name,
       (SELECT count(*) FROM loads l WHERE l.export_no = x.export_no AND l.table_name = t.table_name) AS rows_loaded
FROM exports x, (VALUES ('contacts'), ('companies'), ('posts')) t(table_name)
"""

# Contacts with the post that credited them, for the per-post funnel.
CONTACT_POSTS_SQL = f"""
SELECT c.profileLink, c.postUrl FROM (
  SELECT *, row_number() OVER (PARTITION BY profileLink ORDER BY {sql.EXPORT_ORDER}) AS rn
  FROM ({sql.ATTRIBUTED})
) c
WHERE c.rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ({_COMPANY_WINNERS_SQL}) w
  WHERE w.export_no = c.export_no AND w.row_no = c.row_no AND w.link_ord IS NOT DISTINCT FROM c.link_ord
)
"""
