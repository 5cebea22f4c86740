"""Lead sync: stored contacts that are not yet in the CRM become an outbox of CRM records.

Steps: stored contacts left-joined to post names; one lead per profile link
with a fixed tie-break; minus the profile URLs of CRM list members (read from
landed list pages); each lead shaped into a CRM create request body. Delivery
sends the outbox through a caller-supplied sender on the executors and logs
every attempt; a restart skips leads already logged as created.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.text import first_name, last_name, lower_no_slash
from leadloom.functions.variant import json_text, unwrap_value
from leadloom.operators.dedup import keep_first, order_key
from leadloom.operators.delta import new_rows
from leadloom.plans import sql as _sql
from leadloom.sources import crm
from leadloom.sources.journal import Journal, close_journal, noted_answers
from leadloom.sources.schemas import CONTACT_COLUMNS, DELIVERY_LOG
from leadloom.sources.tables import ensure_checkpoint_dir, read_table

LEAD_COLUMNS = [*CONTACT_COLUMNS, "postName"]

# CRM create-request properties and the lead column each comes from, in request order.
PAYLOAD_FIELDS = (
    ("post_id", "postId"),
    ("reaction_type", "reactionType"),
    ("platform", "platform"),
    ("company_id", "companyId"),
    ("post_name", "postName"),
    ("firstname", "name"),
    ("lastname", "name"),
    ("jobtitle", "occupation"),
    ("hs_linkedin_url", "profileLink"),
    ("pb_linkedin_profile_url", "profileLink"),
    ("phantombuster_source_user_id", "sourceUserId"),
)
# CRM contact properties read into fixed columns, in column order.
CRM_FIXED_PROPERTIES = (
    "firstname",
    "lastname",
    "email",
    "company",
    "createdate",
    "organic_social_stage",
    "organic_social_outreached",
    "latest_funding_date",
    "latest_funding_stage",
    "total_funding",
    "post_id",
    "post",
)

# Leads whose attempts are logged together, at least, and the most steps of a run: each step reads the plan.
LEADS_PER_STEP = 2_000
MOST_STEPS = 12

# Properties sent as text of an id; a missing id is sent as ``null_text``.
STRINGIFIED = ("company_id", "phantombuster_source_user_id")


# --------------------------------------------------------------------------- leads


def lead_post_names_of(contacts: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored contacts left-joined to stored posts on ``postId`` (null never matches)."""
    p = posts.select(F.col("postId").alias("__pid"), "postName")
    return contacts.join(p, contacts["postId"] == p["__pid"], "left").select(*CONTACT_COLUMNS, "postName")


def dedupe_leads(leads: DataFrame) -> DataFrame:
    """One lead per ``profileLink`` (nulls one group).

    The winner has the smallest ``postId``, then ``postName``, then the other
    contact columns, nulls last, so the result does not depend on how rows
    arrive.
    """
    others = [c for c in CONTACT_COLUMNS if c not in ("postId", "profileLink")]
    order = [k for c in ("postId", "postName", *others) for k in order_key(c, nulls_last=True)]
    return keep_first(leads, ["profileLink"], order, LEAD_COLUMNS)


def crm_payload(
    leads: DataFrame, null_text: str = "", fields: Sequence[tuple[str, str]] = PAYLOAD_FIELDS
) -> DataFrame:
    """``(profileLink, body)``: the JSON body of a CRM create request for each lead.

    Null values are sent as JSON nulls; the two id properties are sent as text,
    with ``null_text`` for a missing id. ``fields`` lists the properties and the
    lead column of each; a column that the leads lack is sent as ``""``.
    """
    props = []
    for prop, src in fields:
        if src not in leads.columns:
            value = F.lit("")
        elif prop == "firstname":
            value = first_name(src)
        elif prop == "lastname":
            value = last_name(src)
        elif prop in STRINGIFIED:
            value = F.coalesce(F.col(src).cast("string"), F.lit(null_text))
        else:
            value = F.col(src)
        props.append(value.alias(prop))
    body = F.to_json(F.struct(F.struct(*props).alias("properties")), {"ignoreNullFields": "false"})
    return leads.select("profileLink", body.alias("body"))


def leads_not_in_crm(deduped: DataFrame, members: DataFrame) -> DataFrame:
    """Leads whose ``profileLink`` equals no member URL (exact text; a null link always passes)."""
    urls = members.select(crm.member_url(F.col("props")).alias("__url")).distinct()
    return deduped.join(urls, deduped["profileLink"] == urls["__url"], "left_anti")


def outbox_of(
    deduped: DataFrame, members: DataFrame, fields: Sequence[tuple[str, str]] = PAYLOAD_FIELDS
) -> DataFrame:
    """The create requests of the leads that the CRM lacks."""
    return crm_payload(leads_not_in_crm(deduped, members), fields=fields)


def delivery_plan_of(outbox: DataFrame, push_log: DataFrame) -> DataFrame:
    """Outbox leads without a logged 201 (null link matches null), with attempt history.

    ``attempts`` counts logged attempts for the link; ``last_status`` is the
    status of the latest attempt (ties by larger ``attempt_id``).
    """
    created = push_log.where(F.col("status") == 201).select("profileLink")
    pending = new_rows(outbox, created, ["profileLink"], null_safe=True)
    history = push_log.groupBy(F.col("profileLink").alias("__link")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempted_at", "attempt_id", "status")).getField("status").alias("last_status"),
    )
    joined = pending.join(history, pending["profileLink"].eqNullSafe(history["__link"]), "left")
    return joined.select(
        "profileLink",
        "body",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


# --------------------------------------------------------------------------- delivery

Sender = Callable[[str | None, str], "tuple[int | None, str | None]"]


def deliver(plan: DataFrame, sender: Sender, parallelism: int = 8, journal: str | None = None) -> DataFrame:
    """Send every planned lead once through ``sender`` on the executors.

    ``sender(profile_link, body)`` returns ``(status, error)``; an exception is
    logged as a failed attempt with no status. Only 201 counts as success, and
    a failure never stops the others. ``parallelism`` caps concurrent senders.
    Returns the attempts as ``(profileLink, attempted_at, status, ok, error)``;
    the profile link is the idempotency key a sender should pass on. With a
    ``journal`` folder, a task that Spark runs again returns the answers that
    it had and sends only the other leads.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notes = Journal(f"{journal}/{TaskContext.get().partitionId()}") if journal else None
        for batch in batches:
            rows = []
            for link, body in zip(batch["profileLink"], batch["body"]):
                link = None if pd.isna(link) else link
                row = notes.answer((link, body)) if notes else None
                if row is None:
                    try:
                        status, error = sender(link, body)
                    except Exception as exc:  # a failed call is logged, not raised
                        status, error = None, f"{type(exc).__name__}: {exc}"
                    ok = status == 201
                    row = dict(zip(DELIVERY_LOG.fieldNames(), (link, _dt.datetime.now(), status, ok, None if ok else error)))
                    if notes:
                        notes.note((link, body), row)
                rows.append(row)
            yield pd.DataFrame(rows, columns=DELIVERY_LOG.fieldNames()).astype({"status": "Int32"})
        if notes:
            notes.close()

    # By content, so that a task that runs again has the same leads and finds their notes.
    leads = plan.select("profileLink", "body").repartition(parallelism, "profileLink", "body")
    return leads.mapInPandas(send, DELIVERY_LOG)


def run_delivery(plan: DataFrame, sender: Sender, log_path: str, parallelism: int = 8) -> DataFrame:
    """Deliver the leads of ``plan`` not yet logged as created in ``log_path``, appending the attempts.

    The plan is sent in steps of about :data:`LEADS_PER_STEP` leads, or of a
    :data:`MOST_STEPS`-th of a longer plan, and each step's attempts are in the
    log before the next one starts. Within a step, each answer is noted in a
    journal beside the log as soon as it comes. So neither a task that Spark
    runs again nor a run that was stopped and started again sends a lead that
    was created. The returned DataFrame reads the log back. One run at a time may use a log; leave speculative execution off.
    """
    spark, journals = plan.sparkSession, f"{log_path.rstrip('/')}-journal"
    spark.createDataFrame([], DELIVERY_LOG).write.mode("append").parquet(log_path)
    logged = spark.read.schema(DELIVERY_LOG).parquet(log_path)
    # What a stopped run sent last is in its journal only.
    lost = new_rows(noted_answers(spark, journals, DELIVERY_LOG), logged, ["profileLink", "attempted_at"])
    if not lost.isEmpty():
        lost.write.mode("append").parquet(log_path)
    done = spark.read.schema(DELIVERY_LOG).parquet(log_path).where("ok").select("profileLink")
    todo = new_rows(plan, done, ["profileLink"], null_safe=True)
    # The steps must not change while the log grows under them.
    ensure_checkpoint_dir(spark)
    todo = todo.select("profileLink", "body").checkpoint()
    steps, run = min(todo.count() // LEADS_PER_STEP + 1, MOST_STEPS), uuid.uuid4().hex
    for step in range(steps):
        part = todo.where(F.pmod(F.xxhash64("profileLink", "body"), F.lit(steps)) == step)
        journal = f"{journals}/{run}-{step}"
        deliver(part, sender, parallelism, journal).write.mode("append").parquet(log_path)
        close_journal(journal)
    return spark.read.schema(DELIVERY_LOG).parquet(log_path)


def ensure_complete(walks: DataFrame) -> None:
    """Raise when any CRM list stopped before its end: a partial member list re-sends members."""
    broken = walks.where(~F.col("complete")).select("list_id", "stop_page", "stop_reason").collect()
    if broken:
        raise ValueError(f"incomplete CRM lists: {[tuple(r) for r in broken]}")


def run_sync(
    spark: SparkSession,
    data_dir: str,
    sender: Sender,
    work_dir: str,
    *,
    allow_partial: bool = False,
    parallelism: int = 8,
) -> DataFrame:
    """The whole lead sync: outbox of leads not in the CRM, delivered through ``sender``.

    Reads the stored contacts and posts, the landed CRM list pages and the
    push log from ``data_dir``. A CRM list that stopped before its end would
    make members look new and be pushed again, so the run refuses it unless
    ``allow_partial``. Leads that the push log or the delivery log
    (``work_dir/delivery_log``) already shows as created are not sent again.
    Returns the delivery log.
    """
    walks, members = crm.read_members(read_table(spark, data_dir, "crm_pages"))
    if not allow_partial:
        ensure_complete(walks)
    plan = delivery_plan_of(outbox_of(_deduped(spark, data_dir), members), read_table(spark, data_dir, "push_log"))
    return run_delivery(plan, sender, f"{work_dir.rstrip('/')}/delivery_log", parallelism)


# --------------------------------------------------------------------------- push log summaries


def delivery_summary_of(push_log: DataFrame) -> DataFrame:
    """Per status (null one group): attempts, distinct leads (null one value), first and last attempt."""
    return push_log.groupBy("status").agg(
        F.count(F.lit(1)).alias("attempts"),
        (F.count_distinct("profileLink") + F.max(F.col("profileLink").isNull().cast("int"))).alias("leads"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )


def duplicate_creations_of(push_log: DataFrame) -> DataFrame:
    """Leads created more than once (two or more 201 attempts)."""
    return (
        push_log.where(F.col("status") == 201)
        .groupBy("profileLink")
        .agg(
            F.count(F.lit(1)).alias("created"),
            F.min("attempted_at").alias("first_created_at"),
            F.max("attempted_at").alias("last_created_at"),
        )
        .where(F.col("created") >= 2)
    )


# --------------------------------------------------------------------------- CRM list views


def property_values_of(members: DataFrame) -> DataFrame:
    """Long form: one row per member entry and property, the value unwrapped from ``{"value": ...}``."""
    exploded = members.select("list_id", "page_no", "pos", "vid", F.explode("props").alias("property", "raw"))
    return exploded.select("list_id", "page_no", "pos", "vid", "property", json_text(unwrap_value(F.col("raw"))).alias("value"))


def contacts_wide_of(members: DataFrame) -> DataFrame:
    """One column per property name seen in any member, each cell unwrapped.

    The distinct property names (a small set: the CRM's schema, not its data)
    are gathered first; the wide table is then a single projection of the map,
    with no shuffle. A name that equals an earlier column but for its case gets
    a number, because tables cannot hold both.
    """
    found = members.select(F.explode(F.map_keys("props")).alias("k")).distinct().collect()
    keys = ["list_id", "page_no", "pos", "vid"]
    taken, cols = set(keys), []
    for name in sorted(r[0] for r in found):
        column, number = (f"{name}_property" if name in keys else name), 2
        while column.lower() in taken:
            column, number = f"{name}_{number}", number + 1
        taken.add(column.lower())
        cols.append(crm.property_value(F.col("props"), name).alias(column))
    return members.select(*keys, *cols)


def contacts_fixed_of(members: DataFrame, names=CRM_FIXED_PROPERTIES) -> DataFrame:
    """One row per member entry with ``vid`` and a fixed set of properties, each unwrapped.

    A property the member lacks is null; properties not named are ignored.
    """
    cols = [crm.property_value(F.col("props"), n).alias(n) for n in names]
    return members.select("list_id", "page_no", "pos", "vid", *cols)


def profile_urls_of(members: DataFrame) -> DataFrame:
    """Distinct member profile URLs (stripped; ``""`` when missing) with the entries giving each."""
    return (
        members.select(crm.member_url(F.col("props")).alias("member_url"))
        .groupBy("member_url")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def duplicate_members_of(members: DataFrame) -> DataFrame:
    """Normalised profile URLs held by two or more distinct CRM contacts."""
    urls = members.select(crm.member_url(F.col("props")).alias("member_url"), "vid").where(F.col("member_url") != "")
    return (
        urls.select(lower_no_slash("member_url").alias("url"), "vid")
        .groupBy("url")
        .agg(
            F.count_distinct("vid").alias("vids"),
            F.min("vid").alias("min_vid"),
            F.max("vid").alias("max_vid"),
        )
        .where(F.col("vids") >= 2)
    )


def near_matches_of(outbox: DataFrame, members: DataFrame) -> DataFrame:
    """Outbox leads whose link equals a member URL after lower-casing and dropping one trailing ``/``."""
    urls = profile_urls_of(members).select(
        "member_url", lower_no_slash("member_url").alias("__norm")
    )
    per_norm = urls.groupBy("__norm").agg(F.count_distinct("member_url").alias("matches"))
    leads = outbox.select("profileLink", lower_no_slash("profileLink").alias("__norm")).distinct()
    return leads.join(per_norm, "__norm").select("profileLink", F.col("matches").cast("bigint"))


# --------------------------------------------------------------------------- jobs over landed tables


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return crm.read_members(read_table(spark, data_dir, "crm_pages"))[1]


def _deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = lead_post_names_of(read_table(spark, data_dir, "stored_contacts"), read_table(spark, data_dir, "stored_posts"))
    return dedupe_leads(leads)


def crm_page_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CRM list: accepted pages, members on them, where and why reading stopped, completeness."""
    walks, members = crm.read_members(read_table(spark, data_dir, "crm_pages"))
    counts = members.groupBy("list_id").agg(F.count(F.lit(1)).alias("members"))
    return walks.join(counts, "list_id", "left").select(
        "list_id",
        "accepted_pages",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        "stop_page",
        "stop_reason",
        "complete",
    )


def crm_list_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member entry on accepted pages, properties re-encoded as JSON text."""
    m = _members(spark, data_dir)
    return m.select(
        "list_id",
        "page_no",
        "pos",
        "vid",
        F.col("props").isNotNull().alias("has_properties"),
        F.when(F.col("props").isNotNull(), F.to_json(F.try_variant_get("entry", "$.properties", "variant"))).alias(
            "properties_json"
        ),
    )


def crm_contacts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM members with one column per property name seen anywhere."""
    return contacts_wide_of(_members(spark, data_dir))


def crm_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CRM member properties in long form."""
    return property_values_of(_members(spark, data_dir))


def crm_contacts_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM members with the fixed set of sales properties as columns."""
    return contacts_fixed_of(_members(spark, data_dir))


def crm_profile_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member profile URLs the sync treats as already in the CRM."""
    return profile_urls_of(_members(spark, data_dir))


def crm_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CRM contacts sharing one normalised profile URL: a clean-up list."""
    return duplicate_members_of(_members(spark, data_dir))


def lead_post_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contacts with the name of the post that brought them in."""
    return lead_post_names_of(read_table(spark, data_dir, "stored_contacts"), read_table(spark, data_dir, "stored_posts"))


def deduped_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lead per profile link, fixed tie-break."""
    return _deduped(spark, data_dir)


def lead_sync_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM create requests of the sync: leads not among the CRM list members."""
    return outbox_of(_deduped(spark, data_dir), _members(spark, data_dir))


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sync's run counts: members retrieved and leads to push."""
    members = _members(spark, data_dir)
    outbox = outbox_of(_deduped(spark, data_dir), members)
    retrieved = members.agg(F.count(F.lit(1)).alias("value")).select(F.lit("contacts_retrieved").alias("metric"), "value")
    to_push = outbox.agg(F.count(F.lit(1)).alias("value")).select(F.lit("leads_to_push").alias("metric"), "value")
    return retrieved.unionByName(to_push)


def lead_delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox leads still to create after a stop, according to the push log."""
    outbox = lead_sync_outbox(spark, data_dir)
    return delivery_plan_of(outbox, read_table(spark, data_dir, "push_log"))


def delivery_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier CRM create attempts summarised by outcome."""
    return delivery_summary_of(read_table(spark, data_dir, "push_log"))


def duplicate_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads the CRM created more than once."""
    return duplicate_creations_of(read_table(spark, data_dir, "push_log"))


def crm_url_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads pushed only because their URL differs from a member's by case or a trailing slash."""
    members = _members(spark, data_dir)
    return near_matches_of(outbox_of(_deduped(spark, data_dir), members), members)


# --------------------------------------------------------------------------- reference SQL

LEAD_POST_NAMES_SQL = """
SELECT c.*, p.postName FROM stored_contacts c LEFT JOIN stored_posts p ON c.postId = p.postId
"""

DEDUPED_LEADS_SQL = f"""
SELECT {", ".join(LEAD_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY profileLink
    ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in ("postId", "postName", *[c for c in CONTACT_COLUMNS if c not in ("postId", "profileLink")]))}
  ) AS rn
  FROM ({LEAD_POST_NAMES_SQL})
) WHERE rn = 1
"""

DELIVERY_LOG_SUMMARY_SQL = """
SELECT status, count(*) AS attempts,
       count(DISTINCT profileLink) + max(CASE WHEN profileLink IS NULL THEN 1 ELSE 0 END) AS leads,
       min(attempted_at) AS first_at, max(attempted_at) AS last_at
FROM push_log GROUP BY status
"""

DUPLICATE_CREATIONS_SQL = """
SELECT profileLink, count(*) AS created, min(attempted_at) AS first_created_at,
       max(attempted_at) AS last_created_at
FROM push_log WHERE status = 201 GROUP BY profileLink HAVING count(*) >= 2
"""

CRM_PAGE_ACCEPTANCE_SQL = _sql.CRM_CTES + """
SELECT v.list_id,
       count(*) FILTER (WHERE present AND usable) AS accepted_pages,
       coalesce((SELECT count(*) FROM members m WHERE m.list_id = v.list_id), 0) AS members,
       CASE WHEN bool_and(present AND usable) THEN NULL ELSE max(page_no) END AS stop_page,
       CASE WHEN bool_and(present AND usable) THEN 'end'
            WHEN NOT bool_and(present) THEN 'missing'
            WHEN bool_or(status <> 200) THEN 'status' ELSE 'corrupt' END AS stop_reason,
       bool_and(present AND usable) AS complete
FROM visited v GROUP BY v.list_id
"""

CRM_LIST_MEMBERS_SQL = _sql.CRM_CTES + """
SELECT m.list_id, m.page_no, m.pos, m.vid, m.p IS NOT NULL AS has_properties, CAST(m.p AS VARCHAR) AS properties_json
FROM members m
"""

CRM_PROPERTY_VALUES_SQL = _sql.CRM_CTES + """, props AS (
  SELECT list_id, page_no, pos, vid, p, unnest(json_keys(p)) AS property FROM members WHERE p IS NOT NULL
), raw AS (
  SELECT *, json_extract(p, '/' || replace(replace(property, '~', '~0'), '/', '~1')) AS r FROM props
), unwrapped AS (
  SELECT *, CASE WHEN json_type(r) = 'OBJECT' AND list_contains(json_keys(r), 'value')
                 THEN json_extract(r, '$.value') ELSE r END AS u FROM raw
)
SELECT list_id, page_no, pos, vid, property, """ + _sql.json_text("u") + """ AS value FROM unwrapped
"""

CRM_PROFILE_URLS_SQL = _sql.CRM_CTES + """
SELECT member_url, count(*) AS entries FROM member_urls GROUP BY member_url
"""

CRM_DUPLICATE_MEMBERS_SQL = _sql.CRM_CTES + """
SELECT url, count(DISTINCT vid) AS vids, min(vid) AS min_vid, max(vid) AS max_vid FROM (
  SELECT CASE WHEN suffix(lower(member_url), '/') THEN left(lower(member_url), length(member_url) - 1)
              ELSE lower(member_url) END AS url, vid
  FROM member_urls WHERE member_url <> ''
) GROUP BY url HAVING count(DISTINCT vid) >= 2
"""

LEAD_SYNC_OUTBOX_SQL = _sql.CRM_CTES + """, leads AS (""" + DEDUPED_LEADS_SQL + """)
SELECT profileLink, CAST(json_object('properties', json_object(
    'post_id', postId, 'reaction_type', reactionType, 'platform', platform,
    'company_id', coalesce(CAST(companyId AS VARCHAR), ''), 'post_name', postName,
    'firstname', coalesce(split_part(name, ' ', 1), ''),
    'lastname', CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) ELSE '' END,
    'jobtitle', occupation,
    'hs_linkedin_url', profileLink, 'pb_linkedin_profile_url', profileLink,
    'phantombuster_source_user_id', coalesce(CAST(sourceUserId AS VARCHAR), ''))) AS VARCHAR) AS body
FROM leads l
WHERE NOT EXISTS (SELECT 1 FROM member_urls u WHERE u.member_url = l.profileLink)
"""

SYNC_COUNTS_SQL = """
SELECT 'contacts_retrieved' AS metric, (""" + _sql.CRM_CTES + """ SELECT count(*) FROM members) AS value
UNION ALL
SELECT 'leads_to_push', (SELECT count(*) FROM (""" + LEAD_SYNC_OUTBOX_SQL + """))
"""

LEAD_DELIVERY_PLAN_SQL = """
SELECT o.profileLink, o.body,
       (SELECT count(*) FROM push_log l WHERE l.profileLink IS NOT DISTINCT FROM o.profileLink) AS attempts,
       (SELECT arg_max_null(l.status, (l.attempted_at, l.attempt_id)) FROM push_log l
        WHERE l.profileLink IS NOT DISTINCT FROM o.profileLink) AS last_status
FROM (""" + LEAD_SYNC_OUTBOX_SQL + """) o
WHERE NOT EXISTS (SELECT 1 FROM push_log l WHERE l.status = 201 AND l.profileLink IS NOT DISTINCT FROM o.profileLink)
"""

CRM_URL_NEAR_MATCHES_SQL = """
WITH o AS (""" + LEAD_SYNC_OUTBOX_SQL + """),
u AS (""" + CRM_PROFILE_URLS_SQL + """),
n AS (SELECT member_url, CASE WHEN suffix(lower(member_url), '/') THEN left(lower(member_url), length(member_url) - 1)
                              ELSE lower(member_url) END AS norm FROM u)
SELECT o.profileLink, count(DISTINCT n.member_url) AS matches
FROM o JOIN n ON n.norm = CASE WHEN suffix(lower(o.profileLink), '/')
                               THEN left(lower(o.profileLink), length(o.profileLink) - 1) ELSE lower(o.profileLink) END
GROUP BY o.profileLink
"""

CRM_CONTACTS_FIXED_SQL = _sql.CRM_CTES + """, cols AS (
  SELECT list_id, page_no, pos, vid""" + "".join(
    f""",
    CASE WHEN json_type(p, '$.{n}') = 'OBJECT' AND list_contains(json_keys(json_extract(p, '$.{n}')), 'value')
         THEN json_extract(p, '$.{n}.value') ELSE json_extract(p, '$.{n}') END AS {n}"""
    for n in CRM_FIXED_PROPERTIES
) + """
  FROM members
)
SELECT list_id, page_no, pos, vid, """ + ", ".join(f"{_sql.json_text(n)} AS {n}" for n in CRM_FIXED_PROPERTIES) + """
FROM cols
"""
