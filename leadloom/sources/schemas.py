"""Declared schemas of every input and stored table.

Nothing is inferred at read time: a column that changes type upstream fails
the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten columns of the scraper's reaction export, in export order.
EXPORT_COLUMNS = (
    "sourceUserId",
    "name",
    "occupation",
    "profileLink",
    "degree",
    "companyName",
    "companyUrl",
    "followersCount",
    "reactionType",
    "postUrl",
)

# Stored warehouse tables, columns in stored order.
CONTACT_COLUMNS = (
    "sourceUserId",
    "name",
    "occupation",
    "profileLink",
    "degree",
    "companyUrl",
    "postId",
    "reactionType",
    "platform",
    "companyId",
)
COMPANY_COLUMNS = ("companyId", "companyName", "companyUrl", "followersCount")
POST_COLUMNS = ("postUrl", "platform", "postId", "postName")

# Warehouse key of each stored table.
STORED_KEYS = {"contacts": "profileLink", "companies": "companyId", "posts": "postUrl"}


def _strings(names) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


REACTIONS = StructType(
    [
        StructField("export_no", LongType()),
        StructField("row_no", LongType()),
        StructField("exported_at", TimestampNTZType()),
        StructField("scraped_at", TimestampNTZType()),
        *_strings(EXPORT_COLUMNS),
    ]
)
POST_LINKS = StructType([StructField("link_ord", LongType()), *_strings(("link", "post", "id"))])
STORED_CONTACTS = StructType(_strings(CONTACT_COLUMNS))
STORED_COMPANIES = StructType(_strings(COMPANY_COLUMNS))
STORED_POSTS = StructType(_strings(POST_COLUMNS))
CRM_PAGES = StructType(
    [
        StructField("list_id", LongType()),
        StructField("page_no", LongType()),
        StructField("status", IntegerType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)
CRM_LIST_READS = StructType([CRM_PAGES["list_id"], StructField("read_no", LongType()), *CRM_PAGES.fields[1:]])
ORG_RESPONSES = StructType(
    [
        StructField("domain", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)
PUSH_LOG = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("profileLink", StringType()),
        StructField("attempted_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
    ]
)
DELIVERY_LOG = StructType(
    [
        StructField("profileLink", StringType()),
        StructField("attempted_at", TimestampNTZType()),
        StructField("status", IntegerType()),
        StructField("ok", BooleanType()),
        StructField("error", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "reactions": REACTIONS,
    "post_links": POST_LINKS,
    "stored_contacts": STORED_CONTACTS,
    "stored_companies": STORED_COMPANIES,
    "stored_posts": STORED_POSTS,
    "crm_pages": CRM_PAGES,
    "crm_list_reads": CRM_LIST_READS,
    "org_responses": ORG_RESPONSES,
    "push_log": PUSH_LOG,
}

STORED_SCHEMAS = {"contacts": STORED_CONTACTS, "companies": STORED_COMPANIES, "posts": STORED_POSTS}
