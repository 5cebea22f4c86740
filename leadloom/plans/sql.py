"""Shared SQL fragments for the DuckDB reference queries kept beside each job.

The reference SQL states what a job returns in plain set terms; the tests run
it with DuckDB over the same Parquet tables (registered as views under their
table names) and compare the results with the Spark jobs.
"""

from __future__ import annotations

from leadloom.functions.text import NA_TOKENS, WS
from leadloom.sources.schemas import EXPORT_COLUMNS


def sql_str(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


NA_LIST = ", ".join(sql_str(t) for t in NA_TOKENS)
WS_LIT = sql_str(WS)


def na(col: str) -> str:
    return f"CASE WHEN {col} IN ({NA_LIST}) THEN NULL ELSE {col} END"


def slug(expr: str) -> str:
    return f"lower(replace(replace(replace(trim({expr}, {WS_LIT}), ' ', ''), ',', ''), '.', ''))"


# The export with NA tokens as nulls, every column kept.
CLEAN_EXPORT = (
    "SELECT export_no, row_no, exported_at, scraped_at, "
    + ", ".join(f"{na(c)} AS {c}" for c in EXPORT_COLUMNS)
    + " FROM reactions"
)

# Reactions attributed to sheet posts (left join on the exact URL).
ATTRIBUTED = f"""
SELECT r.*, l.link_ord, l.post AS postName, l.id AS postId, 'LinkedIn' AS platform
FROM ({CLEAN_EXPORT}) r LEFT JOIN post_links l ON r.postUrl = l.link
"""

# Export order: (export_no, row_no), then link_ord with unmatched rows first.
EXPORT_ORDER = "export_no, row_no, link_ord NULLS FIRST"


# --------------------------------------------------------------------------- CRM pages and members

JSON_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def json_text(x: str) -> str:
    """Strings as they are, other JSON values as JSON text, JSON null as NULL."""
    return (
        f"CASE json_type({x}) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string({x}, '$') "
        f"ELSE CAST({x} AS VARCHAR) END"
    )


def member_url(p: str) -> str:
    return f"trim(coalesce({json_text(f'json_extract({p}, {sql_str(chr(36) + '.hs_linkedin_url.value')})')}, ''), {WS_LIT})"


# Walks every CRM list from page 0 (recursively: a page leads to the next one
# only when it is usable, has-more is true and vid-offset is a number) and
# exposes the accepted pages and the member entries on them.
CRM_CTES = f"""
WITH RECURSIVE
pages AS (
  SELECT list_id, page_no, status, usable, doc,
         coalesce(usable AND CAST(json_extract(doc, '$."has-more"') AS VARCHAR) = 'true'
                  AND json_type(doc, '$."vid-offset"') IN {JSON_NUMBER}, false) AS continues
  FROM (
    SELECT list_id, page_no, status, usable, CASE WHEN usable THEN body END AS doc
    FROM (
      SELECT list_id, page_no, status, body,
             coalesce(CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS usable
      FROM (SELECT DISTINCT list_id, page_no, status, body FROM crm_pages)
    )
  )
),
walk(list_id, page_no) AS (
  SELECT DISTINCT list_id, CAST(0 AS BIGINT) FROM pages
  UNION ALL
  SELECT w.list_id, w.page_no + 1 FROM walk w JOIN pages p ON p.list_id = w.list_id AND p.page_no = w.page_no
  WHERE p.continues
),
visited AS (
  SELECT w.list_id, w.page_no, p.status, p.usable, p.doc, p.list_id IS NOT NULL AS present
  FROM walk w LEFT JOIN pages p ON p.list_id = w.list_id AND p.page_no = w.page_no
),
accepted AS (SELECT list_id, page_no, doc FROM visited WHERE present AND usable),
entries AS (
  SELECT list_id, page_no, unnest(json_extract(doc, '$.contacts[*]')) AS e,
         generate_subscripts(json_extract(doc, '$.contacts[*]'), 1) - 1 AS pos
  FROM accepted WHERE json_type(doc, '$.contacts') = 'ARRAY'
),
members AS (
  SELECT list_id, page_no, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(e, '$.vid') IN {JSON_NUMBER} THEN CAST(json_extract(e, '$.vid') AS BIGINT) END AS vid,
         CASE WHEN json_type(e, '$.properties') = 'OBJECT' THEN json_extract(e, '$.properties') END AS p
  FROM entries
),
member_emails AS (
  SELECT list_id, page_no, pos, vid, {json_text("json_extract(p, '$.email.value')")} AS email,
         CASE WHEN json_type(p, '$.email.value') = 'VARCHAR' AND strpos(json_extract_string(p, '$.email.value'), '@') > 0
              THEN split_part(json_extract_string(p, '$.email.value'), '@', 2) END AS domain
  FROM members
),
member_urls AS (SELECT list_id, page_no, pos, vid, {member_url("p")} AS member_url FROM members)
"""
