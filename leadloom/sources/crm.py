"""Landed CRM contact-list pages: which pages are usable, and the member entries on them.

A CRM list is read page by page (``page_no`` 0, 1, 2, ...). Reading stops
before a page that is missing, has a non-200 status or a body that is not a
JSON object, and after an accepted page that lacks a numeric ``vid-offset`` or
whose ``has-more`` is not ``true``. Pages after the stop never count.

The walk is computed without ordering pages inside one task: per list, the
first gap in ``page_no`` (an anti join of ``page_no + 1`` against the pages),
the first unusable page and the first page that ends the list are grouped
minima, and the accepted pages are those before the earliest of them.
Identical re-landed pages count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.text import email_domain, strip_ws
from leadloom.functions.variant import is_json_number, is_json_object, json_text, unwrap_value
from leadloom.sources.tables import ensure_checkpoint_dir


def _bool_true(v: Column) -> Column:
    return F.coalesce((F.schema_of_variant(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse JSON objects that repeat a key, as some responses do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per ``(list_id, page_no)`` with the parsed body and its page flags.

    Columns: ``list_id, page_no, status, doc`` (VARIANT, null unless a 200
    body parses), ``usable`` (200 and a JSON object), ``continues`` (usable,
    ``has-more`` is true and ``vid-offset`` is a number). A repeated key in a
    body is no error: Spark keeps its last value.
    """
    allow_repeated_keys(pages.sparkSession)
    unique = pages.select("list_id", "page_no", "status", "body").dropDuplicates(["list_id", "page_no"])
    doc = F.when(F.col("status") == 200, F.try_parse_json("body"))
    parsed = unique.select("list_id", "page_no", "status", doc.alias("doc"))
    usable = (F.col("status") == 200) & is_json_object(F.col("doc"))
    has_more = _bool_true(F.try_variant_get("doc", "$['has-more']", "variant"))
    offset_ok = is_json_number(F.try_variant_get("doc", "$['vid-offset']", "variant"))
    return parsed.select(
        "list_id",
        "page_no",
        "status",
        "doc",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.coalesce(usable & has_more & offset_ok, F.lit(False)).alias("continues"),
    )


def list_walks(parsed: DataFrame) -> DataFrame:
    """Per list: ``accepted_pages``, ``stop_page``, ``stop_reason`` and ``complete``.

    ``accepted_pages`` is also the exclusive upper bound of accepted page
    numbers, since accepted pages are exactly ``0 .. accepted_pages - 1``.
    """
    present = parsed.select("list_id", "page_no")
    after = present.select("list_id", (F.col("page_no") + 1).alias("page_no"))
    gaps = after.join(present, ["list_id", "page_no"], "left_anti").groupBy("list_id").agg(
        F.min("page_no").alias("gap_after")
    )
    flags = parsed.groupBy("list_id").agg(
        F.min("page_no").alias("first_page"),
        F.min(F.when(~F.col("usable"), F.col("page_no"))).alias("bad_page"),
        F.min(
            F.when(
                ~F.col("usable"),
                F.struct(
                    F.col("page_no"), F.when(F.col("status") != 200, "status").otherwise("corrupt").alias("reason")
                ),
            )
        ).alias("bad"),
        F.min(F.when(F.col("usable") & ~F.col("continues"), F.col("page_no"))).alias("end_page"),
    )
    w = flags.join(gaps, "list_id", "left")
    missing = F.when(F.col("first_page") > 0, F.lit(0)).otherwise(F.col("gap_after"))
    end_at = F.col("end_page") + 1
    limit = F.least(missing, F.col("bad_page"), end_at)
    ended = end_at.isNotNull() & (end_at == limit)
    reason = (
        F.when(ended, F.lit("end"))
        .when(F.col("bad_page").isNotNull() & (F.col("bad_page") == limit), F.col("bad.reason"))
        .otherwise(F.lit("missing"))
    )
    stop_page = F.when(ended, F.lit(None).cast("bigint")).otherwise(limit)
    return w.select(
        "list_id",
        limit.cast("bigint").alias("accepted_pages"),
        stop_page.cast("bigint").alias("stop_page"),
        reason.alias("stop_reason"),
        (reason == "end").alias("complete"),
    )


def accepted_pages(parsed: DataFrame, walks: DataFrame) -> DataFrame:
    """The parsed pages inside each list's accepted prefix."""
    bounds = walks.select("list_id", "accepted_pages")
    return parsed.join(bounds, "list_id").where(F.col("page_no") < F.col("accepted_pages")).drop("accepted_pages")


def member_entries(accepted: DataFrame) -> DataFrame:
    """One row per element of ``contacts`` on accepted pages.

    Columns: ``list_id, page_no, pos, vid, entry`` (the element as VARIANT) and
    ``props`` (``properties`` as ``map<string,variant>``, null when absent or
    not an object). ``vid`` is null when absent or not a number.
    """
    contacts = F.try_variant_get("doc", "$.contacts", "array<variant>")
    exploded = accepted.select("list_id", "page_no", F.posexplode(contacts).alias("pos", "entry"))
    vid = F.try_variant_get("entry", "$.vid", "variant")
    return exploded.select(
        "list_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.when(is_json_number(vid), F.try_variant_get(vid, "$", "bigint")).alias("vid"),
        "entry",
        F.try_variant_get("entry", "$.properties", "map<string,variant>").alias("props"),
    )


def read_members(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(walks, members)`` for landed pages: the per-list walk and the member entries.

    Every page body is parsed once: the walk, the members and whatever is built
    on them read the parsed pages from the checkpoint folder.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parsed = parse_pages(pages).checkpoint()
    walks = list_walks(parsed)
    return walks, member_entries(accepted_pages(parsed, walks))


def property_value(props: Column, name: str) -> Column:
    """``properties[name].value`` as text, or the bare property when it holds no ``value``."""
    return json_text(unwrap_value(F.element_at(props, F.lit(name))))


def member_url(props: Column, name: str = "hs_linkedin_url") -> Column:
    """``properties[name].value`` as text, stripped; ``""`` when missing at any level."""
    wrapped = F.try_variant_get(F.element_at(props, F.lit(name)), "$.value", "string")
    return strip_ws(F.coalesce(wrapped, F.lit("")))


def member_email(props: Column, name: str = "email") -> tuple[Column, Column]:
    """``(email, domain)``: the value as text, and its domain when the value is a string with an ``@``."""
    raw = F.try_variant_get(F.element_at(props, F.lit(name)), "$.value", "variant")
    email = json_text(raw)
    domain = F.when(F.schema_of_variant(raw) == "STRING", email_domain(email))
    return email, domain
