"""Text column expressions.

Everything here is a built-in Spark expression so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed by Python's str.strip(): U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Cell texts that the scraper's CSV export means as "missing" (the default
# missing-value tokens of the pandas CSV reader).
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str, tokens=NA_TOKENS) -> Column:
    """Null when the value is exactly one of ``tokens`` (case and padding count)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def strip_ws(c: Column | str) -> Column:
    """Strip :data:`WS` from both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WS))


def company_slug(c: Column | str) -> Column:
    """Company id from its name: strip, delete spaces, commas and full stops, lower-case."""
    return F.lower(F.translate(strip_ws(c), " ,.", ""))


def first_name(c: Column | str) -> Column:
    """Text before the first space, untrimmed; ``""`` for a null name."""
    return F.coalesce(F.substring_index(_col(c), " ", 1), F.lit(""))


def last_name(c: Column | str) -> Column:
    """Everything after the first space; ``""`` for one word or a null name."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c))).otherwise(F.lit(""))


def email_domain(c: Column | str) -> Column:
    """Text between the first and second ``@`` (case kept); null without an ``@``."""
    c = _col(c)
    return F.when(F.instr(c, "@") > 0, F.substring_index(F.substring_index(c, "@", 2), "@", -1))


def without_trailing_slash(c: Column | str) -> Column:
    """Remove one trailing ``/``."""
    c = _col(c)
    return F.when(c.endswith("/"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def lower_no_slash(c: Column | str) -> Column:
    """Lower-case and remove one trailing ``/``: the CRM's loose URL comparison."""
    return without_trailing_slash(F.lower(_col(c)))


def drop_query(c: Column | str) -> Column:
    """Text before the first ``?``."""
    return F.substring_index(_col(c), "?", 1)
