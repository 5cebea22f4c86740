"""Words, spans and per-document digests shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space and the control characters tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"
_GAP = r"[\x20\x09-\x0D]+"

SPANS = "array<struct<kind:string,start:int,end:int>>"


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, as an array; none for null or blank text."""
    trimmed = F.btrim(text, F.lit(WHITE))
    none = F.array().cast("array<string>")
    return F.when(trimmed.isNull() | (trimmed == ""), none).otherwise(F.split(trimmed, _GAP))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span in array order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def hashed(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256."""
    return F.sha2(text, 256)


def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """``text`` with every ``(start, end, replacement)`` span replaced; overlapping spans merge into the first."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, replacement in sorted(spans):
        if start >= at:
            out += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*out, text[at:]])
