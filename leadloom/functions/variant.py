"""Helpers over Spark's VARIANT type for semi-structured response bodies.

Bodies are parsed once with ``try_parse_json`` (a corrupt body becomes null
instead of failing the job) and then read with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_json_object(v: Column) -> Column:
    """True when the variant is a JSON object (false for null, arrays and scalars)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_json_number(v: Column) -> Column:
    """True when the variant is a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def variant_number(v: Column, path: str, spark_type: str = "double") -> Column:
    """The number at ``path`` cast to ``spark_type``; null when absent or not a number."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(is_json_number(x), F.try_variant_get(x, "$", spark_type))


def json_text(v: Column) -> Column:
    """Strings as they are; numbers, booleans, objects and arrays as JSON text; JSON null as null."""
    return F.try_variant_get(v, "$", "string")


def unwrap_value(v: Column) -> Column:
    """An object holding ``value`` becomes that value; anything else is unchanged."""
    inner = F.try_variant_get(v, "$.value", "variant")
    return F.when(inner.isNotNull(), inner).otherwise(v)
