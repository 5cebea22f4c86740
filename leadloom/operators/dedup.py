"""Keep the first row per key under an explicit order.

Spark has no row order, so "first" is defined by ordering columns carried as
data. The winner is picked with ``min(struct(order..., payload...))`` in a
grouped aggregate rather than ``row_number()`` over a window: the aggregate is
computed partially on the map side before the shuffle, so a key that holds a
third of all rows collapses to one row per task instead of landing whole in
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(col: str, *, descending: bool = False, nulls_last: bool = False) -> list[Column]:
    """Struct fields that sort ``col`` the requested way inside ``min(struct(...))``.

    Struct comparison puts nulls first in ascending order; a leading
    ``isNull`` flag moves them last. Descending order negates numbers only.
    """
    c = F.col(col)
    fields: list[Column] = []
    if nulls_last:
        fields.append(c.isNull().alias(f"__null_{col}"))
    fields.append((-c if descending else c).alias(f"__ord_{col}"))
    return fields


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
    *,
    last: bool = False,
) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one group): the row smallest in ``order``.

    With ``last`` the row largest in ``order`` is kept instead.

    ``order`` items are column names (ascending, nulls first) or expressions
    from :func:`order_key`. ``columns`` lists the output columns (default: all
    columns of ``df``); key columns keep their position.
    """
    keys = list(keys)
    columns = list(columns) if columns is not None else list(df.columns)
    order_fields = [
        F.col(o).alias(f"__ord{i}") if isinstance(o, str) else o.alias(f"__ord{i}") for i, o in enumerate(order)
    ]
    payload = [F.col(c).alias(f"__val_{c}") for c in columns if c not in keys]
    pick = F.max if last else F.min
    best = pick(F.struct(*order_fields, *payload)).alias("__best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"__best.__val_{c}").alias(c) for c in columns])
