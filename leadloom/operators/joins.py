"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "__spread"


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Equi-join that adaptive execution may split when one key holds much of ``left``.

    Adaptive execution splits a hot partition only where both sides are
    shuffled for the join itself. A side that was just grouped or
    de-duplicated on the join keys is already partitioned by them, so Spark
    reuses that partitioning and the hot key stays in one task. A derived key
    column, equal on both sides whenever the keys are equal, makes Spark
    shuffle both for the join. Rows with a null key never match, as in any
    equi-join; on the left side of an outer or anti join they are spread by
    their content instead of meeting in one task.
    """
    on = [on] if isinstance(on, str) else list(on)
    keys = F.xxhash64(*[F.col(k) for k in on])
    has_null = F.lit(False)
    for k in on:
        has_null = has_null | F.col(k).isNull()
    others = [F.col(c) for c, kind in left.dtypes if c not in on and not kind.startswith(("map", "variant", "struct", "array"))]
    spread = F.when(has_null, F.xxhash64(*others)).otherwise(keys) if others else keys
    joined = left.withColumn(_SPREAD, spread).join(right.withColumn(_SPREAD, keys), [*on, _SPREAD], how)
    return joined.drop(_SPREAD)
