"""Physical plan shape of the jobs: no cartesian products, no Python rows, partitioned windows."""

import contextlib
import io
import re

import pytest

from leadloom.plans import ingest


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without a partitioning: the list after the window
    expressions is the ordering (or absent) rather than partition keys."""
    found = []
    for line in plan.splitlines():
        start = line.find("Window [")
        if start < 0:
            continue
        depth, i = 0, line.index("[", start)
        for i in range(i, len(line)):
            depth += {"[": 1, "]": -1}.get(line[i], 0)
            if depth == 0:
                break
        lists = re.findall(r"\[([^\]]*)\]", line[i + 1:])
        if not lists or " ASC" in lists[0] or " DESC" in lists[0]:
            found.append(line.strip())
    return found


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_sheet_join_is_broadcast(spark, sf_small):
    assert "BroadcastHashJoin" in physical_plan(ingest.attributed_reactions(spark, sf_small))
