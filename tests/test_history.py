"""Headline history: runs per person, and merging later exports into a stored history.

Profile links and headlines are made up for the tests.
"""

import datetime as dt

import pytest

from leadloom.plans import history, ingest
from leadloom.sources import versions
from leadloom.sources.schemas import REACTIONS

T = dt.datetime(2026, 1, 1)


def export(spark, rows):
    data = [(e, r, T, T, "1", "n", occ, link, "2nd", None, None, None, "LIKE", "p/1") for e, r, link, occ in rows]
    return ingest.clean_export(spark.createDataFrame(data, REACTIONS))


ROWS = [
    (1, 0, "u/a", "Analyst"), (1, 1, "u/a", "Analyst"), (1, 2, "u/b", "CTO"), (1, 3, "u/a", None),
    (2, 0, "u/a", "Lead"), (2, 1, "u/b", "CTO"), (2, 1, "u/b", "CTO"), (3, 0, "u/a", "Analyst"),
    (3, 1, "u/c", "NA"), (3, 2, None, "Ghost"),
]


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, "" if v is None else v) for v in r))


def test_runs(spark):
    got = as_set(history.occupation_history_of(export(spark, ROWS)))
    assert got == [
        ("u/a", "Analyst", 1, 2, False),
        ("u/a", "Analyst", 3, None, True),
        ("u/a", "Lead", 2, 3, False),
        ("u/b", "CTO", 1, None, True),
    ]


def test_merge_equals_full_history(spark):
    first = [r for r in ROWS if r[0] == 1]
    later = [r for r in ROWS if r[0] > 1]
    stored = history.occupation_history_of(export(spark, first))
    merged = history.merge_history(stored, export(spark, later))
    assert as_set(merged) == as_set(history.occupation_history_of(export(spark, ROWS)))


def test_block_boundaries_do_not_change_runs(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for e in (1, 2, 3):
        for r in range(300):
            person = "u/hot" if r % 3 else f"u/{r % 7}"
            rows.append((e, r, person, rnd.choice(["A", "B"]) if rnd.random() < 0.2 else "A"))
    df = export(spark, rows)
    clean = df.where("profileLink IS NOT NULL AND occupation IS NOT NULL").select(
        "profileLink", "occupation", "export_no", "row_no"
    )
    whole = as_set(history._runs(clean, block_rows=1 << 20))
    for size in (1, 2, 5, 64):
        assert as_set(history._runs(clean, block_rows=size)) == whole


def test_stored_history_takes_exports_once(spark, tmp_path):
    path = str(tmp_path / "history")
    first = [r for r in ROWS if r[0] == 1]
    later = [r for r in ROWS if r[0] > 1]
    whole = as_set(history.occupation_history_of(export(spark, ROWS)))
    history.merge_exports(spark, path, export(spark, first))
    assert as_set(history.merge_exports(spark, path, export(spark, later))) == whole
    for again in (first, later, ROWS):
        assert as_set(history.merge_exports(spark, path, export(spark, again))) == whole


def test_unmerged_older_export_is_refused(spark, tmp_path):
    path = str(tmp_path / "history")
    history.merge_exports(spark, path, export(spark, [r for r in ROWS if r[0] != 2]))
    with pytest.raises(ValueError, match="export 2 is older than export 3"):
        history.merge_exports(spark, path, export(spark, ROWS))


def test_broken_rewrite_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "history")
    history.merge_exports(spark, path, export(spark, ROWS))

    def broken(folder):
        spark.range(3).write.parquet(f"{folder}/history")
        raise RuntimeError("stopped during the write")

    with pytest.raises(RuntimeError):
        versions.rewrite(spark, path, broken)
    assert as_set(history.read_history(spark, path)) == as_set(history.occupation_history_of(export(spark, ROWS)))


def test_history_from_stored_contacts(spark, tmp_path):
    contacts = spark.createDataFrame(
        [("u/a", "Analyst"), ("u/b", "CFO"), ("u/b", "COO"), ("u/z", "Clerk"), (None, "Ghost"), ("u/n", None)],
        "profileLink string, occupation string",
    )
    rows = history.last_headlines(export(spark, ROWS))
    got = history.merge_exports(spark, str(tmp_path / "history"), rows, history.stored_headlines(contacts))
    assert as_set(got) == as_set(spark.createDataFrame([
        ("u/a", "Analyst", None, 2, False), ("u/a", "Lead", 2, 3, False), ("u/a", "Analyst", 3, None, True),
        ("u/b", "CFO", None, 1, False), ("u/b", "CTO", 1, None, True), ("u/z", "Clerk", None, None, True),
    ], history.HISTORY_SCHEMA))
