"""Streaming ingest and hourly counts: restart safety and agreement with batch runs."""

import pandas as pd
from pyspark.sql import functions as F

from leadloom.plans import ingest
from leadloom.sources.schemas import REACTIONS
from leadloom.sources.tables import read_table
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.hourly import HourlyState, count_exports, final_counts, stream_hourly
from leadloom.streaming.landed import land_exports, read_exports
from leadloom.streaming.ingest_stream import load_report, stream_ingest


def land(reactions, root, exports):
    land_exports(reactions.where(F.col("export_no").isin(exports)), root)
    return root


def exports_of(reactions):
    return sorted(r[0] for r in reactions.select("export_no").distinct().collect())


def test_stream_ingest_resumes_and_matches_sequential_loads(spark, sf_small, tmp_path):
    reactions = read_table(spark, sf_small, "reactions")
    links = read_table(spark, sf_small, "post_links")
    exports = exports_of(reactions)
    assert len(exports) >= 2
    root = str(tmp_path / "landed")
    glob = land(reactions, root, exports[:1])
    wh = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    stream_ingest(spark, glob, links, wh, ckpt)
    land(reactions, root, exports[1:])
    stream_ingest(spark, glob, links, wh, ckpt)
    stream_ingest(spark, glob, links, wh, ckpt)
    streamed = {(r[0], r[1]): r[2] for r in load_report(read_exports(spark, glob), wh).collect()}

    ref = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "ref"))
    expected = {}
    for e in exports:
        rows = reactions.where(F.col("export_no") == e)
        for t, n in ingest.run_ingest(rows, links, ref, load_id=e).collect():
            expected[(e, t)] = n
    assert streamed == expected
    for t in Warehouse.tables:
        assert wh.read(t).count() == ref.read(t).count()


def brute_hourly(pdf):
    pdf = pdf.sort_values("export_no")
    kept, seen_max = [], None
    for e, part in pdf.groupby("export_no", sort=True):
        mark = None if seen_max is None else seen_max - pd.Timedelta(hours=24)
        ok = part[part["scraped_at"].notna()]
        if mark is not None:
            ok = ok[ok["scraped_at"] >= mark]
        kept.append(ok)
        m = part["scraped_at"].max()
        if pd.notna(m):
            seen_max = m if seen_max is None else max(seen_max, m)
    df = pd.concat(kept)
    df = df.assign(window_start=df["scraped_at"].dt.floor("h"))
    return {(u, w.to_pydatetime()): n for (u, w), n in df.groupby(["postUrl", "window_start"]).size().items()}


def test_hourly_stream_drops_rows_older_than_watermark(spark, sf_small, tmp_path):
    reactions = read_table(spark, sf_small, "reactions").select("export_no", "postUrl", "scraped_at")
    full = read_table(spark, sf_small, "reactions")
    exports = exports_of(full)
    root = str(tmp_path / "landed")
    glob = land(full, root, exports[:1])
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream_hourly(spark, glob, state, ckpt)
    # The last export lands before those in between, and in two parts.
    for part in (0, 1):
        land(full.where(F.col("row_no") % 2 == part), root, exports[-1:])
        stream_hourly(spark, glob, state, ckpt)
    land(full, root, exports[1:-1])
    got = {(r[0], r[1]): r[2] for r in stream_hourly(spark, glob, state, ckpt).collect()}
    want = brute_hourly(reactions.toPandas())
    assert got == want


def made_up_exports(spark, n):
    """``n`` exports, each an hour later than the one before; made up for the tests."""
    hour = "TIMESTAMP_NTZ'2026-01-01 00:30:00' + make_dt_interval(0, int(id)) AS scraped_at"
    named = spark.range(n).selectExpr("id + 1 AS export_no", "0L AS row_no", hour, "'p/1' AS postUrl")
    return spark.createDataFrame([], REACTIONS).unionByName(named, allowMissingColumns=True)


def test_many_exports_of_one_batch_are_counted_together(spark, tmp_path):
    jobs = []
    for n in (2, 20):
        root = str(tmp_path / f"landed-{n}")
        land_exports(made_up_exports(spark, n), root)
        state = HourlyState(spark, str(tmp_path / f"state-{n}")).create()
        spark.sparkContext.setJobGroup(f"count-{n}", "counting")
        count_exports(state, read_exports(spark, root), list(range(1, n + 1)))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"count-{n}")))
        assert final_counts(state).count() == n
    assert jobs[0] == jobs[1] > 0


def test_an_export_lands_as_one_file_however_its_rows_were_spread(spark, tmp_path):
    rows = made_up_exports(spark, 3)
    land_exports(rows.unionByName(rows).unionByName(rows), str(tmp_path))
    assert len(list(tmp_path.glob("exports/*/*.parquet"))) == 3


def test_a_load_becomes_one_file_however_many_tasks_write_it(spark, tmp_path):
    rows = made_up_exports(spark, 3).drop("row_no", "profileLink")
    rows = rows.crossJoin(spark.range(50).selectExpr("id AS row_no", "concat('u/', id) AS link_end"))
    rows = rows.withColumn("profileLink", F.concat("link_end", F.lit("/"), "export_no")).select(*REACTIONS.fieldNames())
    links = spark.createDataFrame([], "link_ord bigint, link string, post string, id string")
    warehouse = Warehouse(spark, str(tmp_path)).create()
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        ingest.ingest_exports(rows, links, warehouse, [1, 2, 3])
    finally:
        spark.conf.unset(setting)
    assert {(r[0], r[1]) for r in warehouse.loads("contacts").collect()} == {(1, 50), (2, 50), (3, 50)}
    assert len(list(tmp_path.glob("contacts/*/load_id=[123]/*.parquet"))) == 3


def test_an_export_in_two_parts_keeps_all_rows(spark, sf_small, tmp_path):
    reactions = read_table(spark, sf_small, "reactions")
    links = read_table(spark, sf_small, "post_links")
    root, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    last = exports_of(reactions)[-1]
    one = reactions.where(F.col("export_no") == last)
    wh = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "wh"))
    for part in (0, 1):
        land_exports(one.where(F.col("row_no") % 2 == part), root)
        stream_ingest(spark, root, links, wh, ckpt)
    whole = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "whole"))
    expected = {t: n for t, n in ingest.run_ingest(one, links, whole, load_id=last).collect()}
    assert {r[1]: r[2] for r in load_report(read_exports(spark, root), wh).collect()} == expected
