"""Keyed merge of sheet ids into stored posts, written in place of the stored table."""

from pyspark.sql import functions as F

from leadloom.plans import ingest, maintenance, sync
from leadloom.sources.tables import read_table
from tests.oracle import assert_same_rows


def test_rewrite_keeps_rows_and_loads(spark, odd_dir, tmp_path):
    wh = ingest.warehouse_from_stored(spark, odd_dir, str(tmp_path / "wh"))
    before = wh.read_all("posts").groupBy("load_id").count().collect()
    merged = maintenance.rewrite_posts_from_sheet(wh, read_table(spark, odd_dir, "post_links"))
    assert_same_rows(merged, odd_dir, maintenance.POSTS_SHEET_MERGE_SQL)
    after = wh.read_all("posts")
    assert sorted(map(tuple, after.groupBy("load_id").count().collect())) == sorted(map(tuple, before))
    stored = sorted(map(str, after.drop("load_id").collect()))
    assert stored == sorted(map(str, merged.drop("updated").collect()))
    assert after.where(F.col("postId").isNull() & F.col("postUrl").isin(
        [r["link"] for r in read_table(spark, odd_dir, "post_links").collect()])).count() == 0


def test_second_rewrite_changes_nothing(spark, sf_small, tmp_path):
    wh = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "wh"))
    links = read_table(spark, sf_small, "post_links")
    maintenance.rewrite_posts_from_sheet(wh, links)
    again = maintenance.rewrite_posts_from_sheet(wh, links)
    assert again.where("updated").count() == 0


def test_contacts_get_the_post_of_their_first_reaction_once(spark, odd_dir, tmp_path):
    wh = ingest.warehouse_from_stored(spark, odd_dir, str(tmp_path / "wh"))
    sources = [read_table(spark, odd_dir, t) for t in ("reactions", "post_links")]
    filled = maintenance.rewrite_contact_posts(wh, *sources)
    assert filled.where("updated").count() > 0
    assert_same_rows(filled, odd_dir, maintenance.CONTACT_POST_BACKFILL_SQL)
    assert sorted(map(str, wh.read("contacts").collect())) == sorted(map(str, filled.drop("updated").collect()))
    assert maintenance.rewrite_contact_posts(wh, *sources).where("updated").count() == 0


def test_only_contacts_without_a_post_are_filled(spark):
    stored = spark.createDataFrame(
        [("u/1", None), ("u/1", None), ("u/1", "9"), ("u/2", None), ("u/3", None), (None, None)], "profileLink string, postId string"
    )
    fresh = spark.createDataFrame([("u/1", "1"), ("u/2", ""), (None, "4")], "profileLink string, postId string")
    rows = [tuple(r) for r in maintenance.fill_contact_posts(stored, fresh).collect()]
    assert sorted(rows, key=str) == sorted(
        [("u/1", "1", True), ("u/1", "1", True), ("u/1", "9", False), ("u/2", None, False), ("u/3", None, False), (None, None, False)],
        key=str,
    )


def test_compaction_gathers_small_loads_and_changes_no_later_run(spark, odd_dir, tmp_path):
    tables = [read_table(spark, odd_dir, t) for t in ("reactions", "post_links")]
    warehouses = [ingest.warehouse_from_stored(spark, odd_dir, str(tmp_path / name)) for name in ("plain", "compacted")]
    plain, compacted = warehouses
    for wh in warehouses:  # thirty small loads of made-up posts, one of them twice
        for load in range(30):
            wh.append("posts", spark.createDataFrame([(f"p/new{load % 29}", "LinkedIn", None, None)], "postUrl string, platform string, postId string, postName string"), load + 1)
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in maintenance.compact_tables(compacted).collect()}
    for table, (before, after) in counts.items():
        assert before == plain.read(table).count()
        assert after == plain.read(table).distinct().count() == compacted.read(table).count()
        assert len(compacted.read(table).inputFiles()) == 1
    assert len(plain.read("posts").inputFiles()) >= 30
    leads = [sync.dedupe_leads(sync.lead_post_names_of(wh.read("contacts"), wh.read("posts"))) for wh in warehouses]
    assert sorted(map(str, leads[0].collect())) == sorted(map(str, leads[1].collect()))
    assert all(a == b for a, b in ((r["rows_before"], r["rows_after"]) for r in maintenance.compact_tables(compacted).collect()))
    loaded = [sorted(map(tuple, ingest.run_ingest(*tables, wh, 99).collect())) for wh in warehouses]
    assert loaded[0] == loaded[1]
    assert all(n == 0 for _, n in map(tuple, ingest.run_ingest(*tables, compacted, 100).collect()))
