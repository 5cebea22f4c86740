"""Ingest semantics on a small hand-written export: order, row alignment, deltas and reruns."""

import pytest

from pyspark.sql import functions as F

from leadloom.plans import ingest
from leadloom.sources.warehouse import Warehouse
from tests import fixtures


@pytest.fixture(scope="module")
def attributed(spark):
    return ingest.attribute(ingest.clean_export(fixtures.reactions(spark)), fixtures.links(spark))


def test_attribution_multiplies_duplicate_links(attributed):
    rows = attributed.collect()
    assert len(rows) == 12
    assert sorted(r["link_ord"] for r in rows if r["row_no"] == 7) == [3, 4]
    assert all(r["platform"] == "LinkedIn" for r in rows)


def test_companies_first_complete_row_per_url(attributed):
    got = sorted((r["companyUrl"], r["companyId"], r["followersCount"]) for r in ingest.companies(attributed).collect())
    assert got == [("c/acme", "acmeinc", "1,059 followers"), ("c/acme-eu", "acmeinc", "7 followers")]


def test_contacts_first_reaction_minus_company_rows(attributed):
    rows = ingest.contacts(attributed, extra=("postUrl",)).collect()
    got = sorted(((r["profileLink"] or ""), r["postId"]) for r in rows)
    assert got == [("", "2"), ("c/acme?x", "1"), ("c/bolt", "1"), ("u/ada", "1"), ("u/bo", "3"), ("u/solo", None)]
    assert all(r["companyId"] is None for r in rows)


def test_posts_first_row_per_url(attributed):
    got = {r["postUrl"]: r["postId"] for r in ingest.posts(attributed).collect()}
    assert got == {"p/1": "1", "p/2": "2", "p/3": "3", "p/8": None, "p/9": None}


def test_deltas_against_stored(spark, attributed):
    stored = fixtures.stored(spark)
    new_c = ingest.new_contacts(ingest.contacts(attributed), stored["contacts"]).collect()
    assert sorted(r["profileLink"] for r in new_c) == ["c/acme?x", "c/bolt", "u/bo", "u/solo"]
    assert ingest.new_companies(ingest.companies(attributed), stored["companies"]).count() == 0
    new_p = ingest.new_posts(ingest.posts(attributed), stored["posts"]).collect()
    assert sorted(r["postUrl"] for r in new_p) == ["p/2", "p/3", "p/8", "p/9"]


def test_run_ingest_appends_once_and_rerun_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).create(fixtures.stored(spark))
    r, links = fixtures.reactions(spark), fixtures.links(spark)
    first = dict(ingest.run_ingest(r, links, wh, load_id=1).collect())
    assert first == {"contacts": 4, "companies": 0, "posts": 4}
    again = dict(ingest.run_ingest(r, links, wh, load_id=1).collect())
    assert again == first
    assert wh.read("contacts").count() == 2 + 4
    second = dict(ingest.run_ingest(r, links, wh, load_id=2).collect())
    assert second == {"contacts": 0, "companies": 0, "posts": 0}
    assert wh.read("posts").count() == 1 + 4


def test_results_do_not_depend_on_partitioning(spark):
    base = fixtures.reactions(spark)
    links = fixtures.links(spark)
    a = ingest.contacts(ingest.attribute(ingest.clean_export(base.repartition(1)), links)).collect()
    b = ingest.contacts(ingest.attribute(ingest.clean_export(base.repartition(7, "name")), links)).collect()
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(a, key=key) == sorted(b, key=key)


def test_late_lower_numbered_export_adds_no_duplicates(spark, sf_small, tmp_path):
    reactions = spark.read.parquet(f"{sf_small}/reactions.parquet")
    links = spark.read.parquet(f"{sf_small}/post_links.parquet")
    wh = ingest.warehouse_from_stored(spark, sf_small, str(tmp_path / "wh"))
    one = reactions.where(F.col("export_no") == reactions.agg(F.min("export_no")).first()[0])
    first = {r[0]: r[1] for r in ingest.run_ingest(one, links, wh, 5).collect()}
    assert first["contacts"] > 0
    # The same rows landing later under a lower number hold nothing new.
    assert {r[1] for r in ingest.run_ingest(one, links, wh, 3).collect()} == {0}
    # A repeated load replaces its own rows instead of adding to them.
    assert {r[0]: r[1] for r in ingest.run_ingest(one, links, wh, 5).collect()} == first
