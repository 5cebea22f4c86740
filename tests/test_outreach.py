"""Accounts, possible matches, funding news, the stored CRM contacts and SQL questions, on hand-written rows.

People, companies, links and page bodies are made up for the tests.
"""

import datetime as dt
import json

import pytest

from leadloom.plans import contact_store, reports
from leadloom.sources import crm
from leadloom.sources.schemas import CRM_PAGES, STORED_CONTACTS, STORED_POSTS

T = dt.datetime(2026, 7, 1)
DAY = dt.timedelta(days=1)


def contact(vid, **props):
    return {"vid": vid, "properties": {k: {"value": v} for k, v in props.items()}}


def pages(spark, *landed):
    rows = [(1, n, status, at, json.dumps({"contacts": found}) if isinstance(found, list) else found) for n, (status, at, found) in enumerate(landed)]
    return spark.createDataFrame(rows, CRM_PAGES)


def members_of(spark, *contacts):
    return crm.read_members(pages(spark, (200, T, list(contacts))))[1]


def test_merged_contacts_do_not_depend_on_the_order_of_pages(spark, tmp_path):
    old = pages(spark, (200, T, [contact(1, email="old", city="Rome"), {"properties": {"city": "x"}}]), (500, T, "down"))
    new = pages(spark, (200, T + DAY, [contact(1, email=None), contact(2, email="b"), contact(2, email="c")]), (200, T, '{"contacts": [{"vi'))
    want = {(1, "email", None, T + DAY), (1, "city", "Rome", T), (2, "email", "c", T + DAY)}
    for name, order in (("a", (old, new, old)), ("b", (new, old))):
        for landed in order:
            merged = contact_store.merge_pages(spark, str(tmp_path / name), landed)
        assert {tuple(r) for r in merged.collect()} == want
        assert {tuple(r) for r in contact_store.read_contacts(spark, str(tmp_path / name)).collect()} == want


def test_a_broken_merge_keeps_the_stored_contacts(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "contacts")
    before = contact_store.merge_pages(spark, path, pages(spark, (200, T, [contact(1, email="a")]))).collect()

    def stop(*_):
        raise RuntimeError("stopped during the write")

    monkeypatch.setattr(contact_store, "latest_readings", lambda rows: rows.select(*[rows[c] for c in rows.columns]).mapInPandas(stop, rows.schema))
    with pytest.raises(Exception, match="stopped during the write"):
        contact_store.merge_pages(spark, path, pages(spark, (200, T + DAY, [contact(1, email="b")])))
    assert contact_store.read_contacts(spark, path).collect() == before


def test_sql_questions_over_the_stored_tables(spark, tmp_path):
    def stored(link, post, kind, degree="2nd"):
        return ("1", "x", "y", link, degree, None, post, kind, "LinkedIn", None)

    contacts = [stored("u/1", "1", "LIKE", "1st"), stored("u/1", "1", "PRAISE"), stored("u/2", None, None), stored(None, "1", None)]
    spark.createDataFrame(contacts, STORED_CONTACTS).write.parquet(f"{tmp_path}/stored_contacts.parquet")
    spark.createDataFrame([("p/1", "LinkedIn", "1", "Launch")], STORED_POSTS).write.parquet(f"{tmp_path}/stored_posts.parquet")
    spark.createDataFrame([], "companyId string, companyName string, companyUrl string, followersCount string").write.parquet(
        f"{tmp_path}/stored_companies.parquet"
    )
    assert {tuple(r) for r in reports.stored_contacts_report(spark, str(tmp_path)).collect()} == {
        ("reaction", "Launch", "LIKE", 1, 1), ("reaction", "Launch", "PRAISE", 1, 0), ("reaction", "Launch", None, 0, 0),
        ("reaction", None, None, 1, 0), ("post", "Launch", None, 1, 1), ("post", None, None, 1, 0), ("all", None, None, 2, 1),
    }
    assert reports.stored_contacts_report(spark, str(tmp_path), "SELECT count(*) AS n FROM stored_contacts").first()["n"] == 4
