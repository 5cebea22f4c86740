"""CRM page walking, member parsing, lead sync and delivery on hand-written pages.

Page bodies, profile links and e-mails are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leadloom.plans import sync
from leadloom.sources import crm
from leadloom.sources.schemas import CRM_PAGES, PUSH_LOG
from tests import fixtures
from leadloom.plans import ingest

T = dt.datetime(2026, 7, 1)

PAGE_0 = json.dumps({
    "contacts": [
        {"vid": 1, "properties": {"hs_linkedin_url": {"value": " u/ada "}, "email": {"value": "ada@acme.example"}}},
        {"vid": 2, "properties": {"hs_linkedin_url": {"value": "U/SOLO"}, "email": {"value": "no-at-sign"}}},
    ],
    "has-more": True,
    "vid-offset": 2,
})
PAGE_1 = json.dumps({
    "contacts": [
        {"vid": 3},
        {"vid": 4, "properties": {"hs_linkedin_url": {"value": "u/bo"}, "email": {"value": "bo@gone.example"}, "note": "bare"}},
    ],
    "has-more": False,
    "vid-offset": 4,
})


def pages(spark, rows):
    return spark.createDataFrame([(lid, p, s, T, b) for lid, p, s, b in rows], CRM_PAGES)


def walk(spark, rows):
    parsed = crm.parse_pages(pages(spark, rows))
    walks = {r["list_id"]: r.asDict() for r in crm.list_walks(parsed).collect()}
    members = crm.member_entries(crm.accepted_pages(parsed, crm.list_walks(parsed)))
    return walks, members


def test_complete_list(spark):
    walks, members = walk(spark, [(1, 0, 200, PAGE_0), (1, 1, 200, PAGE_1), (1, 1, 200, PAGE_1)])
    assert walks[1] == {"list_id": 1, "accepted_pages": 2, "stop_page": None, "stop_reason": "end", "complete": True}
    assert members.count() == 4
    urls = [r["u"] for r in members.orderBy("page_no", "pos").select(crm.member_url(F.col("props")).alias("u")).collect()]
    assert urls == ["u/ada", "U/SOLO", "", "u/bo"]


@pytest.mark.parametrize(
    "second,reason",
    [((1, 1, 500, "<html>oops</html>"), "status"), ((1, 1, 200, '{"contacts": [tru'), "corrupt"), ((1, 2, 200, PAGE_1), "missing")],
)
def test_partial_lists(spark, second, reason):
    walks, members = walk(spark, [(1, 0, 200, PAGE_0), second])
    w = walks[1]
    assert (w["accepted_pages"], w["stop_page"], w["stop_reason"], w["complete"]) == (1, 1, reason, False)
    assert members.count() == 2


def test_walk_stops_after_page_without_offset_and_ignores_later_pages(spark):
    no_offset = json.dumps({"contacts": [{"vid": 9}], "has-more": True})
    walks, members = walk(spark, [(7, 0, 200, no_offset), (7, 1, 200, PAGE_1), (8, 1, 200, PAGE_0)])
    assert walks[7]["accepted_pages"] == 1 and walks[7]["stop_reason"] == "end"
    assert walks[8] == {"list_id": 8, "accepted_pages": 0, "stop_page": 0, "stop_reason": "missing", "complete": False}
    assert [r["vid"] for r in members.collect()] == [9]


def test_property_values_and_wide(spark):
    _, members = walk(spark, [(1, 0, 200, PAGE_0), (1, 1, 200, PAGE_1)])
    long = {(r["vid"], r["property"]): r["value"] for r in sync.property_values_of(members).collect()}
    assert long[(4, "note")] == "bare"
    assert long[(1, "hs_linkedin_url")] == " u/ada "
    assert not any(k[0] == 3 for k in long)
    wide = sync.contacts_wide_of(members)
    assert wide.columns == ["list_id", "page_no", "pos", "vid", "email", "hs_linkedin_url", "note"]


def test_odd_property_shapes(spark):
    body = json.dumps({"contacts": [{"vid": "x", "properties": {
        "a": {"value": None}, "b": 5, "c": {"value": {"k": [1, 2]}}, "d": {"other": True}, "e": [1, "two"]}}],
        "has-more": False})
    _, members = walk(spark, [(1, 0, 200, body)])
    got = {r["property"]: r["value"] for r in sync.property_values_of(members).collect()}
    assert got["a"] is None and got["b"] == "5"
    assert json.loads(got["c"]) == {"k": [1, 2]} and json.loads(got["d"]) == {"other": True}
    assert json.loads(got["e"]) == [1, "two"]
    assert members.first()["vid"] is None


def _contacts(spark):
    attributed = ingest.attribute(ingest.clean_export(fixtures.reactions(spark)), fixtures.links(spark))
    return ingest.contacts(attributed)


def test_outbox_excludes_members_exactly(spark):
    _, members = walk(spark, [(1, 0, 200, PAGE_0), (1, 1, 200, PAGE_1)])
    leads = sync.dedupe_leads(_contacts(spark).withColumn("postName", F.lit(None).cast("string")))
    out = sync.outbox_of(leads, members).collect()
    assert sorted((r["profileLink"] or "") for r in out) == ["", "c/acme?x", "c/bolt", "u/solo"]
    body = json.loads(next(r["body"] for r in out if r["profileLink"] == "u/solo"))["properties"]
    assert list(body) == [p for p, _ in sync.PAYLOAD_FIELDS]
    assert body["firstname"] == "Solo" and body["lastname"] == "" and body["company_id"] == ""
    assert body["post_id"] is None


def test_partial_list_refused_unless_allowed(spark):
    parsed = crm.parse_pages(pages(spark, [(1, 0, 200, PAGE_0), (1, 1, 500, "down")]))
    with pytest.raises(ValueError):
        sync.ensure_complete(crm.list_walks(parsed))
    members = crm.member_entries(crm.accepted_pages(parsed, crm.list_walks(parsed)))
    leads = sync.dedupe_leads(_contacts(spark).withColumn("postName", F.lit(None).cast("string")))
    out = sorted((r["profileLink"] or "") for r in sync.outbox_of(leads, members).collect())
    assert "u/bo" in out


def test_delivery_plan_uses_push_log(spark):
    outbox = spark.createDataFrame([("u/a", "{}"), ("u/b", "{}"), (None, "{}")], "profileLink string, body string")
    log = spark.createDataFrame(
        [(1, "u/a", T, 409, "exists"), (2, "u/a", T + dt.timedelta(hours=1), 500, "x"), (3, "u/b", T, 201, None),
         (4, None, T, 429, "slow")],
        PUSH_LOG,
    )
    plan = {r["profileLink"]: (r["attempts"], r["last_status"]) for r in sync.delivery_plan_of(outbox, log).collect()}
    assert plan == {"u/a": (2, 500), None: (1, 429)}


class FakeSender:
    """In-process sender: 201 for most links, 409 for one, raises for another."""

    def __call__(self, link, body):
        if link == "u/dup":
            return 409, '{"message":"exists"}'
        if link == "u/boom":
            raise ConnectionError("reset by peer")
        return 201, None


def test_delivery_logs_every_attempt_and_restart_skips_created(spark, tmp_path):
    plan = spark.createDataFrame(
        [("u/1", "{}"), ("u/2", "{}"), ("u/dup", "{}"), ("u/boom", "{}")], "profileLink string, body string"
    )
    log_path = str(tmp_path / "delivery")
    log = sync.run_delivery(plan, FakeSender(), log_path, parallelism=2).collect()
    by_link = {r["profileLink"]: r for r in log}
    assert len(log) == 4
    assert by_link["u/1"]["ok"] and by_link["u/1"]["status"] == 201
    assert not by_link["u/dup"]["ok"] and by_link["u/dup"]["status"] == 409
    assert not by_link["u/boom"]["ok"] and by_link["u/boom"]["status"] is None and "reset" in by_link["u/boom"]["error"]
    again = sync.run_delivery(plan, FakeSender(), log_path, parallelism=2).collect()
    attempts = {}
    for r in again:
        attempts[r["profileLink"]] = attempts.get(r["profileLink"], 0) + 1
    assert attempts == {"u/1": 1, "u/2": 1, "u/dup": 2, "u/boom": 2}


class CountingSender:
    """In-process sender that accepts everything; the calls are counted per link."""

    def __call__(self, link, body):
        return 201, None


def test_whole_sync_refuses_partial_lists_then_delivers_once(spark, sf_small, tmp_path):
    from leadloom.plans.sync import run_sync

    walks = sync.crm_page_acceptance(spark, sf_small).collect()
    work = str(tmp_path / "sync")
    if not all(w["complete"] for w in walks):
        with pytest.raises(ValueError):
            run_sync(spark, sf_small, CountingSender(), work)
    log = run_sync(spark, sf_small, CountingSender(), work, allow_partial=True, parallelism=2)
    first = log.count()
    assert first == sync.lead_delivery_plan(spark, sf_small).count()
    again = run_sync(spark, sf_small, CountingSender(), work, allow_partial=True, parallelism=2)
    assert again.count() == first


def test_wide_table_equals_pivot_of_long_form(spark, odd_dir):
    long = sync.crm_property_values(spark, odd_dir).toPandas()
    wide = sync.crm_contacts_wide(spark, odd_dir).toPandas()
    keys = ["list_id", "page_no", "pos"]
    pivot = long.pivot_table(index=keys, columns="property", values="value", aggfunc="first", dropna=False)
    names = sorted(long["property"].unique())
    assert [c for c in wide.columns if c not in keys + ["vid"]] == names
    assert len(wide) == sync.crm_list_members(spark, odd_dir).count()
    by_key = wide.set_index(keys)
    for key, row in pivot.iterrows():
        for name in names:
            want, got = row[name], by_key.loc[key, name]
            assert (want is None or want != want) == (got is None or got != got), (key, name, want, got)
            if want == want and want is not None:
                assert got == want
