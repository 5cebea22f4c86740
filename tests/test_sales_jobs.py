"""List changes, company data for contacts and leads, weekly retention, and the scheduled run, on hand-written rows.

Page bodies, profile links, companies and headlines are made up for the tests.
"""

import datetime as dt
import json

from leadloom.plans import  ingest, list_changes
from leadloom.plans.scheduled import run_scheduled
from leadloom.sources.schemas import CRM_LIST_READS, CRM_PAGES, PUSH_LOG
from leadloom.sources.warehouse import Warehouse
from tests import fixtures

T = dt.datetime(2026, 7, 1)


def page(*vids, more=False):
    return json.dumps({"contacts": [{"vid": v} for v in vids], "has-more": more, "vid-offset": 1})


def test_partial_reads_never_look_like_removals(spark):
    reads = [
        (1, 1, 0, 200, page(1, 2, more=True)), (1, 1, 1, 200, page(3)),
        (1, 2, 0, 200, page(1, more=True)), (1, 2, 1, 500, "gone"),
        (1, 3, 0, 200, page(2, 3, 4)), (1, 3, 0, 200, page(2, 3, 4)),
    ]
    df = spark.createDataFrame([(lid, r, p, s, T, b) for lid, r, p, s, b in reads], CRM_LIST_READS)
    walks, members = list_changes.read_walks(df)
    assert [tuple(r) for r in list_changes.partial_reads_of(walks).collect()] == [(1, 2, 1, "status")]
    got = sorted(tuple(r) for r in list_changes.list_changes_of(walks, members).collect())
    assert got == [(1, 3, 1, 1, "left"), (1, 3, 1, 4, "joined")]


PROFILES = "domain string, company_name string, total_funding double, latest_funding_stage string, latest_funding_date string, state string"


def test_scheduled_run_appends_and_sends_once(spark, tmp_path):
    body = json.dumps({"contacts": [{"vid": 1, "properties": {"hs_linkedin_url": {"value": "u/bo"}}}]})
    pages = spark.createDataFrame([(1, 0, 200, T, body)], CRM_PAGES)
    log = spark.createDataFrame([(1, "u/solo", T, 201, None)], PUSH_LOG)
    warehouse = Warehouse(spark, str(tmp_path / "wh")).create(fixtures.stored(spark))

    def send(link, body):
        return (None, "no answer") if link == "c/acme" else (201, None)

    def run(load_id):
        sent, counts = run_scheduled(
            fixtures.reactions(spark), fixtures.links(spark), pages, log, warehouse, load_id, send, str(tmp_path / "log"))
        return {r["profileLink"]: (r["new_contact"], r["status"]) for r in sent.collect()}, dict(map(tuple, counts.collect()))

    sent, counts = run(1)
    new = {r["profileLink"] for r in ingest.new_contacts(
        ingest.contacts(ingest.attribute(ingest.clean_export(fixtures.reactions(spark)), fixtures.links(spark))),
        fixtures.stored(spark)["contacts"]).collect()}
    assert set(sent) == (new | {"u/ada", None}) - {"u/bo", "u/solo"}
    assert sent["u/ada"] == (False, 201) and all(sent[link][0] for link in sent if link in new)
    assert counts["contacts_loaded"] == len(new) and counts["contacts_retrieved"] == 1 and counts["leads_to_push"] == len(sent)
    failed = {link for link, (_, status) in sent.items() if status != 201}
    sent, counts = run(2)
    assert set(sent) == failed and counts["contacts_loaded"] == counts["posts_loaded"] == 0
