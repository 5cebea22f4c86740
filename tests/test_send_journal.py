"""Deliveries that are broken off: nobody is created twice. Leads and answers are made up for the tests."""

import collections
import os

import pandas as pd
import pytest

from leadloom.plans import sync
from leadloom.sources.journal import Journal


class RecordingSender:
    """Notes every call in a file of its own; stops the Python process in the call number ``stop_at``, before answering."""

    def __init__(self, folder, stop_at=None):
        self.folder, self.stop_at = str(folder), stop_at

    def __call__(self, link, body):
        number = len(os.listdir(self.folder)) + 1
        with open(f"{self.folder}/{number}-{os.getpid()}", "w") as file:
            file.write(link or "")
        if number == self.stop_at:
            os._exit(1)
        return (409, "exists") if link and link.endswith("7") else (201, None)

    def calls(self):
        names = os.listdir(self.folder)
        return collections.Counter(open(f"{self.folder}/{n}").read() for n in names)


def leads(spark, n):
    return spark.createDataFrame([(f"u/{i}", "{}") for i in range(n)] + [(None, "{}")], "profileLink string, body string")


def test_a_run_that_was_stopped_midway_sends_no_created_lead_again(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    log_path = str(tmp_path / "log")
    with pytest.raises(Exception):
        sync.run_delivery(leads(spark, 30), RecordingSender(calls, stop_at=12), log_path, parallelism=1)
    log = sync.run_delivery(leads(spark, 30), RecordingSender(calls), log_path, parallelism=1).toPandas()
    sent = RecordingSender(calls).calls()
    created = log[log.ok].profileLink
    assert len(created) == created.nunique(dropna=False) == 28  # u/7, u/17 and u/27 exist already
    # Only the lead that was being sent when the process stopped was sent twice, and those that had failed.
    twice = {link for link, n in sent.items() if n > 1}
    assert len(twice - {"u/7", "u/17", "u/27"}) == 1
    assert log.attempted_at.notna().all()
    again = sync.run_delivery(leads(spark, 30), RecordingSender(calls), log_path, parallelism=1)
    assert again.where("ok").count() == 28


def test_a_task_that_runs_again_returns_its_first_answers(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    plan = leads(spark, 8)
    attempts = sync.deliver(plan, RecordingSender(calls), 2, str(tmp_path / "journal"))
    first, second = (attempts.orderBy("profileLink").toPandas() for _ in range(2))
    pd.testing.assert_frame_equal(first, second)
    assert set(RecordingSender(calls).calls().values()) == {1}


def test_a_long_plan_is_sent_in_a_bounded_number_of_steps(spark, tmp_path, monkeypatch):
    steps, deliver = [], sync.deliver
    monkeypatch.setattr(sync, "LEADS_PER_STEP", 1)
    monkeypatch.setattr(sync, "deliver", lambda *args: steps.append(args) or deliver(*args))
    log = sync.run_delivery(leads(spark, 30), lambda link, body: (201, None), str(tmp_path / "log"), parallelism=1)
    assert log.where("ok").select("profileLink").distinct().count() == log.count() == 31
    assert 1 < len(steps) <= 12


def test_the_answers_of_a_task_are_lines_of_one_file(tmp_path):
    journal = Journal(str(tmp_path))
    for n in range(5):
        journal.note((f"u/{n}",), {"status": 200 + n})
        # Each answer can be read at once, while the task still runs.
        assert Journal(str(tmp_path)).answer((f"u/{n}",)) == {"status": 200 + n}
    assert len(list(tmp_path.iterdir())) == 1


def test_half_written_notes_do_not_count(tmp_path):
    journal = Journal(str(tmp_path))
    journal.note(("u/1",), {"status": 201})
    name = next(iter(journal.known))
    assert Journal(f"file://{tmp_path}").answer(("u/1",)) == {"status": 201}
    (tmp_path / name).write_text('{"status": 20')
    assert Journal(str(tmp_path)).answer(("u/1",)) is None
