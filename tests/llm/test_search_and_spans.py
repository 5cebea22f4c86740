"""Decontamination, personal data and secrets on small and odd texts. All values are made up for the tests."""

import random
import string

import numpy as np

from leadloom.llm import decontaminate, pii, secret_scan
from leadloom.llm.fm_index import FMIndex
from leadloom.llm.words import redact
from tests.llm.rows import documents, empty, prose


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(3)
    stretches = [draw.integers(1, 4, n) for n in (1, 7, 50, 50, 300)] + [np.ones(40, int)] * 2
    phrases = np.array([[0, 0, 1], [1, 1, 1], [1, 2, 3], [0, 3, 3], [9, 9, 9]])
    starts = np.cumsum([0] + [len(s) + 1 for s in stretches])
    want = set()
    for p, phrase in enumerate(phrases):
        words = phrase[phrase > 0]
        for s, stretch in zip(starts, stretches, strict=False):
            want |= {(p, int(s) + i) for i in range(len(stretch) - len(words) + 1) if (stretch[i : i + len(words)] == words).all()}
    found = list(zip(*(x.tolist() for x in FMIndex(stretches).search(phrases)), strict=True))
    assert set(found) == want and len(found) == len(want)


def test_passages_are_found_and_cut_in_any_number_of_blocks(spark):
    item, other = prose(1, 30), prose(2, 14)
    passage = " ".join(item.split()[5:20])
    texts = [f"Before, {passage.upper()} after.", f"{item}\n{other}", prose(3, 5000), None, "", "short phrase", " ".join(item.split()[:9])]
    items = [(7, item), (7, item), (12, other), (3, "Short, phrase!"), (4, None), (5, ""), (None, other)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    results = []
    for block in (1 << 20, 100):
        found = decontaminate.find_passages(documents(spark, texts), benchmark, block)
        cut = found.withColumn("cut", decontaminate.without_spans(found["text"], found["found.spans"])).collect()
        results.append({r["doc_id"]: (r["found"]["hits"], r["found"]["items"], r["cut"]) for r in cut})
    assert results[0] == results[1]
    one = results[0]
    assert one[1] == (list(range(1, 16)), ["7"], "Before, " + "." * passage.endswith(".") + " after.")
    assert one[2][1] == ["12", "7"] and one[6][1] == ["3"]
    assert all(one[i][0] == [] for i in (3, 4, 5, 7, None))
    assert decontaminate.find_passages(empty(spark), benchmark).count() == 0
    assert decontaminate.find_passages(documents(spark, texts), benchmark.limit(0)).where("size(found.hits) > 0").count() == 0


def test_personal_values():
    text = "Mail a.b@c-d.example.org, x@y or q@r.s@t.u; 10.0.0.256 10.2.3.4.5; 4111 1111 1111 1111; 4111111111111112; +1 (555) 010-9999 +12"
    found = [(k, text[s:e]) for k, s, e in pii.personal_values(text)]
    assert found == [
        ("email", "a.b@c-d.example.org"),
        ("email", "q@r.s"),
        ("ip", "10.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert pii.personal_values("a" * 300_000 + " " + "1" * 300_000 + "@") == []


def test_words_that_disclose_a_value_are_marked(spark):
    address = "desk@mail.example.org"
    texts = [f"{prose(i, 30)} Zacharias {prose(i + 50, 2)} {address} {prose(i + 90, 30)}" for i in range(6)]
    texts += [prose(i + 200, 60) for i in range(60)] + [None, ""]
    rows = pii.find_personal_data(documents(spark, texts), ["doc_id", "text"]).collect()
    for row in rows:
        marked = [(s["kind"], row["text"][s["start"] : s["end"]]) for s in row["personal"]]
        if address in (row["text"] or ""):
            assert ("email", address) in marked and ("remove", "Zacharias") in marked
        else:
            assert marked == []
    assert pii.find_personal_data(empty(spark), ["doc_id"]).count() == 0


def marked_words(spark, texts):
    """Marked words of each different text, by text."""
    rows = pii.find_personal_data(documents(spark, texts), ["text"]).collect()
    return {r["text"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["personal"] if s["kind"] not in pii.KINDS] for r in rows if r["text"]}


def test_disclosing_words_far_from_the_value_are_marked_everywhere(spark):
    # The names and the address are made up for the test.
    texts = [f"Zacharias {prose(i, 40)} 王伟 {prose(i + 50, 40)} Zacharias desk@mail.example.org" for i in range(6)]
    found = marked_words(spark, [*texts, *[prose(i + 200, 60) for i in range(60)]])
    for text in texts:
        assert found[text].count(("remove", "Zacharias")) == 2 and ("remove", "王伟") in found[text]


def test_copies_of_a_text_hide_no_disclosing_word(spark):
    # The name and the address are made up for the test.
    texts = [f"Zacharias {prose(i, 40)} desk@mail.example.org" for i in range(6)]
    found = marked_words(spark, [*texts, *texts[:1] * 40, *[prose(i + 200, 60) for i in range(60)]])
    assert all(("remove", "Zacharias") in found[text] for text in texts)


def test_one_meeting_is_no_evidence(spark):
    # The names and the addresses are made up for the test.
    once = f"Zacharias {prose(1, 40)} ta desk@mail.example.org"
    often = [f"Leocadia {prose(i, 40)} ta {' '.join(f'{c}@list.example.org' for c in 'abcdefgh')}" for i in range(4)]
    found = marked_words(spark, [once, *often, *[prose(i + 200, 60) + " ta" for i in range(300)]])
    assert found[once] == []
    assert all(found[text] == [("remove", "Leocadia")] for text in often)


def test_secrets_by_form_and_by_randomness(spark):
    draw = random.Random(4)
    key = "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(48))
    texts = [
        'API_KEY = "abcdefghijkl" token: short password=123456789012',
        f"é {key} end",
        "AKIAABCDEFGHIJKLMN AKIA12 0123456789abcdef",
        "x = " + string.ascii_lowercase + string.digits,
        *[f"{'compoundword' * 3}{i % 7}" for i in range(40)],
        None,
        "",
    ]
    rows = {r["doc_id"]: r for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    kinds = {d: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["secrets"]] for d, r in rows.items()}
    assert kinds[1] == [("assign", 'API_KEY = "abcdefghijkl'), ("assign", "password=123456789012")]
    assert kinds[2] == [("random", key)]
    assert kinds[3] == [("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef")]
    assert all(not k for d, k in kinds.items() if d not in (1, 2, 3))
    assert secret_scan.find_secrets(empty(spark)).count() == 0


def test_redaction_merges_overlaps():
    assert redact("abcdef", [(3, 5, "Y"), (1, 4, "X")]) == "aXf"
