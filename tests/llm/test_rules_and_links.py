"""Line rules and SimHash groups against brute force on small and odd texts."""

import random
import re
from collections import Counter

from leadloom.llm import line_rules, simhash
from tests.llm.rows import documents, empty, prose


def repeated(words, size=8):
    found = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(found)
    return len({j for i, w in enumerate(found) if counts[w] > 1 for j in range(i, i + size)})


def test_measures_match_brute_force(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("ab") for _ in range(draw.randint(0, 60))) for _ in range(40)]
    texts += [None, "", " \n\t ", "a|b\n\na|b\n \n#", prose(1, 9000), "x" * 200_000, "é " * 30, "\n".join(["Same line."] * 9)]
    for row in line_rules.judge_lines(documents(spark, texts)).collect():
        text, q = row["text"] or "", row["quality"]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert q["n_words"] == len(words)
        assert q["word_chars"] == sum(map(len, words))
        assert q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert q["n_dup_lines"] == len(lines) - len(set(lines))
        assert q["n_repeat_words"] == repeated(words)
        assert q["base_failed"] == (len(words) < 20 or 100 * repeated(words) > 30 * len(words))
    assert line_rules.judge_lines(empty(spark)).count() == 0


def test_failed_lines_leave_and_lost_texts_are_rejected(spark):
    good = prose(2, 80)
    menu = "Home | News | Sport | Weather"
    marked = " ".join(w + "###" for w in prose(3, 60).split())
    texts = [good, f"{menu}\n{good}\nAll rights reserved.", f"{marked}\n{prose(4, 25)}"]
    texts += [f"{prose(seed, 40)}\nAll rights reserved." for seed in range(100, 125)]
    rows = {r["doc_id"]: r["quality"] for r in line_rules.judge_lines(documents(spark, texts)).collect()}
    assert rows[1]["kept"] and rows[1]["cleaned"] == good
    assert rows[2]["kept"] and rows[2]["cleaned"] == good
    assert not rows[3]["kept"] and not rows[3]["base_failed"]
    assert not rows[None]["kept"]


def test_boilerplate_is_what_unrelated_texts_share(spark):
    draw = random.Random(8)
    story = f"{prose(6, 150)}\nThe record was released under the name Harbour.\n{prose(7, 150)}"
    notice = "This text is released under the terms of its owner."
    pages = [f"{prose(seed, 60)}\n{notice}\r" for seed in range(200, 240)]
    versions = []
    for _ in range(60):  # one text of eight lines, with one word changed in each version
        words = [prose(seed, 30).split() for seed in range(300, 308)]
        draw.choice(words)[draw.randrange(30)] = f"changed{draw.random()}"
        versions.append("\n".join(map(" ".join, words)))
    copies = [f"{prose(9, 40)}\nOne text in many copies."] * 50
    texts = [story, f"{story}\n{notice}", *pages, *versions, *copies]
    rows = {r["doc_id"]: r["quality"] for r in line_rules.judge_lines(documents(spark, texts)).collect()}
    assert all(rows[i]["kept"] for i in range(1, len(texts) + 1))
    assert rows[1]["cleaned"] == rows[2]["cleaned"] == story
    for number, text in enumerate(texts[2:], 3):
        assert rows[number]["cleaned"] == text.removesuffix(f"\n{notice}\r")


def groups_by_brute_force(prints):
    parent = {f: f for f in prints.values()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in parent:
        for b in parent:
            if bin(int(a, 16) ^ int(b, 16)).count("1") <= 4:
                parent[root(a)] = root(b)
    smallest = {}
    for doc, f in prints.items():
        smallest[root(f)] = min(smallest.get(root(f), doc), doc)
    return {doc: smallest[root(f)] for doc, f in prints.items()}


def test_groups_match_brute_force(spark):
    draw, texts = random.Random(9), []
    for seed in range(6):
        words = prose(seed, 400).split()
        for _ in range(12):  # near copies with one changed word each
            copy = list(words)
            copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "One Two", "one two", texts[0], prose(70, 50)]
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    found = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    prints = {d: r["fingerprint"] for d, r in found.items()}
    assert {d: r["component_id"] for d, r in found.items()} == groups_by_brute_force(prints)
    assert prints[73] == prints[74] == "0" * 16 and prints[75] == prints[76]
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_any_shared_bytes_meet_in_a_posting_list():
    from itertools import combinations

    for shared in range(1, 9):
        lists = [set(p) for p in simhash.posting_positions(shared)]
        assert all(any(p <= set(c) for p in lists) for c in combinations(range(8), shared))
