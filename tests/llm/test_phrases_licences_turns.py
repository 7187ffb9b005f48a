"""Collocations, licence finds and repaired turns against brute force on small rows, odd ones among them.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal.llm import collocations, license_scan, turn_repair


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m.group(0).lower(), text or "")


# ----------------------------------------------------------------------------
# Collocations
# ----------------------------------------------------------------------------

def best_phrases(rows, min_count, top):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= min_count}
        longer = Counter()
        for phrase, n in frequent.items():
            for part in (phrase[:2], phrase[1:]) if len(phrase) == 3 else ():
                longer[part] = max(longer[part], n)
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) == 2 and longer[phrase] and 100 * longer[phrase] >= 50 * a:
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((10**6 * a * a // (left * right), k, (left, right)) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def prose(seed: int) -> list[tuple[str | None, str | None]]:
    draw = random.Random(seed)
    names = ["the", "of", "Éa", "big", "data", "x-y", "ZZ", "日本", "a"]
    weights = [40, 20, 5, 5, 5, 2, 2, 2, 10]
    rows = [(draw.choice(["en", "fr", None]), "".join(
        word + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for word in draw.choices(names, weights, k=draw.randint(0, 60))
    )) for _ in range(150)]
    return rows + rows[:20] + [("en", None), ("en", ""), (None, " \t.\n"), ("de", "one"), ("fr", "the of " * 5000)]


@pytest.mark.parametrize("run_bytes, shares", [(300, 1000), (8_000_000, 3), (2000, 1)])
def test_collocations_equal_brute_force(spark, monkeypatch, run_bytes, shares):
    # Small runs merge many stripes; few shares leave few stripes or none split.
    monkeypatch.setattr(collocations, "RUN_BYTES", run_bytes)
    monkeypatch.setattr(collocations, "SHARES", shares)
    rows = prose(run_bytes)
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, word int").repartition(5)
    found = collocations.collocations(table, min_count=4, top=25)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 4, 25)


def test_collocations_of_nothing(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).count() == 0
    assert collocations.collocations(spark.createDataFrame([("en", None), (None, "")], "lang string, text string")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    count = 3_000_000_019
    words = spark.createDataFrame([("en", "a", count), ("en", "b", count + 2)], "lang string, word string, n long")
    phrases = spark.createDataFrame([("en", "a", "b", None, count - 1)], "lang string, w1 string, w2 string, w3 string, f long")
    monkeypatch.setattr(collocations, "count_phrases", lambda rows, min_count: (words, phrases))
    row = collocations.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert row.score == 10**6 * (count - 1) ** 2 // (count * (count + 2)) and row.n == 2 * count + 2


# ----------------------------------------------------------------------------
# Licences
# ----------------------------------------------------------------------------

LICENCE_TEXTS = [
    None, "", " \n", "plain words only", "CC-BY, cc by;CC\nBY 4.0", "All rights reserved. all RIGHTS  reserved",
    "Licensed under the Apache License, Version 2.0 (the License)", "GNU Lesser General Public License v2.1 or later",
    "SPDX-License-Identifier: GPL-3.0-only", "Released under the MIT License.", "accb y all rights not reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "é日本 licence " * 3000 + "cc by",
]


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return len(words), sorted(
        (at, label) for phrase, label in license_scan.PHRASES.items()
        for at in range(len(words)) if words[at:at + len(phrase.split())] == phrase.split()
    )


def test_phrases_are_found_wherever_they_stand(spark):
    rows = list(enumerate(LICENCE_TEXTS)) + [(4, LICENCE_TEXTS[4])]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, finds string"))
    got = sorted((r.doc_id, r.n_words, sorted((f.start, f.label) for f in r.finds if f.kind == "phrase")) for r in found.collect())
    assert got == sorted((i, *phrase_places(t)) for i, t in rows)


@pytest.mark.parametrize("text, labels", [
    (LICENCE_TEXTS[6], {"apache-2.0"}), (LICENCE_TEXTS[7], {"lgpl-2.1"}), (LICENCE_TEXTS[8], {"gpl-3.0"}), (LICENCE_TEXTS[9], {"mit"}),
    (LICENCE_TEXTS[11], {"mit"}), ("under CC BY-NC 4.0 and, apart from it, BSD-3-Clause", {"cc-by-nc-4.0", "bsd-3-clause"}),
    ("danke mit freundlichem Gruß", set()),
])
def test_the_most_exact_licence_is_kept(text, labels):
    assert {f["label"] for f in license_scan.scan_text(text.encode())[1] if f["kept"]} == labels


def test_every_rule_needs_its_keyword():
    assert len(license_scan.RULES) > 300
    for rule in license_scan.RULES:
        assert re.search(rb"\b" + rule.keyword, rule.pattern.pattern), rule


def test_finds_within_surer_ones_are_suppressed():
    draw = random.Random(3)
    for _ in range(300):
        finds = []
        for _ in range(draw.randint(0, 12)):
            start = draw.randint(0, 12)
            finds.append((draw.randint(0, 2), start, start + draw.randint(1, 6)))

        def covered(k):
            kind, start, stop = finds[k]
            return any(
                a <= start and stop <= b and o <= kind and (o < kind or b - a > stop - start or j < k)
                for j, (o, a, b) in enumerate(finds) if j != k
            )

        assert license_scan.suppressed(finds) == [covered(k) for k in range(len(finds))]


# ----------------------------------------------------------------------------
# Turns
# ----------------------------------------------------------------------------

def cheapest(turns):
    """The cheapest edits by trying all, with up to three insertions before and after each turn."""
    best = None
    single = {turn: ["D"] if turn[1] in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for turn in turns}
    gaps = ["", "u", "a", "ua", "au", "uau", "aua"]
    for edits in itertools.product(*(single[t] for t in turns)):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            roles, audit = "".join(added[0]), "I" * len(added[0])
            cost = 5 * len(added[0])
            for (initial, fault), edit, more in zip(turns, edits, added[1:]):
                roles += {"D": "", "K": initial}.get(edit, edit[1:]) + more
                audit += edit[0] + "I" * len(more)
                cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + 5 * len(more) + 5 * (edit != "D" and fault == "truncated")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    kinds = list(itertools.product("sua ", ("sound", "truncated", "blank", "duplicate")))
    for size in (0, 1, 2, 3):
        for _ in range(30 if size else 1):
            turns = tuple(draw.choices(kinds, weights=[4, 2, 1, 1] * 4, k=size))
            assert turn_repair.cheapest_edits(turns) == cheapest(turns)


def test_long_conversations_are_repaired_in_one_pass():
    turns = tuple(("u" if k % 3 else "a", "sound") for k in range(20_000))
    cost, edits = turn_repair.cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns) and cost > 0


def test_repairs_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there.", True), (1, 1, "assistant", "Hello!", True), (1, 1, "assistant", "Hello!", True),
        (2, 5, "user", "Only me?", True), (2, None, "system", "Be kind.", True), (2, 9, None, None, True),
        (3, 0, "user", "gone", False), (None, 0, "user", "A?", True), (None, 1, "tool", "B.", True),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, present boolean")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(table, F.col("present")).collect()}
    assert (found[1].duplicate, found[1].audit, found[1].cost) == (1, "KKD", 2)
    assert (found[2].gaps, found[2].blank, found[2].audit) == (3, 1, "RRD")
    assert found[3].audit == "" and found[3].cost == 0 and found[3].repaired == []
    assert found[None].audit == "KR" and [t.role for t in found[None].repaired] == ["user", "assistant"]
    assert turn_repair.repair_conversations(table.limit(0)).count() == 0
    digest = turn_repair.conversation_repairs(table.where("conv_id = 3"), F.col("present")).first().repaired_sha256
    assert digest == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
