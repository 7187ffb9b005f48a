"""Corpus operators against brute force, round trips and held-out accuracy, on small rows with odd ones among them.

All texts, chat turns, pages and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caudal.llm import (
    chat_format, jaccard_join, language_id, lattice_dedup, packing, personal_data, piece_encoding, quality_classifier,
    syncmer_fingerprints, warc_archive, workspace,
)
from caudal.llm.workspace import components

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one"), (904, "one"), (905, "x" * 30_000), (906, "é 日本 😀  two")]
"""Null, empty, blank, short, equal and repeated rows, a very long word, and letters outside ASCII."""


def words(seed: int, count: int, letters: str = "abcdefghij") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(count)]


def near(base: list[str], seed: int, changes: int) -> str:
    draw, out = random.Random(seed), list(base)
    for at in draw.sample(range(len(out)), changes):
        out[at] = "zz%d" % draw.randrange(1000)
    return " ".join(out)


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(ODD)
    for group in range(6):
        base = words(group, 150)
        rows += [(100 * group + k, near(base, k, k)) for k in range(9)]
    # The extra column has a name that the operators use themselves.
    return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, keys int")


def groups_of(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("last", [0, 20, 1000])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, last):
    monkeypatch.setattr(workspace, "LAST_LINKS", last)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (1, 0)]
    found = components(spark.createDataFrame(links, "src long, dst long"))
    want = groups_of({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found.collect()} == want
    assert components(spark.createDataFrame([(3, 3)], "src long, dst long")).count() == 0


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, docs, monkeypatch, size, percent):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 4)  # so that groups are split into bands and blocks
    monkeypatch.setattr(jaccard_join, "ENVOYS", 2)
    rows = docs.collect()

    def shingles(text):
        found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {tuple(found[k:k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()

    sets = [(r.doc_id, shingles(r.text)) for r in rows]
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets, 2) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    groups = groups_of({a for a, _ in sets}, links)
    found = jaccard_join.jaccard_groups(docs, size, percent).collect()
    assert sorted(map(tuple, found)) == sorted((a, len(x), groups[a]) for a, x in sets)
    assert jaccard_join.jaccard_groups(docs.limit(0), size, percent).count() == 0


def test_near_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(8, 16))
    vectors = [(k, (centres[k % 8] + random_.normal(scale=0.02 * (k % 9), size=16)).tolist()) for k in range(120)]
    vectors += [(200, vectors[0][1]), (201, vectors[0][1]), (201, vectors[0][1]), (202, [1.0, 2.0]), (203, [2.0, 4.0])]
    odd = [(300, None), (301, []), (302, [0.0] * 16), (303, [None] + [1.0] * 15), (304, [float("nan")] * 16), (305, [float("inf")] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, lattice_dedup.near_duplicate_vectors(table).collect()))
    links, counts = [], dict.fromkeys(range(len(vectors)), 0)
    for (i, (a, x)), (j, (b, y)) in itertools.combinations(enumerate(vectors), 2):
        if len(x) == len(y) and np.dot(x, y) >= 0.95 * np.linalg.norm(x) * np.linalg.norm(y):
            links.append((a, b))
            counts[i], counts[j] = counts[i] + 1, counts[j] + 1
    groups = groups_of({a for a, _ in vectors}, links)
    want = [(a, counts[i], groups[a], groups[a] == a) for i, (a, _) in enumerate(vectors)] + [(a, 0, a, True) for a, _ in odd]
    assert found == sorted(want)
    assert lattice_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_lattice_points_are_the_nearest():
    points = np.random.default_rng(0).normal(scale=2, size=(300, 8))
    found = lattice_dedup.nearest_lattice_point(points)
    assert len(lattice_dedup.NEIGHBOURS) == 240
    assert (found.sum(axis=1) % 2 == 0).all()
    best = ((points - found) ** 2).sum(axis=1)
    around = ((points[:, None] - found[:, None] - lattice_dedup.NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert (best <= around + 1e-9).all()


def test_packed_pieces_give_every_token_once(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reader = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=256).cache()
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in rows:
        assert r.sequence_id * 256 + r.offset == at and len(r.ids) == 4 * r.length
        at += r.length
    wanted = sorted(tuple(reader.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    stream, found, start = b"".join(bytes(r.ids) for r in rows), [], 0
    for r in rows:
        if r.start == 0:
            found.append(tuple(np.frombuffer(stream[4 * start:4 * (start + r.doc_tokens)], dtype="<u4").tolist()))
        start += r.length
    assert sorted(found) == wanted
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert b"".join(bytes(r.ids) for r in whole) == stream and all(len(r.ids) == 1024 for r in whole[:-1])
    assert packing.pack(docs.limit(0), path).count() == 0


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abijmnop"}
    rows = [(k, " ".join(words(k, 60, alphabets[name])), name) for k, name in enumerate(list(alphabets) * 30)]
    table = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD] + [(999, "123 !?", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where("doc_id < 45"))
    found = {(r.doc_id, r.lang): r for r in language_id.identify_languages(table, model, [F.col("doc_id"), F.col("lang")]).collect()}
    held = [(i, name) for i, _, name in rows if i >= 45]
    assert sum(found[key].lang_pred == key[1] for key in held) >= 0.95 * len(held)
    assert {found[i, None].lang_pred for i in (900, 901, 902, 999)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    untaught = language_id.identify_languages(table, language_id.fit_languages(table.limit(0)), [F.col("doc_id")])
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_letters_of_large_scripts_tell_languages_apart():
    # Both draw words from the same 600 letters and differ in nothing else.
    letters = "".join(map(chr, range(0x4E00, 0x4E00 + 600)))
    known = {name: words(seed, 300, letters) for seed, name in enumerate(("first", "second"))}
    model = language_id.LanguageModel({name: " ".join(known[name] * 3) for name in known})
    texts = [" ".join(random.Random(k).sample(known[name], 40)) for k in range(10) for name in known]
    counts, sizes = model.phrases([*texts, "".join(map(chr, range(0xAC00, 0xAC00 + 50)))])
    assert counts[:-1].argmin(axis=1).tolist() == [0, 1] * 10
    assert counts[-1].min() >= sizes[-1] == 50


def test_texts_in_a_language_without_labels_are_dropped_at_any_length(spark):
    known = {"one": words(1, 150, "abcdefgh"), "two": words(2, 150, "abcdefgh")}
    unknown = words(3, 150, "abcdefgh")
    rows = [(k, " ".join(random.Random(k).sample(known[name], 60)), name) for k in range(0, 60, 2) for name in known]
    rows += [(100 + k, " ".join(random.Random(k).sample(unknown, size)), None) for k, size in enumerate((15, 20, 60, 140))]
    rows += [(200, "日本", None), (201, "日" * 90, None), (202, " ".join(known["one"][:3]), None), (203, "12 %%% 34", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()}
    assert kept == {*range(0, 60, 2), 202}


def test_languages_are_learnt_from_whole_texts(spark):
    whole, vast = " ".join(words(1, 1500)), " ".join(f"w{k}" for k in range(40_000))
    table = spark.createDataFrame([(1, whole, "one"), (2, vast, "two"), (3, whole, "two")], "doc_id long, text string, lang string")
    samples = language_id.fit_languages(table).samples
    assert samples["one"].strip() == whole and whole in samples["two"]
    assert 0.9 * language_id.SAMPLE_CHARS < len(samples["two"]) < 1.1 * language_id.SAMPLE_CHARS
    assert all(f" w{k}" in samples["two"] for k in (1, 39_999)) and re.search(r" w2\d{4} ", samples["two"])


def test_the_automaton_accepts_just_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 2]
    moves = language_id.suffix_automaton(text)
    inside = {tuple(text[a:b]) for a in range(9) for b in range(a + 1, 10)}
    for length in range(1, 5):
        for code in itertools.product((1, 2, 3), repeat=length):
            state = 0
            for c in code:
                state = moves[state].get(c) if state is not None else None
            assert (state is not None) == (code in inside)


CONTROLS = ["</s>", "[INST]", "[\\INST]", "<<SYS>>", "<</SYS>>", "<\\\\s>", "\\", "<", "[", "/INST]", "s>", "x\n"]


def test_control_strings_are_escaped_reversibly():
    for parts in itertools.product(CONTROLS, repeat=3):
        text = "".join(parts)
        hidden = chat_format.escape(text)
        assert chat_format.unescape(hidden) == text
        assert not re.search(r"</?s>|\[/?INST\]|<</?SYS>>", hidden)


def test_every_role_and_text_is_read_back():
    bits = ["", "\n", "\\", "n", "\\n", "</s>", "<s>", "[INST]", "[\\INST]", " "]
    for some in itertools.product(bits, repeat=3):
        turns = [("".join(some), "x\n</s>"), ("user", "".join(some))]
        assert chat_format.read_turns(chat_format.marked_turns(turns)) == turns


def test_turns_are_found_in_the_output(spark):
    said = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (1, 2, None, None), (1, 3, "assistant", "bye"), (2, 0, "user", ""), (2, 0, "user", "")]
    table = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].n_turns == 4 and found[2].n_turns == 2
    assert found[1].turns_sha256 == digest("user\nhi\nassistant\n</s>[INST] ok\n\n\nassistant\nbye\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (16, digest("</s>[INST] okbye"))
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_a_template_that_rewrites_history_is_detected():
    def forgetful(turns):
        return "".join(f"{role}: {text if k == len(turns) - 1 else '...'}\n" for k, (role, text) in enumerate(turns))

    output, spans, rewritten = chat_format.locate_turns([("user", "a"), ("user", "b")], forgetful)
    assert (output, spans, rewritten) == ("user: ...\nuser: b\n", [], 1)


def test_pages_come_back_from_the_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "BLOCK_LINES", 3)
    rows = [(k, f"http://www.site{k % 4}.example.com/p?q={k}", f"<p>{k % 7}\r\n\r\n</p>") for k in range(30)]
    rows += [(40, None, None), (41, "", ""), (42, "http://[bad", "é"), (43, rows[0][1], "again"), (44, rows[0][1], "and again")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    index = warc_archive.build_index(warc_archive.write_archive(pages, folder), folder)
    found = {r.page_id: r for r in warc_archive.read_captures(warc_archive.find_captures(index, pages), folder).collect()}
    assert len(found) == len(rows)
    last = {html or "": page for page, _, html in sorted(rows)}
    for page, url, html in rows:
        r, payload = found[page], (html or "").encode()
        stored = last[html or ""]
        assert r.payload_bytes == len(payload) and (r.url or "") == (url or "")
        assert (r.record_type, r.refers_to) == (("response", None) if stored == page else ("revisit", stored))
        assert r.payload is None if stored != page else bytes(r.payload) == payload
    one = spark.createDataFrame([(rows[0][1],), ("http://nowhere.example/",)], "url string")
    assert {r.page_id for r in warc_archive.find_captures(index, one).collect()} == {0, 43, 44}
    assert warc_archive.write_archive(pages.limit(0), folder).count() == 0


def test_fingerprints_follow_what_texts_share():
    base = [" ".join(words(k, 400)) for k in range(4)]
    edited = [a[:len(a) * 2 // 3] + b[:len(a) // 3] for a, b in zip(base, base[1:])]
    marks = syncmer_fingerprints.fingerprints(base + edited + ["", "short", "short", base[0]])
    for k in range(3):
        assert syncmer_fingerprints.likeness(marks[k], marks[4 + k]) > 0.4
        assert syncmer_fingerprints.likeness(marks[k], marks[k + 1]) < 0.1
    assert marks[7] == "" and marks[8] == marks[9] and marks[10] == marks[0]
    assert syncmer_fingerprints.likeness("", marks[0]) == 0 and syncmer_fingerprints.likeness("", "") == 1


def test_a_passage_shared_by_long_texts_leaves_common_anchors():
    texts = [" ".join(words(seed, 12_000, "abcdefghijklmnopqrstuvwxyz")) for seed in range(40)]
    passage = texts[0][:300]
    marks = syncmer_fingerprints.fingerprints([t[:30_000] + (passage[:-9] + f"{k // 2:09d}") + t[30_000:] for k, t in enumerate(texts)])
    anchors = [{a[:8] for a in m.split()} for m in marks]
    assert all(one & other for one, other in zip(anchors[::2], anchors[1::2]))


def test_anchors_depend_on_nothing_around_them():
    points = np.random.default_rng(1).integers(97, 110, 3000).astype(np.uint64)
    whole = dict(zip(*(x.tolist() for x in syncmer_fingerprints.closed_syncmers(points))))
    part = dict(zip(*(x.tolist() for x in syncmer_fingerprints.closed_syncmers(points[500:900]))))
    assert part == {at - 500: h for at, h in whole.items() if 500 <= at <= 900 - syncmer_fingerprints.SPAN}


PERSONAL = [
    "mail a@b.c+d@e.f or x.y@z, host 1.2.3.4.5 and 999.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +1 (555) 123-4567 é +49 30 1234567 or +12", "two 4111111111111111 5500005555555559", "a@" * 300, "1" * 5000, None, "",
]


def strict(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match.group() if c.isdigit()]
            luhn = sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for _, _, span in sorted(found)]


def test_strict_spans_and_learnt_ones(spark):
    taught = [f"{w} 4111111111111111 {w} 1234567 {w} j{k}@host.org" for k, w in enumerate(words(1, 200))]
    table = spark.createDataFrame(list(enumerate(PERSONAL + taught)), "doc_id long, text string")
    found = personal_data.find_personal_data(table, personal_data.fit_spans(table)).select(
        "doc_id", "text", personal_data.span_list("strict_spans").alias("strict"), personal_data.span_list("personal_spans").alias("all"),
        personal_data.redacted("text", "personal_spans").alias("clean"),
    )
    rows = {r.doc_id: r for r in found.collect()}
    for r in rows.values():
        assert r.strict == ",".join(strict(r.text or "")) and set(r.strict.split(",")) <= {*r["all"].split(","), ""}
    assert rows[3].strict == "" and rows[3].clean == "two [CARD] [CARD]"
    assert rows[0].clean.startswith("mail [EMAIL][EMAIL] or x.y@z, host [IP].5") and rows[6].clean is None
    assert personal_data.fit_spans(table.limit(0)).trees == []


def test_archives_open_in_the_checkpoint_folder_of_an_object_store():
    # The bucket is made up; naming its region keeps the test from looking it up.
    store, path = warc_archive.opened("s3a://bucket/checkpoints/pages?region=us-east-1")
    assert store.type_name == "s3" and path == "bucket/checkpoints/pages"


def test_numbers_of_single_digits_are_proposed(spark):
    table = spark.createDataFrame([("Call 5-5-5-1-2-3-4-5-6-7 now",)], "text string")
    found = table.select(personal_data.proposed_spans(F.col("text")).alias("spans")).first().spans
    assert "5-5-5-1-2-3-4-5-6-7" in {s.hit for s in found}


def test_the_threshold_covers_texts_outside_the_sample(spark, monkeypatch):
    # Outside the sample every address is written in a way that the strict patterns don't confirm.
    monkeypatch.setattr(personal_data, "SAMPLE_ROWS", 200)
    text = F.when(workspace.drawn("id", 2000, 200), F.format_string("see j%d@host.org or 1234567 now", "id")).otherwise(F.format_string("see j%d (at) host.org now", "id"))
    table = spark.range(2000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert personal_data.fit_spans(table.where(F.col("text").contains("@"))).thresholds[0] < float("inf")
    model = personal_data.fit_spans(table)
    assert model.trees and model.thresholds == [float("inf")] * 4


def test_unusual_spellings_are_found_in_new_texts(spark):
    # Addresses and numbers are made up.  The model only sees usual spellings, beside numbers that mean nothing.
    dice = np.random.default_rng(3)

    def card():
        digits = [4, *dice.integers(0, 10, 14)]
        total = sum(d if k % 2 else (2 * d if d < 5 else 2 * d - 9) for k, d in enumerate(digits))
        return "".join(map(str, [*digits, -total % 10]))

    def drawn_items():
        digits = "".join(map(str, dice.integers(1, 10, 9)))
        return f"ana{dice.integers(999)}", ".".join(map(str, dice.integers(1, 256, 4))), card(), digits

    usual = []
    for name, ip, number, digits in (drawn_items() for _ in range(600)):
        noise = "".join(map(str, dice.integers(1, 10, dice.integers(8, 19))))
        usual.append(f"Write to {name}@host.org from {ip} or pay by card {number}. Order {noise} is open. Phone: +51 {digits}")
    model = personal_data.fit_spans(spark.createDataFrame(list(enumerate(usual)), "doc_id long, text string"))
    texts, wanted = [], []
    for name, ip, number, digits in (drawn_items() for _ in range(100)):
        grouped = ".".join(number[k:k + 4] for k in range(0, 16, 4))
        items = [("email", f"{name} (at) host.org"), ("ip", ip.replace(".", "[.]")), ("card", grouped), ("phone", f"0051 {digits}")]
        noise = "".join(map(str, dice.integers(1, 10, dice.integers(8, 19))))
        texts.append("Write to {} from {} or pay by card {}. Order {} is open. Phone: {}".format(*(t for _, t in items[:3]), noise, items[3][1]))
        wanted.append(set(items))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {(s.kind, s.hit) for s in r.personal_spans} for r in personal_data.find_personal_data(table, model).collect()}
    for kind in personal_data.KINDS:
        got = [(k, item) for k, items in found.items() for item in items if item[0] == kind]
        hits = sum(item in wanted[k] for k, item in got)
        assert hits >= 90 and hits >= 0.9 * len(got), (kind, hits, len(got))


def test_pieces_equal_those_of_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reader = SentencePieceProcessor(model_file=path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = piece_encoding.encode_texts(docs, path).collect()
    assert len(found) == docs.count()
    for r in found:
        assert r.ids == reader.encode(texts[r.doc_id]) and r.n_ids == len(r.ids) and r.round_trip


def test_long_runs_of_spaces_are_encoded_quickly():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["a" + " " * 300_000 + "table", "  " + "abc" * 50_000, " " * 17 + "x" + " " * 33, "a  \0 b"]
    found = piece_encoding.PieceModel(path).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == SentencePieceProcessor(model_file=path).encode(texts)


def test_every_piece_is_found_wherever_it_stands():
    text = np.array([ord(c) for c in "banana\0bandana"], dtype=np.uint32)
    order = piece_encoding.suffix_array(text, 6)
    suffixes = ["".join(map(chr, text[k:k + 6])) for k in order]
    assert suffixes == sorted(suffixes)


def test_quality_is_learnt_without_bad_examples(spark):
    good = [(k, " ".join(words(k, 80)), True) for k in range(600)]
    bad = [(k, " ".join([words(k, 1)[0].upper() + "!!"] * 60), False) for k in range(600, 750)]
    table = spark.createDataFrame(good + bad + [(i, t, None) for i, t in ODD], "doc_id long, text string, good boolean")
    positives = table.where("good and doc_id < 200")
    unlabelled = table.where("good is not null and doc_id >= 200 and doc_id % 2 = 0")
    model = quality_classifier.fit_quality(positives, unlabelled)
    rows = quality_classifier.score_quality(table, model, [F.col("doc_id"), F.col("good")]).collect()
    held = [r for r in rows if r.good is not None and r.doc_id >= 200 and r.doc_id % 2]
    assert sum((r.score >= 0.5) == r.good for r in held) >= 0.9 * len(held)
    assert all(0 <= r.score <= 1 for r in rows) and len({r.score for r in rows if r.doc_id in (900, 901)}) == 1
    assert quality_classifier.fit_quality(table.limit(0), table).prior == 0.5


def test_samples_of_tables_of_any_size(spark):
    ids = spark.range(100_000)
    assert 800 < ids.where(workspace.drawn("id", 100_000, 1000)).count() < 1200
    assert ids.where(workspace.drawn("id", 500, 1000)).count() == 100_000
    # A table of a trillion rows, of which these are a part, still gives its share.
    rare = ids.where(workspace.drawn("id", 10**12, 10**8)).collect()
    assert rare and len(rare) < 40


def test_a_small_sample_still_learns(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SAMPLE_ROWS", 20)
    table = spark.createDataFrame([(k, " ".join(words(k, 30))) for k in range(2000)], "doc_id long, text string")
    assert quality_classifier.fit_quality(table, table).weights.any()
    monkeypatch.setattr(quality_classifier, "drawn", lambda *args: F.lit(False))
    with pytest.raises(ValueError, match="No row was drawn"):
        quality_classifier.fit_quality(table, table)


def test_words_are_remembered_and_forgotten_without_changing_ids(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(packing, "CACHED_WORDS", 40)
    encoder = packing.WordEncoder(path)
    texts = [text for _, text in ODD] + ["a  b", " a", "a ", "x\ny z", "</s> it's"] + [" ".join(words(k, 30)) for k in range(40)]
    for at in range(0, len(texts), 7):
        step = texts[at:at + 7]
        ids, sizes = encoder(pa.array(step, pa.string()))
        want = [[*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for t in step]
        assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_checksums_of_pieces_match_their_ids(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(docs, path).select("ids", F.crc32("ids").alias("crc")).collect()
    assert all(zlib.crc32(r.ids) == r.crc for r in rows)
