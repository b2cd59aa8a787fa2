"""Spelling variants, conversation tries and web archives against brute-force versions.

All words, chat turns and pages are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from acqlens.llm import prefix_trie, spelling, warc

DOCS = "doc_id long, text string, n long, word string, near string"


def variants(texts, ratio=2):
    """Every pair of words compared by its edits."""
    runs = re.findall("[A-Za-zÀ-ÿ]+", " \n".join(t or "" for t in texts))
    lower = ["".join(c.lower() if c.isascii() else c for c in r) for r in runs]
    words = {w: n for w, n in Counter(lower).items() if len(w) >= 5 and n >= 3}

    def cut_once(w):
        return {w[:i] + w[i + 1 :] for i in range(len(w))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and short in cut_once(long)

    around = {w: sorted((v for v in words if near(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: vs[0] if vs and words[vs[0]] >= ratio * words[w] else None for w, vs in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(around[w]), words.get(form[w])) for w, n in words.items()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeéß", k=rng.randint(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        w, n = stem, 40
        while n and w:  # a chain of ever rarer variants
            words += [w] * n
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abcdefÀ") + w[i:], w[:i] + "g" + w[i + 1 :]])
            n //= rng.choice((2, 3))
    words += ["Ärger", "ärger", "COLOUR", "colour", "color", "color", "color"] * 3
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", " \t\n", "x" * 50_000, "a-b_c 1234567", "anagram margana " * 3]
    docs = spark.createDataFrame([(i, t, 1, "word", "near") for i, t in enumerate(texts)], DOCS).repartition(3)
    want = variants(texts)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == want
    assert any(w[2] not in (w[0], w[1]) for w in want)  # some roots are several steps away
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def trie(conversations):
    """Each node with its members, found by looking at every beginning of every conversation."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("part_nodes", [4, 10_000])
def test_prefix_trie_matches_brute_force(spark, monkeypatch, part_nodes):
    monkeypatch.setattr(prefix_trie, "CELL", 3)
    monkeypatch.setattr(prefix_trie, "IDS", 2)
    monkeypatch.setattr(prefix_trie, "MANY_CHILDREN", 2)
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "grüß dich", "no"]))
    conversations = {c: [turn() for _ in range(rng.randint(1, 4))] for c in range(20)}
    conversations |= {c: [("user", "hello")] * 12 for c in (30, 31, 132)}  # copies of one deep conversation
    conversations |= {40: [("user", "hello")] * 9 + [("user", "bye")], -7: [("user", "hi")]}
    rows = [(c, i, r or None, t or None, 1, "n") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    # The first turn of every other conversation has no number, and a row without an id belongs nowhere.
    rows = [(c, None if i == 0 and c % 2 else i, *rest) for c, i, *rest in rows] + [(None, 0, "user", "lost", 1, "n")]
    rng.shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, depth int, node string"
    turns = spark.createDataFrame(rows, schema).repartition(3)
    conversations |= {50: [], 51: []}
    silent = spark.createDataFrame([(50,), (51,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, silent, part_nodes).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(conversations)
    if part_nodes > 4:
        assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_turns_that_share_a_number_are_ordered_by_role_and_text(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "x"), (1, 0, "a", "x"), (1, None, "z", "z")]
    numbered = prefix_trie.numbered_turns(spark.createDataFrame(rows, schema)).orderBy("depth").collect()
    assert [(r.role, r.text) for r in numbered] == [("z", "z"), ("a", "x"), ("a", "x"), ("a", "y"), ("b", "x")]


PAGES = "page_id long, url string, html string, digest string, salt int, original long"


def test_archives_give_back_what_was_written(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "MANY_COPIES", 3)
    long, common = "<p>ü</p>" * 40_000, "<p>the same page everywhere</p>" * 5
    html = {9: long, 4: long, 5: common, 6: common, 7: common, 8: common, 10: "short", 11: "short", 12: None, 13: "", 14: "a\r\n\r\nb" * 30, None: common}
    urls = {4: "https://example.org/a b\r\nWARC-Type: revisit", 5: None}
    rows = [(i, urls.get(i, f"https://example.org/{i}"), h, "d", 1, 2) for i, h in html.items()]
    rows.append((14, "https://example.org/14", html[14], "d", 1, 2))  # a repeated row
    pages = spark.createDataFrame(rows, PAGES).repartition(4)
    index = warc.write_archives(pages, f"{scratch_dir}/archives")
    got = warc.read_archives(index, f"{scratch_dir}/archives").collect()
    assert len(got) == len(rows) and sorted(str(r.page_id) for r in got) == sorted(str(r[0]) for r in rows)
    first = {long: 4, common: 5}
    for r in got:
        payload = (html[r.page_id] or "").encode()
        original = first.get(html[r.page_id], r.page_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = original != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", original) if revisit else ("response", None)), r.page_id
        assert r.payload == (None if revisit else payload)
    assert {r.url for r in got if r.page_id in (4, 5)} == {"https://example.org/a%20b%0D%0AWARC-Type:%20revisit", None}
    # One record alone, by its place in the index.
    (one,) = warc.read_archives(index.where("page_id = 10"), f"{scratch_dir}/archives").collect()
    assert one.payload == b"short"
    nothing = warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/none")
    assert warc.read_archives(nothing, f"{scratch_dir}/none").count() == 0


def test_bundles_are_plain_zstandard_files_of_warc_records(spark, scratch_dir, monkeypatch):
    from pathlib import Path

    from zstandard import ZstdDecompressor

    monkeypatch.setattr(warc, "FRAME_BYTES", 2_000)
    writer = warc.BundleWriter(scratch_dir)
    records = [warc.to_record(i, "u", b"x" * 700, hashlib.sha256(b"x" * 700).hexdigest(), None, False, "2024-01-01T00:00:00Z") for i in range(9)]
    places = [writer.add(r) for r in records]
    writer.close()
    assert len({frame for _, frame, _, _ in places}) > 3
    with open(Path(scratch_dir) / writer.name, "rb") as file:
        assert ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == b"".join(records)
    reader = warc.BundleReader(scratch_dir, writer.name)
    for record, (_, frame, offset, length) in zip(records, places):
        assert reader.frame(frame)[offset : offset + length] == record
    with pytest.raises(ValueError, match="damaged"):
        warc.from_record(records[0].replace(b"xxx", b"xyx", 1))
