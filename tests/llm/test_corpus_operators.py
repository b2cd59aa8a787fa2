"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, labels, keys and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acqlens.llm import html_text, importance, mixing, neighbours, packing, quality_rules, secrets, sharding, simhash, suffix_dedup
from acqlens.llm.common import even_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, cell string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(40)
    out = {i: prose(rng.randint(12, 90)) for i in range(60)}
    out |= {60: None, 61: "", 62: " \n\t", 63: out[3], 64: out[3], 65: f"{prose(9)} {passage} {prose(8)}", 66: f"{passage}é", 67: "ß" * 40}
    out |= {68: out[65] + "!", 69: "x" * 30_000, 70: "one two"}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns that operators might use themselves are there to be ignored.
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), -1, "cell") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_dedup_matches_brute_force(spark, docs, texts):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[a : a + 50] for a in range(len(data) - 49)]
        gone = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + 50)}
        seen.update(windows)
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(gone)), i
        if gone:
            assert bytes(got[i].kept) == bytes(b for a, b in enumerate(data) if a not in gone)
    assert suffix_dedup.remove_repeats(empty(spark)).count() == 0


def test_windows_around_a_common_phrase_are_spread(spark, monkeypatch):
    """A phrase shorter than a window, with other text around it in every document, leaves no task with all of them."""
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    phrase = "All rights reserved by the authors of this."
    texts = [f"{noise(60)}{phrase}{noise(60)}" for _ in range(400)]
    texts += [noise(9) + t[30:140] for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(suffix_dedup, "STRETCH_BUCKET", 4000)
    crowded = suffix_dedup.crowded_keys(docs.select("doc_id", F.col("text").cast("binary").alias("text")), 50, 4000)
    assert len(crowded) > 0
    data = [t.encode() for t in texts]
    keys, owner, start, count = suffix_dedup.stretches(data, 50)
    many = np.isin(keys, crowded)
    single = suffix_dedup._single_windows(data, owner[many], start[many], count[many], 50)
    sizes = np.bincount(suffix_dedup._bucket(single[0], 20))
    assert sizes.max() < 2 * sizes.mean()
    got = {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got == {i: 110 if i >= 400 else 0 for i in range(420)}


def test_near_duplicates_match_brute_force(spark, docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.simhash((t or "").encode(), 3) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in texts):
            break
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_thresholds_cover_the_distance():
    cost, chosen = simhash.allocate([[0, 1, 9, 99, 999]] * 4, 3)
    assert (cost, chosen) == (4, [0, 0, 0, 0])
    assert sum(t + 1 for t in simhash.allocate([[0, 5, 6, 7, 8], [0, 50, 60, 70, 80]], 3)[1]) == 4


def test_mix_meets_targets_and_caps(spark, docs):
    size = mixing.word_count(F.col("text"))
    rows = mixing.mix(docs, size, F.lit(1.0)).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    again = {r.doc_id: r.copies for r in mixing.mix(docs, size, F.lit(1.0)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    assert mixing.mix(empty(spark), size, F.lit(1.0)).count() == 0


def test_targets_of_tied_sources(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 10), ("d", 1000)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1, 5), 1.0, 3).collect()}
    assert targets == {"a": 980, "b": 30, "c": 30, "d": 980}


def test_shards_are_balanced_and_slots_gapless(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 10).alias("size"))
    placed = sharding.shard(rows, 8).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(placed) == 5000 and loads.max() - loads.min() <= 0.01 * loads.mean() + 200
    for _, own in placed.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_packing_round_trip(spark, docs, texts):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(tokenizer)
    pieces = packing.pack(docs, tokenizer, window=64).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == [*encoder.ids(texts[i] or ""), 2]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 64


def test_words_share_the_ids_of_their_pieces():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts with odd characters, contractions and the tokenizer's own marks.
    odd = ["", "  a  B ", "it's Don't ''s x\x01y", "<|endoftext|> <|ENDOFTEXT|> a<|b", "ÀÉ×÷ Ünï H̱ É İı ΟΔΟΣ", "日本語。x\x1dy ﬁ ª²"]
    assert encoder.encode(pa.array(odd)) == [np.array(encoder.ids(t), "<u4").tobytes() for t in odd]
    before = len(encoder.known)
    encoder.encode(pa.array(["Zebra, zebra. (ZEBRA) zebra-zebra", "zebra7zebra: Été été, (ÉTÉ)"]))
    assert len(encoder.known) - before <= 9  # two words, a digit, signs


def test_words_that_occur_once_are_not_remembered():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = np.random.default_rng(4).integers(97, 123, (5000, 12), np.uint8)
    words = [bytes(w).decode() for w in letters]  # made up for the test
    text = " ".join([*words, "common, common. common"])
    before = len(encoder.known)
    assert encoder.encode(pa.array([text])) == [np.array(encoder.ids(text), "<u4").tobytes()]
    assert "common" in encoder.known and len(encoder.known) - before <= 9


def test_best_fit_takes_the_tightest_sequence():
    rng = np.random.default_rng(8)
    lengths = np.sort(rng.integers(1, 65, 500))[::-1]
    room: list[int] = []  # plain search through all open sequences
    wasted = []
    for length in lengths.tolist():
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
        rest = (min(fits) if fits else 64) - length
        wasted.append(rest)
        room.append(rest)
    sequence, offset = packing.best_fit_decreasing(lengths, 64)
    assert (64 - offset - lengths).tolist() == wasted
    assert sequence.max() + 1 == len(room)


def test_copies_of_a_document_go_to_different_sequences(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, f"text {i} " * (i % 9 + 1)) for i in range(200)] * 3 + [(None, None)] * 3
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer, window=256).toPandas()
    assert len(pieces) == 603 and not pieces.fillna(-1).duplicated(["doc_id", "start", "sequence_id"]).any()
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_sharding_keeps_any_column(spark):
    names = ["start", "stop", "at", "place", "cell", "arc", "row", "shard"]
    rows = [(None if i % 9 == 0 else i % 50, 10 + i % 3, *[i] * len(names)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, size long, " + ", ".join(f"{n} int" for n in names))
    placed = sharding.shard(table, 4).toPandas()
    assert sorted(placed["start"]) == sorted(placed["row"]) == list(range(300))
    assert set(placed["shard"]) == {0, 1, 2, 3}
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard(table.limit(0), 4).count() == 0


def test_even_samples_are_the_smallest_hashes(spark):
    rows = spark.range(5000).select(F.xxhash64("id").alias("h"))
    expected = sorted(r.h for r in rows.collect())
    assert sorted(r.h for r in even_sample(rows, F.col("h"), 300).collect()) == expected[:300]
    assert even_sample(rows, F.col("h"), 6000).count() == 5000


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(rng.standard_normal((300, 16)))}
    vectors |= {300: None, 301: [0.0] * 16, 302: [float("nan")] * 16, 303: vectors[5], 304: vectors[5]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, "vec_id % 5 = 0", k=6, leaf_rows=64).toPandas()
    real = {i: np.array(v) for i, v in vectors.items() if i not in (300, 301, 302)}
    hits = 0
    for q in (i for i in real if i % 5 == 0):
        best = sorted((-(real[q] * v).sum(), i) for i, v in real.items() if i != q)[:6]
        own = got[got["query_id"] == q].sort_values("rank")
        assert len(own) == 6 and own["score"].is_monotonic_decreasing
        hits += len({i for _, i in best} & set(own["vec_id"]))
    assert hits >= 0.9 * 6 * sum(i % 5 == 0 for i in real)


def test_classifiers_tell_prose_from_symbols(spark):
    """Held-out accuracy: only documents with even ids are labelled, and only odd ones are counted."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60)]
    good = [(i, " ".join(rng.choices(words, k=rng.randint(30, 90)))) for i in range(400)]
    poor = [(1000 + i, " ".join(w + "$$$ ###" for w in t.split())) for i, t in good[:100]]
    docs = spark.createDataFrame([*good, *poor, (5001, None)], "doc_id long, text string")
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    for judged in (importance.resample(docs, labels), quality_rules.judge(docs, labels)):
        kept = {r.doc_id for r in judged.where("kept and doc_id % 2 = 1").collect()}
        assert len(kept & set(range(400))) >= 190 and len(kept & set(range(1000, 1100))) <= 2


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(2)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    keys = [key() for _ in range(40)]
    rows = [(i, f'some words token = "{k}" and more', "en", "s", 0) for i, k in enumerate(keys)]
    rows += [(100 + i, f"paid with card {rng.randint(10**15, 10**16 - 1)} today", "en", "s", 0) for i in range(40)]
    rows += [(200, None, "en", "s", 0), (201, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    masked = {r.doc_id: r.text for r in secrets.masked_secrets(spark, docs).collect()}
    assert len(masked) == len(rows) and all(k not in masked[i] for i, k in enumerate(keys))
    assert all(masked[r[0]] == r[1] for r in rows[40:])


def masked(spark, texts):
    """The masked texts, in order; 40 assigned and 40 harmless numbers stand beside them."""
    rng = random.Random(3)
    rows = [(i, f'token = "{rng.randbytes(20).hex()}" and more') for i in range(40)] + [(50 + i, f"card {rng.randint(10**15, 10**16)}") for i in range(40)]
    docs = spark.createDataFrame([*rows, *((i, t) for i, t in texts)], "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    return docs, secrets.masked_secrets(spark, docs)


def test_every_place_of_a_secret_counts(spark):
    key = random.Random(5).randbytes(20).hex()  # made up
    docs, out = masked(spark, [(100, f'commit {key} then token = "{key}"')])
    assert out.where("doc_id = 100").first().text == 'commit [SECRET] then token = "[SECRET]"'
    assert sorted(r.start for r in secrets.find_secrets(docs).where("doc_id = 100").collect()) == [7, 62]


def test_secrets_without_a_doc_id_are_masked(spark):
    key = random.Random(6).randbytes(20).hex()  # made up
    _, out = masked(spark, [(None, f'token = "{key}"'), (None, "nothing here")])
    assert sorted(r.text for r in out.where("doc_id is null").collect()) == ["nothing here", 'token = "[SECRET]"']


def test_secrets_of_any_shape_are_masked(spark):
    """All credentials are made up."""
    texts = {
        'password = "{}"': "hunter2abc",
        "password: {}, then": "Tr0ub4dor&3",
        "see postgres://app:{}@db.host/main": "s3cr3t!x",
        "Server=x;Password={};Database=y": "ab1c$9",
        'token = "{}"': "aKdjWqpZmNbVtRxy",
        "my_long_database_password={}": "hunter2",
        "Authorization: Bearer {}": "abc123def",
    }
    plain = "the password is required, a token of thanks, internationalization"
    _, out = masked(spark, [*((100 + i, t.format(v)) for i, (t, v) in enumerate(texts.items())), (200, plain)])
    got = {r.doc_id: r.text for r in out.where("doc_id >= 100").collect()}
    assert got == {100 + i: t.format("[SECRET]") for i, t in enumerate(texts)} | {200: plain}


def test_main_text():
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now.</div>'
        "<article><h1>Fish &amp; chips</h1><p>First  <b>bold</b>\n text.<p>Second.</p></article><section id='comments'><p>Nice!</p></section>"
        "<footer>Imprint</footer></body></html>"
    )
    assert html_text.main_text(page) == "Fish & chips\nFirst bold text.\nSecond."
    assert html_text.main_text("") == "" and html_text.main_text("<p>") == ""


def test_main_text_needs_no_article_tag():
    story = "<p>" + "A long sentence of the story. " * 5 + "</p>"
    text = ("A long sentence of the story. " * 5).strip()
    assert html_text.main_text(f"<div>{story}</div><aside><article><p>Teaser</p></article></aside>") == text
    assert text in html_text.main_text(f"<div>{story}</div><article><p>Teaser</p></article>")


def test_main_text_of_articles_follows_the_distribution_of_text():
    story = "A long sentence of a story that goes on until it has far more letters than any menu. " * 2
    text = story.strip()
    # All pages here are made up for the test.
    advert = '<p><a href="/shoes">Buy our shoes now</a></p>'
    page = f'<article><h1><a href="/1">Title</a></h1><p>{story}</p>{advert}<p>{story}</p><p>The end.</p></article>'
    assert html_text.main_text(page) == f"Title\n{text}\n{text}\nThe end."
    teaser = "<article><p>Teaser</p></article>"
    assert html_text.main_text(f"<article><h1>Title</h1><p>{story}</p></article>{teaser}") == f"Title\n{text}"
    assert html_text.main_text(f'<div class="ad">{story}</div>{teaser}') == "Teaser"


def test_extract_keeps_every_page(spark):
    rows = [(1, "u", "<p>" + "word " * 30, 5), (1, "u", "<p>" + "word " * 30, 5), (2, None, None, None), (None, "v", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    text = ("word " * 30).strip()
    expected = [(1, "u", text, 149), (1, "u", text, 149), (2, None, "", 0), (None, "v", "", 0)]
    assert sorted(map(tuple, html_text.extract(pages).collect()), key=str) == sorted(expected, key=str)
    assert html_text.extract(pages.limit(0)).count() == 0


def test_main_text_survives_what_looks_like_furniture():
    text = ("A long sentence of the story. " * 5).strip()
    for around in ('<div class="content no-sidebar">{}</div>', '<div class="has-sidebar"><article>{}</article></div>', "<form>{}</form>"):
        page = around.format(f'<nav>Home</nav><p>{text}</p><div class="ad">Buy now.</div><p>The end.</p>')
        assert html_text.main_text(f"<body>{page}<footer>Imprint</footer></body>") == f"{text}\nThe end.", around


def test_common_numbers_are_no_secrets_however_small_the_training_sample(spark):
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    harmless = [f"Card {digits(16)} was charged, see photos/{'a' * (i % 9)}/holiday_{i}.jpg and note {digits(20)}." for i in range(400)]
    keys = [f"password={''.join(rng.choices('abcdef0123456789', k=18))} is set" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(harmless + keys)), "doc_id long, text string")
    found = secrets.find_secrets(docs, sample=100).collect()
    assert {r.doc_id for r in found} == set(range(400, 460))


def test_candidates_of_a_very_long_text_keep_their_places(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh0123", k=rng.randint(3, 20))) for _ in range(9_000)]
    text = " ".join(words)
    found = secrets.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("value", "start").collect()
    assert len(found) > 2 * secrets.RUN and all(text[r.start : r.start + len(r.value)] == r.value for r in found)
