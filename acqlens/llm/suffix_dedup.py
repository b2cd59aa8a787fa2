"""Remove text that already occurs in an earlier document, down to repeats of ``window`` bytes.

A window is any run of that many bytes.  Suffixes are sorted only as deep as a
window and only where repeats are possible:

1. Every window is named by a content-defined key: the smallest hash among the
   short byte strings in it.  Equal windows have equal keys, and neighbouring
   windows mostly share theirs, so a text has one key for some 18 bytes.
2. Keys are compared across documents; those of a single document cannot repeat.
3. Stretches of text under shared keys are dealt out by key.  Each task sorts
   the suffixes of its stretches by bucket-pointer refinement: buckets of equal
   8-byte strings are split by the buckets of later offsets, again and again,
   until a bucket holds equal windows.  A window is removed if its bucket has a smaller document.

A common phrase shorter than a window can give very many different stretches one key.
The windows of such stretches are dealt out one by one, by a hash of all their bytes.

What a batch of documents can settle itself, it does before anything is
shuffled: a frequent passage leaves each batch once, however many documents share it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table

#: Length of the strings hashed for keys; shorter ones give fewer keys that are shared by chance more often.
KEY_BYTES = 16
#: Bytes of text handled at a time.
RUN_BYTES = 2_000_000
#: Bytes of the corpus whose keys meet in one bucket, and of those whose shared stretches do.
KEY_BUCKET, STRETCH_BUCKET = 32_000_000, 4_000_000
#: Text packs better with entropy coding than with the codec that shuffles use by default.
CODEC = "zstd"
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]


def eight_bytes(data: bytes) -> np.ndarray:
    """The 8-byte string at every offset, as numbers."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, 0, (1,))


def stretches(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, text number, first window, number of windows) of every run of windows with one key."""
    lengths = np.array([len(t) for t in texts], np.int64)
    data = b"".join(texts)
    if len(data) < window:
        return np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3
    words = eight_bytes(data)
    n = len(data) - KEY_BYTES + 1
    h = (words[:n] * _ODD[0]) ^ (words[KEY_BYTES - 8 : KEY_BYTES - 8 + n] * _ODD[1])
    h ^= h >> np.uint64(32)
    h *= _ODD[2]
    h ^= h >> np.uint64(29)
    strings, span = window - KEY_BYTES + 1, 1
    while 2 * span <= strings:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    if span < strings:
        h = np.minimum(h[: len(h) - (strings - span)], h[strings - span :])
    starts = lengths.cumsum() - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = owner[: len(h)] == owner[window - 1 :]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1 : len(h)] != owner[: len(h) - 1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(h)))
    real = inside[first]
    first, count = first[real], count[real]
    return h[first], owner[first], first - starts[owner[first]], count


def _runs(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first, texts) of runs of about RUN_BYTES."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= RUN_BYTES or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def _batch_stretches(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    parts = [(k, owner + first, start, count) for first, run in _runs(texts) for k, owner, start, count in [stretches(run, window)]]
    return tuple(map(np.concatenate, zip(*parts))) if parts else stretches([], window)


def _split(order_by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(value, positions) of every distinct value, positions ascending."""
    order = np.argsort(order_by, kind="stable")
    values = order_by[order]
    cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else []
    for a, b in zip(cuts, [*cuts[1:], len(values)]):
        yield int(values[a]), order[a:b]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


SHORT = np.uint64(0xFFFFFFFF)
KEYS = "bucket long, docs binary, keys binary"


def shared_keys(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """(doc_id, key): the lower 32 bits of every key that a document shares with others, or seems to.

    A bucket and 32 bits take a key's place.  Two keys may coincide there, which costs a needless comparison later and misses nothing.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            keys, owner, _, _ = _batch_stretches([t or b"" for t in batch.column(1).to_pylist()], window)
            order = np.lexsort((ids[owner], keys))
            keys, doc = keys[order], ids[owner][order]
            new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
            group = new.cumsum() - 1
            first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(keys)) - 1
            several = doc[first] != doc[last] if len(first) else np.zeros(0, bool)
            rows = []
            # Shared within the batch: settled here, and other batches only learn that the key occurs (document -1).
            known = several[group]
            settled = (keys[known] & SHORT).astype("<u4")
            for doc_id, at in _split(doc[known]):
                rows.append((doc_id % buckets, np.array([doc_id], "<i8").tobytes(), b"!" + settled[at].tobytes()))
            single, owners = keys[first], np.where(several, -1, doc[first])
            for bucket, at in _split(_bucket(single, buckets)):
                rows.append((bucket, owners[at].astype("<i8").tobytes(), (single[at] & SHORT).astype("<u4").tobytes()))
            yield _record(rows, [pa.int64(), pa.binary(), pa.binary()], KEYS)

    def compare(table: pa.Table) -> pa.Table:
        done, doc, key = [], [np.empty(0, "<i8")], [np.empty(0, "<u4")]
        for docs_, keys_ in zip(table["docs"].to_pylist(), table["keys"].to_pylist()):
            if len(keys_) % 4:  # settled before
                settled = np.frombuffer(keys_, "<u4", offset=1)
                done.append((np.repeat(np.frombuffer(docs_, "<i8"), len(settled)), settled))
            else:
                doc.append(np.frombuffer(docs_, "<i8"))
                key.append(np.frombuffer(keys_, "<u4"))
        doc, key = np.concatenate(doc), np.concatenate(key)
        order = np.argsort(key, kind="stable")
        doc, key = doc[order], key[order]
        same = key[1:] == key[:-1]
        repeated = (np.append(same, False) | np.append(False, same))[: len(key)] & (doc >= 0)
        doc, key = doc[repeated], key[repeated]
        by_doc = np.argsort(doc, kind="stable")
        doc, key = map(np.concatenate, zip((doc[by_doc], key[by_doc]), *done))
        return pa.table({"doc_id": doc, "key": key.view("<i4")})

    return docs.mapInArrow(send, KEYS).groupBy("bucket").applyInArrow(compare, "doc_id long, key int")


def _record(rows: list[tuple], types: list[pa.DataType], schema: str) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in schema.split(", ")])


def repeated_windows(data: bytes, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(positions in ``first``, bucket numbers) of the offsets whose windows occur again; equal numbers mean equal windows.

    Buckets of equal 8-byte strings are numbered once.  A window starts in the bucket of
    its first 8 bytes, and is refined by the buckets at later offsets until all its bytes are
    covered.  Windows alone in their bucket are settled and leave the work.
    """
    _, strings = np.unique(eight_bytes(data), return_inverse=True)
    kinds = int(strings.max()) + 1
    active, bucket = np.arange(len(first)), strings[first]
    for offset in [*range(8, window - 8, 8), window - 8]:
        _, bucket, size = np.unique(bucket * kinds + strings[first[active] + offset], return_inverse=True, return_counts=True)
        several = size[bucket] > 1
        active, bucket = active[several], bucket[several]
    return active, bucket


def crowded_keys(docs: DataFrame, window: int, limit: int) -> np.ndarray:
    """Keys whose stretches hold more than ``limit`` bytes in all, as estimated from an even part of the documents."""
    part = max(1, limit // (1000 * window))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _, _, count = _batch_stretches(batch.column(0).to_pylist(), window)
            keys, at = np.unique(keys, return_inverse=True)
            size = np.bincount(at, count + window - 1, len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view("<i8")), pa.array(size)], ["key", "size"])

    some = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(part)) == 0).select("text")
    totals = some.mapInArrow(sizes, "key long, size long").groupBy("key").agg(F.sum("size").alias("size"))
    return np.array([r.key for r in totals.where(F.col("size") * part > limit).collect()], "<i8").view("<u8")


def _settle(ids: np.ndarray, texts: list[bytes], owner: np.ndarray, start: np.ndarray, count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(numbers of the stretches still to be compared, of those that repeat one in a smaller document of the batch)."""
    order = np.argsort(ids[owner], kind="stable")
    least: dict[bytes, int] = {}
    kept, settled = [], []
    for i, o, a, n in zip(order.tolist(), owner[order].tolist(), start[order].tolist(), count[order].tolist()):
        # The same stretch in a smaller document of this batch: all of it is a repeat.
        smaller = least.setdefault(texts[o][a : a + n + window - 1], o)
        if ids[smaller] < ids[o]:
            settled.append(i)
        elif smaller == o:
            kept.append(i)
    kept, settled = np.array(kept, np.int64), np.array(settled, np.int64)
    # Copies within one document that are no repeat of a smaller one need their own entry.
    own = np.setdiff1d(order, np.concatenate((kept, settled)))
    return np.concatenate((kept, own)), settled


def _single_windows(texts: list[bytes], owner: np.ndarray, start: np.ndarray, count: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(key, owner, start, count) of every window of the stretches, each a stretch of its own with a hash of all its bytes as key."""
    start = np.repeat(start - (count.cumsum() - count), count) + np.arange(count.sum())
    owner = np.repeat(owner, count)
    keys = [hashlib.blake2b(texts[o][a : a + window], digest_size=8).digest() for o, a in zip(owner.tolist(), start.tolist())]
    return np.frombuffer(b"".join(keys), "<u8"), owner, start, np.ones(len(start), np.int64)


STRETCHES = "bucket long, docs binary, starts binary, counts binary, data binary"
SPANS = "doc_id long, tag long, start long, stop long"


def repeated_spans(docs: DataFrame, window: int, buckets: int, crowded: np.ndarray) -> DataFrame:
    """(doc_id, tag, start, stop) of byte ranges that also occur in a smaller document; ranges may overlap.

    ``docs`` has doc_id, tag (a hash of the text, which tells apart texts under one id), text and
    shared (the keys that :func:`shared_keys` found).  ``crowded`` has the keys whose windows are dealt out one by one.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            texts = batch.column(2).to_pylist()
            keys, owner, start, count = _batch_stretches(texts, window)
            of_text = np.repeat(np.arange(len(texts), dtype=np.uint64), batch.column(3).value_lengths().to_numpy())
            shared = batch.column(3).flatten().to_numpy().view("<u4") | (of_text << np.uint64(32))
            wanted = np.isin((keys & SHORT) | (owner.astype(np.uint64) << np.uint64(32)), shared)
            keys, owner, start, count = keys[wanted], owner[wanted], start[wanted], count[wanted]
            kept, settled = _settle(ids, texts, owner, start, count, window)
            many = np.isin(keys[kept], crowded)
            if many.any():
                single = _single_windows(texts, *(c[kept[many]] for c in (owner, start, count)), window)
                open_, repeats = _settle(ids, texts, *single[1:], window)
                kept, settled = np.append(kept[~many], open_ + len(keys)), np.append(settled, repeats + len(keys))
                keys, owner, start, count = map(np.append, (keys, owner, start, count), single)
            rows = []
            for some, is_settled in ((kept, False), (settled, True)):
                for bucket, at in _split(_bucket(keys[some], buckets) if not is_settled else owner[some] % buckets):
                    at = some[at]
                    who = np.stack([ids[owner[at]], tags[owner[at]]], axis=1).astype("<i8").tobytes()
                    data = None if is_settled else b"".join(texts[o][a : a + n + window - 1] for o, a, n in zip(owner[at], start[at], count[at]))
                    data = data and pa.compress(data, CODEC, asbytes=True)
                    rows.append((bucket, who, start[at].astype("<u4").tobytes(), count[at].astype("<u4").tobytes(), data))
            yield _record(rows, [pa.int64(), *[pa.binary()] * 4], STRETCHES)

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        open_, done = [i for i, d in enumerate(rows["data"]) if d is not None], [i for i, d in enumerate(rows["data"]) if d is None]

        def read(which: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            who, starts, counts = (b"".join(rows[c][i] for i in which) for c in ("docs", "starts", "counts"))
            return np.frombuffer(who, "<i8").reshape(-1, 2), np.frombuffer(starts, "<u4").astype(np.int64), np.frombuffer(counts, "<u4").astype(np.int64)

        who, start, count = read(done)
        found = [np.column_stack([who, start, start + count + window - 1])]
        who, start, count = read(open_)
        if len(who):
            length = count + window - 1
            stretch = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(stretch)) - np.repeat(count.cumsum() - count, count)
            first = (length.cumsum() - length)[stretch] + offset
            sizes = [int((np.frombuffer(rows["counts"][i], "<u4") + np.uint32(window - 1)).sum()) for i in open_]
            data = b"".join(pa.decompress(rows["data"][i], size, CODEC, asbytes=True) for i, size in zip(open_, sizes))
            again, bucket = repeated_windows(data, first, window)
            doc = who[stretch[again], 0]
            least = np.full(int(bucket.max(initial=-1)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, bucket, doc)
            hit = np.zeros(len(stretch), bool)
            hit[again] = doc > least[bucket]
            begins = hit & ~np.append(False, hit[:-1] & (stretch[1:] == stretch[:-1]))
            ends = hit & ~np.append(hit[1:] & (stretch[1:] == stretch[:-1]), False)
            a, b = np.flatnonzero(begins), np.flatnonzero(ends)
            found.append(np.column_stack([who[stretch[a]], start[stretch[a]] + offset[a], start[stretch[b]] + offset[b] + window]))
        return pa.table(list(np.concatenate(found).T), names=[f.split()[0] for f in SPANS.split(", ")])

    return docs.mapInArrow(send, STRETCHES).groupBy("bucket").applyInArrow(compare, SPANS)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal ranges that overlapping or touching ranges cover."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every row of ``docs`` (doc_id long, text, ...) without the bytes that repeat a document with a smaller doc_id.

    A byte goes if it lies in a run of ``window`` bytes that also starts in
    such a document, as it was given.  Returns doc_id, n_bytes, n_removed,
    spans (maximal removed ranges, in bytes) and kept (the remaining bytes; NULL
    where nothing was removed, and kept_sha256 has their hash in any case).
    Texts are compared as UTF-8, NULL as empty.  Rows
    without a doc_id neither lose text nor make others lose it, and rows that share a doc_id do not affect each other.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", text.alias("text"))
    facts = cut(rows.select("doc_id", F.xxhash64("text").alias("tag"), F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")))
    total = facts.agg(F.sum("n_bytes")).first()[0] or 0
    # Equal texts: all but the first are repeats from end to end, and need no search.
    firsts = facts.where("doc_id is not null").groupBy("sha").agg(F.min("doc_id").alias("first_id"))
    facts = facts.join(firsts, "sha", "left").withColumn("copy", F.expr(f"coalesce(doc_id > first_id, false) and n_bytes >= {window}"))
    alone = facts.where(f"doc_id is not null and not copy and n_bytes >= {window}").select("doc_id").distinct()

    named = rows.where(f"doc_id is not null and octet_length(text) >= {window}")
    keys = shared_keys(named, window, total // KEY_BUCKET + 1).groupBy("doc_id").agg(F.collect_list("key").alias("shared"))
    searched = named.join(keys.join(alone, "doc_id", "left_semi"), "doc_id").select("doc_id", F.xxhash64("text").alias("tag"), "text", "shared")
    # A key can only be too large for a bucket if the corpus is.
    crowded = crowded_keys(named, window, STRETCH_BUCKET) if total > STRETCH_BUCKET else np.empty(0, "<u8")
    spans = repeated_spans(searched, window, total // STRETCH_BUCKET + 1, crowded)
    merged = spans.groupBy("doc_id", "tag").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, tag, data, found, own in zip(*(c.to_pylist() for c in batch.columns)):
                if not own:  # found in another text of the same doc_id
                    continue
                ranges = merge_spans([(s["start"], s["stop"]) for s in found])
                kept = b"".join(data[a:b] for a, b in zip([0, *(s[1] for s in ranges)], [*(s[0] for s in ranges), len(data)]))
                out.append((doc_id, tag, [{"start": a, "stop": b} for a, b in ranges], kept, hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary(), pa.string()]
            yield _record(out, kinds, "doc_id, tag, found, kept, kept_sha")

    # The same texts, dealt by the same key as above, so Spark shuffles them only once.
    changed = named.join(merged, "doc_id").select("doc_id", "tag", "text", "spans", (F.xxhash64("text") == F.col("tag")).alias("own"))
    changed = changed.mapInArrow(
        clean, "doc_id long, tag long, found array<struct<start: bigint, stop: bigint>>, kept binary, kept_sha string"
    )
    out = facts.join(changed.dropDuplicates(["doc_id", "tag"]), ["doc_id", "tag"], "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop")))
    none = F.array().cast("array<struct<start: bigint, stop: bigint>>")
    spans_ = F.when(F.col("copy"), whole).otherwise(F.coalesce("found", none))
    out = out.withColumn("spans", spans_)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return out.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        "spans",
        F.when(F.col("copy"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        F.when(F.col("copy"), F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha", "sha")).alias("kept_sha256"),
    )


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that every document loses to repeats of 50 bytes or more, and the hash of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
