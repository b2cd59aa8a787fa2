"""Near-duplicate groups by SimHash fingerprints within a small Hamming distance.

Fingerprints are searched by the general pigeonhole principle: cut the 64 bits
into parts and give each part a threshold t (-1 leaves it out).  If the sum of
t + 1 exceeds the allowed distance, two fingerprints within that distance
agree on at least one part up to its threshold.  Bits that go together share a
part, and dynamic programming chooses the thresholds with the least estimated
work.  Every probe that meets another is verified on all 64 bits, so the choice
affects the cost and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import cut, read_table
from .components import components

BITS = 64
#: Cost of sending one probe through a shuffle, in comparisons of two fingerprints.
PROBE_COST = 20


def simhash(text: bytes, shingle: int) -> int:
    """Bits set in over half of the XXH64 values (seed 42) of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1 :] if len(words) > shingle else ends[-1:]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(last), 100_000):
        spans = zip(starts[at : at + 100_000].tolist(), last[at : at + 100_000].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        set_bits += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; NULL texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(compute, "doc_id long, fingerprint long")


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, as a 64 x 64 array."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["pair", "n"])

    rows = prints.select("fingerprint").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS)
    for r in rows:
        out[r.pair] = r.n
    return out.reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Cut the bits (0 is the highest) into parts of equal size, each grown by the bit most correlated with it."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, out = set(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [min(left)]
        left.remove(part[0])
        for _ in range(round((len(left) + 1) / k) - 1):
            part.append(max(left, key=lambda b: (related[b, part].sum(), -b)))
            left.remove(part[-1])
        out.append(sorted(part))
    return out


def mask(bits: list[int]) -> int:
    """The bits (0 is the highest) as a signed 64-bit mask."""
    return int.from_bytes(sum(1 << (BITS - 1 - b) for b in bits).to_bytes(8, "big"), "big", signed=True)


def estimated_cost(part: list[int], share: np.ndarray, total: int, equal_pairs: int, most: int) -> list[float]:
    """Estimated work of a part for thresholds -1 to ``most``.

    Pairs that agree on the whole part were counted; the chance that independent bits
    differ in up to t places tells how many more pairs come with a higher threshold.
    """
    differing = np.zeros(most + 1)
    differing[0] = 1.0
    for b in part:
        p = 2 * share[b] * (1 - share[b])
        differing = differing * (1 - p) + np.concatenate(([0.0], differing[:-1])) * p
    pairs = np.cumsum(differing) / max(differing[0], 1e-300) * max(equal_pairs, total**2 / 2 * differing[0])
    probes = np.cumsum([comb(len(part), t) for t in range(most + 1)]) * float(total)
    return [0.0, *(pairs + PROBE_COST * probes)]


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds with the least total cost whose sum of t + 1 is ``distance`` + 1; costs[i][0] is that of t = -1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for units, extra in enumerate(part):
                if spent + units <= distance + 1:
                    option = (cost + extra, [*chosen, units - 1])
                    step[spent + units] = min(step.get(spent + units, option), option)
        best = step
    return best[distance + 1]


def choose_probes(prints: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """(part as a mask, bit patterns to flip when probing it), for the cheapest of several ways to cut up the bits."""
    total = prints.count()
    both = bit_counts(prints)
    share = np.diag(both) / max(total, 1)
    ways = [group_bits(both, total, parts) for parts in range(2, distance + 2)] or [[list(range(BITS))]]
    masks = sorted({mask(part) for way in ways for part in way})
    keys = F.explode(F.array(*[F.struct(F.lit(m).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for m in masks]))
    same = prints.select(keys.alias("k")).groupBy("k.part", "k.value").count()
    pairs = {r.part: int(r.pairs) for r in same.groupBy("part").agg(F.sum(F.expr("cast(count as double) * (count - 1) / 2")).alias("pairs")).collect()}
    plans = []
    for way in ways:
        costs = [estimated_cost(p, share, total, pairs.get(mask(p), 0), min(distance, len(p))) for p in way]
        plans.append((*allocate(costs, distance), way))
    _, thresholds, way = min(plans)
    flips = [[mask(list(c)) for t in range(most + 1) for c in combinations(part, t)] for part, most in zip(way, thresholds)]
    return [(mask(part), f) for part, f in zip(way, flips) if f]


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (u, v) of ``id`` whose fingerprints differ in 1 to ``distance`` bits; ``prints`` has distinct fingerprints."""
    probes = choose_probes(prints, distance)
    value = lambda m: F.col("fingerprint").bitwiseAND(F.lit(m))
    home = F.array(*[F.struct(F.lit(m).alias("part"), value(m).alias("value")) for m, _ in probes])

    def flipped(m: int, flips: list[int]) -> Column:
        return F.transform(
            F.array(*[F.lit(f) for f in flips]),
            lambda f: F.struct(F.lit(m).alias("part"), value(m).bitwiseXOR(f).alias("value")),
        )

    away = F.flatten(F.array(*[flipped(m, f) for m, f in probes]))
    a = prints.select(F.explode(home).alias("k"), F.col("id").alias("u"), F.col("fingerprint").alias("x")).select("k.*", "u", "x")
    b = prints.select(F.explode(away).alias("k"), F.col("id").alias("v"), F.col("fingerprint").alias("y")).select("k.*", "v", "y")
    near = (F.col("u") < F.col("v")) & (F.bit_count(F.col("x").bitwiseXOR(F.col("y"))) <= distance)
    return a.join(b, ["part", "value"]).where(near).select("u", "v").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text, ...).

    Fingerprints that differ in ``distance`` bits or fewer are linked, and
    component_id is the smallest doc_id reachable over links.  Texts without
    words have fingerprint 0 and link like any other.  Rows without a doc_id
    get the component of their fingerprint, NULL if no row of it has an id.
    Equal fingerprints are one node of the graph, however many documents share them.
    """
    rows = cut(fingerprints(docs, shingle))
    prints = cut(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    # A doc_id that occurs twice with different texts may stand for two fingerprints; it then links them.
    groups = components(close_pairs(prints.where("id is not null"), distance))
    named = prints.join(groups, prints.id == groups.node, "left")
    named = named.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id count as copies of one document; rows without one cannot be told apart and stay.
    """
    found = near_duplicates(docs, shingle=3, distance=3)
    gone = found.where("component_id is not null and not doc_id <=> component_id")
    ids = gone.where("doc_id is not null").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    kept = docs.where("doc_id is not null").join(ids, "doc_id", "left_anti").select("*", first.alias("_copy"))
    return kept.where("_copy = 1").select(docs.columns).union(docs.where("doc_id is null"))
