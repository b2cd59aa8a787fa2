"""Deal documents into shards with a consistent-hash ring of bounded loads.

Each shard owns many arcs of a ring (its virtual nodes), and each document
lies on the ring at the hash of its id.  Going round the ring, a document
enters the shard that owns its arc; when that shard is full, it continues
clockwise to the next shard with room.  No shard exceeds its capacity, and
adding a shard moves only part of the documents.

Documents are first summed per cell, one of a fixed number of equal pieces of
the ring.  Only the totals per arc, as many as there are virtual nodes, reach
the driver; they decide where arcs spill over, and a join applies that to all rows.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, preceding_total, read_table

CELL_BITS = 17


def ring_arcs(shards: int, virtual_nodes: int) -> list[tuple[int, int, int]]:
    """(first cell, last cell, shard) of every arc, clockwise; together they cover the ring once."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            nodes.setdefault(int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard)
    ends = sorted(nodes)
    arcs = [(lo + 1, hi, nodes[hi]) for lo, hi in zip([-1, *ends], ends)]
    if ends[-1] < 2**CELL_BITS - 1:  # the ring closes: the last piece belongs to the first node
        arcs.append((ends[-1] + 1, 2**CELL_BITS - 1, nodes[ends[0]]))
    return arcs


def place_arcs(owners: list[int], loads: list[int], shards: int, capacity: int) -> list[tuple[int, int, int, int]]:
    """(arc, from, to, shard): which stretch of each arc's load enters which shard.

    Arcs are filled clockwise; a stretch that finds its shard full goes on to the next arc whose shard has room.
    """
    room = [capacity] * shards
    clockwise: dict[int, list[int]] = {s: [i for i, o in enumerate(owners) if o == s] for s in range(shards)}
    out = []
    for arc, load in enumerate(loads):
        start = 0
        while start < load:
            shard = owners[arc]
            if not room[shard]:
                def distance(s: int) -> int:
                    later = bisect_left(clockwise[s], arc)
                    return (clockwise[s][later % len(clockwise[s])] - arc) % len(owners)

                shard = min((s for s in range(shards) if room[s] and clockwise[s]), key=distance)
            part = min(load - start, room[shard])
            room[shard] -= part
            out.append((arc, start, start + part, shard))
            start += part
    return out


def _small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few thousand rows that the driver made."""
    fields = [field.split() for field in schema.split(", ")]
    text = json.dumps([dict(zip([name for name, _ in fields], r)) for r in rows])
    struct = ", ".join(f"{name}: {kind}" for name, kind in fields)
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{struct}>>")))


def shard(docs: DataFrame, shards: int = 40, virtual_nodes: int = 64, slack: float = 0.0005) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, size in bytes, ...) a shard and a slot in it.

    A shard takes at most (1 + ``slack``) times the mean load, give or take one
    document, so with little slack all shards are nearly equal; more slack
    moves fewer documents when shards are added.  Slots count from 0 without gaps.
    Sizes must be positive.  Rows without an id share one place on the ring.
    The columns ``shard`` and ``slot`` of the input, if any, are replaced; all others are kept.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    arcs = ring_arcs(shards, virtual_nodes)
    # The input's own columns travel as one, so that none clashes with those used here.
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"), "doc_id", "size", F.xxhash64("doc_id").alias("place"))
    rows = rows.withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int"))
    ring = _small_table(spark, [(i, a, b) for i, (a, b, _) in enumerate(arcs)], "arc int, lo int, hi int")
    # One row per cell: 2^17 in all, whatever the size of the corpus.
    ring = ring.select("arc", F.explode(F.sequence("lo", "hi")).alias("cell"))
    rows = cut(rows.join(F.broadcast(ring), "cell"))

    loads = [0] * len(arcs)
    for r in rows.groupBy("arc").agg(F.sum("size").alias("load")).collect():
        loads[r.arc] = r.load
    capacity = int(sum(loads) / shards * (1 + slack)) + 1
    stretches = place_arcs([s for *_, s in arcs], loads, shards, capacity)
    targets = _small_table(spark, stretches, "arc int, start long, stop long, shard int")

    order = ["place", "doc_id", "size"]
    rows = preceding_total(rows, ["arc"], "cell", order, F.col("size"), "at")
    middle = F.col("at") + F.col("size") / 2  # a document across a border goes where most of it lies
    inside = (middle >= F.col("start")) & (middle < F.col("stop"))
    rows = rows.join(F.broadcast(targets), "arc").where(inside)
    rows = preceding_total(rows, ["shard"], "cell", order, F.lit(1), "slot")
    return rows.select("row.*", "shard", "slot")


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in 40 shards of nearly equal bytes; size is the UTF-8 text plus a 16-byte header."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return shard(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
