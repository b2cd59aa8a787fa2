"""A trie of conversations: which of them begin alike, and how many tokens sharing these beginnings saves.

Each distinct beginning of a conversation is a node, and its parent is the beginning one turn
shorter.  A node is known by its depth and a running sum of hashes of its turns with their
places, so a conversation of any length is numbered and hashed in many tasks at once.

Totals over subtrees come from a centroid decomposition.  A part of the tree that is too large for
one task is split at its centroid, the deepest node that holds more than half of the part's
turns.  The total below the centroid is added to every node between it and the part's top,
and the pieces are split in turn.  Sizes halve each time, so the number of rounds follows the
logarithm of the tree's size, however deep or lopsided it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.functions.plan_helpers import bounded_broadcast, heavy_keys, salted_join

from .common import cut, preceding_total

ROOT = "0-0"
#: Turns of a conversation that one task numbers, and conversation ids that are joined into one text.
CELL, IDS = 256, 10_000
#: Children from which a node's are spread over many tasks.
MANY_CHILDREN = 2_000


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with depth, a turn's place from 1, and n_turns of its conversation.

    Turns are ordered by turn, NULL first, then role and text.  NULL roles and texts become empty.
    """
    empty = F.lit("")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = rows.withColumn("cell", F.coalesce(F.floor(F.col("turn") / CELL), F.lit(-(2**62))))
    sizes = rows.groupBy("conv_id", "cell").agg(F.count("*").alias("n"))
    all_cells = Window.partitionBy("conv_id")
    earlier = all_cells.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("conv_id", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"), F.sum("n").over(all_cells).alias("n_turns"))
    place = F.row_number().over(Window.partitionBy("conv_id", "cell").orderBy("turn", "role", "text"))
    return rows.join(starts, ["conv_id", "cell"]).withColumn("depth", F.col("start") + place).drop("start")


def _turn_hash() -> Column:
    """92 bits that stand for a turn and its place; a sum of a billion of them still fits a decimal."""
    bits = 2**46
    high, low = F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth")
    return (F.pmod(high, F.lit(bits)).cast("decimal(15,0)") * F.lit(bits).cast("decimal(15,0)") + F.pmod(low, F.lit(bits))).cast("decimal(28,0)")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, depth, node, parent, n_bytes and below of every node that each conversation passes, the root included.

    ``below`` counts the turns of the conversation from this node on, and itself.
    ``conversations`` (conv_id) may name further ones that have no turn.
    """
    rows = numbered_turns(turns).withColumn("hash", _turn_hash()).withColumn("n_bytes", F.octet_length("text").cast("long")).drop("role", "text", "turn")
    rows = preceding_total(rows, ["conv_id"], "cell", ["depth"], F.col("hash"), "before")
    name = lambda depth, total: F.concat(depth.cast("string"), F.lit("-"), total.cast("decimal(38,0)").cast("string"))
    rows = rows.select(
        "conv_id",
        "depth",
        name(F.col("depth"), F.col("before") + F.col("hash")).alias("node"),
        name(F.col("depth") - 1, F.col("before")).alias("parent"),
        "n_bytes",
        (F.col("n_turns") - F.col("depth") + 1).alias("below"),
    )
    starts = turns.where("conv_id is not null").groupBy("conv_id").agg(F.count("*").alias("n"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select("conv_id", F.lit(0).alias("n"))
        starts = starts.union(others).groupBy("conv_id").agg(F.sum("n").alias("n"))
    zero = F.lit(0).cast("long")
    tops = starts.select("conv_id", zero.alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), zero.alias("n_bytes"), (F.col("n") + 1).alias("below"))
    return rows.union(tops)


def _split(live: DataFrame, large: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """The nodes of the ``large`` parts, each part split at its centroid, with the totals below it added above."""
    marked = live.join(bounded_broadcast(large), "part")
    centre = F.max_by(F.struct(F.col("node").alias("centre"), F.col("conv_id").alias("centre_conv"), F.col("depth").alias("centre_depth"), F.col("weight").alias("taken")), "depth")
    centres = cut(marked.where(2 * F.col("weight") > F.col("size")).groupBy("part", "top").agg(centre.alias("c")).select("part", "top", "c.*"))
    small = bounded_broadcast(centres)
    # The node after the centroid on a conversation's path tells under which of its children the conversation's nodes lie.
    after = paths.select("conv_id", (F.col("depth") - 1).alias("centre_depth"), F.col("parent").alias("centre"), F.col("node").alias("child"))
    placed = marked.drop("top").join(small, "part").join(after, ["conv_id", "centre_depth", "centre"], "left")
    placed = cut(placed.withColumn("child", F.when(F.col("depth") > F.col("centre_depth"), F.col("child"))))
    is_centre = F.col("node") == F.col("centre")
    totals = placed.where(is_centre | F.col("child").isNotNull()).groupBy("part").agg(*[F.sum(v).alias(f"add_{v}") for v in values])
    gains = bounded_broadcast(cut(centres.join(totals, "part").drop("part", "centre").withColumnRenamed("taken", "less")))
    on_path = (F.col("conv_id") == F.col("centre_conv")) & F.col("depth").between(F.col("top"), F.col("centre_depth"))
    above = paths.select("conv_id", "depth", "node").join(gains, on_path).select("node", "less", *[f"add_{v}" for v in values])
    rows = placed.join(above, "node", "left")
    part = F.when(is_centre, F.col("node")).otherwise(F.coalesce("child", "part"))
    weight = F.when(F.col("child").isNull(), F.col("weight") - F.coalesce("less", F.lit(0))).otherwise(F.col("weight"))
    done = [F.when(is_centre, 0).otherwise(F.col(v)).alias(v) for v in values]
    sums = [(F.col(f"sum_{v}") + F.coalesce(f"add_{v}", F.lit(0))).alias(f"sum_{v}") for v in values]
    return cut(rows.select("node", "parent", "depth", "conv_id", part.alias("part"), weight.alias("weight"), *done, *sums))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], part_nodes: int = 10_000) -> DataFrame:
    """node and, for each of ``values``, its sum over the node and all nodes below it.

    ``nodes`` are those of one tree: node, parent, depth, conv_id (a conversation that passes it), weight (turns
    in its subtree) and the values.  ``paths`` come from :func:`conversation_paths`.  Parts of up to
    ``part_nodes`` nodes are summed within a task.
    """
    live = nodes.select("node", "parent", "depth", "conv_id", F.lit(ROOT).alias("part"), "weight", *values, *[F.lit(0).cast("long").alias(f"sum_{v}") for v in values])
    small = []
    while True:
        parts = cut(live.groupBy("part").agg(F.count("*").alias("n"), F.max("weight").alias("size"), F.min("depth").alias("top")))
        large = parts.where(F.col("n") > part_nodes).drop("n")
        if large.isEmpty():
            break
        small.append(live.join(bounded_broadcast(large), "part", "left_anti").select(live.columns))
        live = _split(live, large, paths, values)
    small.append(live)
    rows = reduce(DataFrame.union, small)
    tasks = -(-nodes.count() // part_nodes) or 1
    sums = [f"sum_{v}" for v in values]

    def add_up(table: pa.Table) -> pa.Table:
        """Add every node to its parent, the deepest first, within each part."""
        data = table.to_pandas().sort_values("depth", ascending=False, kind="stable")
        parts = data["part"].to_numpy()
        up = pd.Index(data["node"]).get_indexer(data["parent"])
        up[(up >= 0) & (parts[up] != parts)] = -1
        total = data[values].to_numpy(np.int64)
        depth = data["depth"].to_numpy()
        bounds = np.flatnonzero(np.diff(depth)) + 1
        for level in np.split(np.arange(len(depth)), bounds):
            level = level[up[level] >= 0]
            np.add.at(total, up[level], total[level])
        total += data[sums].to_numpy(np.int64)
        return pa.table({"node": pa.array(data["node"], pa.string()), **{v: total[:, i] for i, v in enumerate(values)}})

    task = F.pmod(F.xxhash64("part"), F.lit(tasks))
    grouped = rows.select("node", "parent", "depth", "part", *values, *sums).groupBy(task)
    return grouped.applyInArrow(add_up, ", ".join(["node string", *[f"{v} long" for v in values]]))


def _hashes_of_ends(paths: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of the ids of the conversations that end there, in order, joined by commas.

    Ids are joined in runs first; a run at a time then feeds the hash, so that no task ever holds all ids of a node.
    """
    ends = paths.where("below = 1").select("node", "conv_id", F.floor(F.col("conv_id") / IDS).alias("run"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = ends.groupBy("node", "run").agg(ids.alias("ids")).repartition("node").sortWithinPartitions("node", "run").select("node", "ids")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
        current, state = None, None
        for batch in batches:
            done = []
            for node, text in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    state.update(b"," + text.encode())
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(text.encode())
            yield table(done)
        if state:
            yield table([(current, state.hexdigest())])

    return runs.mapInArrow(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_nodes: int = 10_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (NULL for the root), n_convs,
    n_children, n_leaves (ends of the trie below, itself included), saved_tokens (bytes of text that need no second
    computation anywhere below: each node's last text, once for all but one of its conversations) and
    ends_sha256 (of the ids of conversations that stop here, ascending and joined by commas).

    ``conversations`` may name ones without a turn; they belong to the root alone.  Rows without a conv_id belong to no
    conversation.  Repeated rows are turns of their own.  An empty table gives no rows.
    """
    paths = cut(conversation_paths(turns, conversations))
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.sum("below").alias("weight")
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = (F.col("n_convs") - 1) * F.col("n_bytes")
    nodes = cut(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", saved))
    totals = subtree_totals(nodes, paths, ["n_leaves", "saved_tokens"], part_nodes)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = salted_join(parents, nodes.select("node", "parent"), "parent", heavy_keys(nodes, "parent", min_rows=MANY_CHILDREN), "node")
    rows = nodes.drop("n_leaves", "saved_tokens", "parent").join(totals, "node").join(linked.drop("parent"), "node", "left")
    rows = rows.join(_hashes_of_ends(paths), "node", "left")
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    )
