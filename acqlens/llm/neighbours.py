"""Nearest neighbours by inner product, through stable projections and kd-trees.

Vectors are extended by one coordinate so that all have the same length; the
largest inner product then is the smallest distance.  A Gaussian projection
to a few dimensions keeps distances in distribution: the squared projected
distance over the squared true one follows a chi-square law.  Projected
neighbours are visited in growing distance through a kd-tree and verified on
the original vectors, until the law says that a better one is unlikely to follow.

The top of the tree cuts all vectors into leaves that tasks search one by one.
A query first visits its own leaf.  What it finds there bounds the distance
within which other leaves are worth a visit.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import cut, even_sample, read_table


def chi_square_quantile(p: float, degrees: int) -> float:
    """x with P(chi-square of an even number of degrees <= x) = p, by bisection."""

    def upper_tail(x: float) -> float:
        term = total = 1.0
        for i in range(1, degrees // 2):
            term *= x / 2 / i
            total += term
        return exp(-x / 2) * total

    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if upper_tail(mid) > 1 - p else (low, mid)
    return high


class Projection:
    """Extends vectors to the length ``norm`` and projects them to ``dims`` dimensions."""

    def __init__(self, width: int, norm: float, dims: int, seed: int):
        self.width, self.norm = width, norm
        self.matrix = np.random.default_rng(seed).standard_normal((width + 1, dims))

    def data(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm**2 - (x**2).sum(1), 0))
        return x @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def queries(self, q: np.ndarray) -> np.ndarray:
        return q * (self.norm / np.linalg.norm(q, axis=1))[:, None] @ self.matrix[:-1]

    def squared_distance(self, score: np.ndarray, q_norm: np.ndarray) -> np.ndarray:
        """Between a query at full length and a vector whose inner product with the original query is ``score``."""
        return np.maximum(2 * self.norm**2 - 2 * self.norm * score / q_norm, 0)


def kd_leaves(points: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Lower and upper corners of about ``leaves`` boxes that cover all space, and the points in each.

    The fullest box is halved at the median of its widest dimension.  Boxes of equal points stay whole.
    """
    whole = np.full(points.shape[1], np.inf)
    done, todo = [], [(-whole, whole, np.arange(len(points)), leaves)]
    while todo:
        low, high, rows, parts = todo.pop()
        values = points[rows]
        axis = int(np.argmax(np.ptp(values, axis=0))) if len(rows) else 0
        border = np.median(values[:, axis]) if len(rows) else 0.0
        right = values[:, axis] > border
        if parts < 2 or not right.any():
            done.append((low, high, rows))
            continue
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = border
        todo += [(right_low, high, rows[right], parts // 2), (low, left_high, rows[~right], parts - parts // 2)]
    return np.array([d[0] for d in done]), np.array([d[1] for d in done]), [d[2] for d in done]


def box_distances(p: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    gap = np.maximum(np.maximum(low - p, p - high), 0)
    return (gap**2).sum(1)


def search_leaf(
    ids: np.ndarray, x: np.ndarray, q: np.ndarray, bounds: np.ndarray, k: int, projection: Projection, limit: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, scores) of up to ``k`` best vectors of one leaf for each query, best first, ties to smaller ids.

    ``bounds`` has a score per query that k vectors elsewhere already reach, or -inf.
    """
    projected = projection.data(x)
    _, _, buckets = kd_leaves(projected, max(1, len(x) // 128))
    low = np.array([projected[b].min(0) for b in buckets])
    high = np.array([projected[b].max(0) for b in buckets])
    norms, places, out = np.linalg.norm(q, axis=1), projection.queries(q), []
    for vector, place, norm, bound in zip(q, places, norms, bounds):
        away = box_distances(place, low, high)
        order = np.argsort(away, kind="stable")
        rows, scores, at, step = np.empty(0, np.int64), np.empty(0), 0, 1
        while at < len(order):
            reach = projection.squared_distance(np.array(bound), norm) if np.isfinite(bound) else np.inf
            if away[order[at]] > limit * reach:
                break
            new = np.concatenate([buckets[b] for b in order[at : at + step]])
            rows, scores = np.concatenate((rows, new)), np.concatenate((scores, x[new] @ vector))
            at, step = at + step, 2 * step
            if len(rows) > k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                # Matrix products may round equal vectors differently; near ties stay until they are summed alike.
                near = scores >= worst - 1e-9 * (1 + abs(worst))
                rows, scores, bound = rows[near], scores[near], max(bound, worst - 1e-9 * (1 + abs(worst)))
        exact = (x[rows] * vector).sum(1)
        best = np.lexsort((ids[rows], -exact))[:k]
        out.append((ids[rows][best], exact[best]))
    return out


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as doubles, short ones padded with zeros."""
    flat = column.combine_chunks()
    lengths = flat.value_lengths().to_numpy()
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(lengths), width))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(lengths.cumsum() - lengths, lengths)] = values
    return out


def nearest(
    vectors: DataFrame,
    asked: str,
    k: int = 20,
    dims: int = 8,
    confidence: float = 0.99,
    leaf_rows: int = 4096,
    block: int = 20_000,
    sample: int = 50_000,
    seed: int = 3,
) -> DataFrame:
    """The ``k`` nearest vectors of every row of ``vectors`` (vec_id, embedding, ...) that meets the condition ``asked``.

    Returns query_id, rank from 1, vec_id and score (the inner product of the
    original vectors in double precision), ties to the smaller vec_id.
    Vectors that are NULL, empty, zero or hold NULL or non-finite values take
    no part; shorter vectors count as padded with zeros.  The top of the tree
    is fitted on up to ``sample`` vectors and holds every vector.

    Equal vectors are searched once: only the k + 1 smallest ids of a
    vector can be among anybody's k nearest, so larger ones are cut before any shuffle.
    Queries meet a leaf in blocks of about ``block``.
    """
    spark = vectors.sparkSession
    fine = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    rows = vectors.where(fine).select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.expr(asked).alias("asked"))
    by_id = Window.partitionBy("v").orderBy("vec_id")
    first = rows.select("v", "vec_id", F.row_number().over(by_id).alias("n")).where(F.col("n") <= k + 1)
    first = first.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    wanted = rows.where("asked").select("v", "vec_id")
    queries = wanted.select("v").distinct().select("v", F.lit(True).alias("asked"))
    distinct = cut(first.join(queries, "v", "left").select(F.col("ids")[0].alias("key"), "v", "ids", F.coalesce("asked", F.lit(False)).alias("asked")))

    size = distinct.agg(F.count("*").alias("n"), F.count_if("asked").alias("q"), F.max(F.size("v")).alias("width"),
                        F.max(F.expr("sqrt(aggregate(v, 0d, (s, x) -> s + x * x))")).alias("norm")).first()
    if not size.q:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    projection = Projection(size.width, size.norm, dims, seed)
    limit = chi_square_quantile(confidence, dims)
    picked = even_sample(distinct, F.xxhash64("key"), sample).select("v").toArrow()
    low, high, _ = kd_leaves(projection.data(_matrix(picked["v"], size.width)), -(-size.n // leaf_rows))
    blocks = -(-size.q // block)

    def to_leaf(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            points = projection.data(_matrix(table["v"], size.width))
            leaf = np.full(len(points), -1, np.int64)
            for i in range(len(low)):
                leaf[((points > low[i]) & (points <= high[i])).all(1)] = i
            yield from table.append_column("leaf", pa.array(leaf)).to_batches()

    located = cut(distinct.mapInArrow(to_leaf, "key long, v array<double>, ids array<long>, asked boolean, leaf long"))
    found = "key long, vec_key long, score double, bound double, v array<double>, home long"

    def answers(keys: np.ndarray, results: list, v: list | None = None, home: int = 0) -> pa.Table:
        """One row per hit; a query's first hit also carries what its visits to other leaves need."""
        rows = []
        for i, (key, (ids, scores)) in enumerate(zip(keys.tolist(), results)):
            bound = float(scores[-1]) if len(scores) == k + 1 else float("-inf")
            for n, (hit, score) in enumerate(zip(ids.tolist(), scores.tolist())):
                rows.append((key, hit, score, bound, v[i] if v and not n else None, home))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.float64()), pa.int64()]
        names = [f.split()[0] for f in found.split(", ")]
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 6, kinds)], names)

    def at_home(table: pa.Table) -> pa.Table:
        x, keys = _matrix(table["v"], size.width), table["key"].to_numpy()
        own = np.flatnonzero(table["asked"].to_numpy(zero_copy_only=False))
        results = search_leaf(keys, x, x[own], np.full(len(own), -np.inf), k + 1, projection, limit)
        return answers(keys[own], results, table["v"].take(pa.array(own)).to_pylist(), table["leaf"][0].as_py())

    near = cut(located.groupBy("leaf").applyInArrow(at_home, found))

    def to_others(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            q = _matrix(table["v"], size.width)
            reach = projection.squared_distance(table["bound"].to_numpy(), np.linalg.norm(q, axis=1)) * limit
            places, home = projection.queries(q), table["home"].to_numpy()
            for i in range(len(low)):
                gap = np.maximum(np.maximum(low[i] - places, places - high[i]), 0)
                visits = pa.array(np.flatnonzero(((gap**2).sum(1) <= reach) & (home != i)))
                some = table.select(["key", "v", "bound"]).take(visits)
                yield from some.append_column("leaf", pa.array(np.full(len(some), i))).to_batches()

    travelling = near.where("v is not null").select("key", "v", "bound", "home")
    travelling = travelling.mapInArrow(to_others, "key long, v array<double>, bound double, leaf long")
    travelling = travelling.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    copies = located.select("key", "v", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def abroad(points: pa.Table, guests: pa.Table) -> pa.Table:
        if not len(points) or not len(guests):
            return answers(np.empty(0, np.int64), [])
        x, q = _matrix(points["v"], size.width), _matrix(guests["v"], size.width)
        results = search_leaf(points["key"].to_numpy(), x, q, guests["bound"].to_numpy(), k + 1, projection, limit)
        return answers(guests["key"].to_numpy(), results)

    far = copies.groupBy("leaf", "block").cogroup(travelling.groupBy("leaf", "block")).applyInArrow(abroad, found)
    pairs = near.select("key", "vec_key", "score").union(far.select("key", "vec_key", "score"))
    best = pairs.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_key"))).where(F.col("n") <= k + 1)
    # From distinct vectors back to rows: all ids of a found vector, then everybody's k best without themselves.
    ids = distinct.select(F.col("key").alias("vec_key"), "ids")
    ranked = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    listed = best.join(ids, "vec_key").select("key", "score", F.explode("ids").alias("vec_id"))
    listed = listed.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    hits = listed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("hits"))
    answered = wanted.join(distinct.where("asked").select("v", "key"), "v").select("key", F.col("vec_id").alias("query_id")).join(hits, "key")
    others = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    out = answered.select("query_id", F.posexplode(others).alias("at", "hit"))
    return out.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), asked="vec_id % 20 = 0", k=20)
