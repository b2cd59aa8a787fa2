"""Plan-shaping helpers: size-checked broadcasts, skew-safe top-k and hot-key salted joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Dimension tables (calendar months, channels, mail drops) hold tens of rows.
# Anything up to this many rows is shipped whole to every task; beyond it the
# join falls back to a shuffle that Spark and adaptive execution plan.
DIMENSION_ROW_LIMIT = 200_000


_CHECKED_SIZES: dict[tuple, int] = {}


def _size_key(df: DataFrame, max_rows: int) -> tuple | None:
    """A key for remembering a file-backed plan's size check; None for in-memory data."""
    files = df.inputFiles()
    if not files:
        return None
    return (df.semanticHash(), tuple(sorted(files)), max_rows)


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check runs one cheap job over the (small) input, reading at most
    ``max_rows + 1`` rows; its answer is remembered for the same plan over the
    same files, so a dimension is counted once per session.  A side that turns
    out larger is returned unchanged, and the join becomes a shuffle join
    instead of shipping an unbounded table to every executor.
    """
    key = _size_key(df, max_rows)
    n = _CHECKED_SIZES.get(key) if key is not None else None
    if n is None:
        n = df.limit(max_rows + 1).count()
        if key is not None:
            _CHECKED_SIZES[key] = n
    return F.broadcast(df) if n <= max_rows else df


# A key is heavy when it holds more than 1/HEAVY_KEY_LIMIT of a table's rows,
# so fewer than HEAVY_KEY_LIMIT keys can be heavy and their list is safe to
# broadcast.  Keys below HEAVY_KEY_MIN_ROWS rows fit one task and stay unsalted.
HEAVY_KEY_LIMIT = 1_000
HEAVY_KEY_MIN_ROWS = 1_000_000
SALT_BUCKETS = 64  # at least; a key with more than SALT_ROWS rows a bucket gets more of them
SALT_ROWS = 1_000_000


def heavy_keys(
    df: DataFrame, key: str, max_keys: int = HEAVY_KEY_LIMIT, min_rows: int = HEAVY_KEY_MIN_ROWS
) -> dict:
    """The values of ``key`` holding more than ``1/max_keys`` of ``df``'s rows and at least ``min_rows``, with their rows.

    Fewer than ``max_keys`` values can pass, so the list brought back is
    bounded whatever the data size.  The per-key counts combine map-side
    before their shuffle; NULL keys are never heavy since they never match a
    join.
    """
    threshold = max(min_rows, df.count() // max_keys + 1)
    rows = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= threshold)
        .collect()
    )
    return dict(sorted(map(tuple, rows)))


def salted_join(
    narrow: DataFrame,
    wide: DataFrame,
    key: str,
    heavy: Mapping,
    spread_by: str,
    buckets: int = SALT_BUCKETS,
    bucket_rows: int = SALT_ROWS,
) -> DataFrame:
    """Inner equi-join on ``key`` whose ``heavy`` keys are split over ``buckets`` tasks or more.

    A key gets enough buckets that each has about ``bucket_rows`` rows of
    ``wide`` at most, so the largest task stays level while one key grows.

    ``wide`` rows of a heavy key go to a bucket chosen by a hash of
    ``spread_by`` (deterministic, so a lost task recomputes the same split);
    ``narrow`` rows of a heavy key are copied once per bucket, so every pair
    still meets exactly once.  Other keys keep bucket 0.  ``heavy`` is the
    bounded list from :func:`heavy_keys`; when it is empty this is a plain join.
    """
    if not heavy:
        return narrow.join(wide, key)
    is_hot = F.col(key).isin(list(heavy))
    larger = {k: -(-rows // bucket_rows) for k, rows in heavy.items() if rows > buckets * bucket_rows}
    parts = F.lit(buckets)
    if larger:
        by_key = F.create_map(*map(F.lit, chain.from_iterable(larger.items())))
        parts = F.coalesce(F.try_element_at(by_key, F.col(key)), parts)
    every_bucket = F.sequence(F.lit(0), (parts - 1).cast("int"))
    narrow_salted = narrow.withColumn("_salt", F.explode(F.when(is_hot, every_bucket).otherwise(F.array(F.lit(0)))))
    spread = F.pmod(F.xxhash64(F.col(spread_by)), parts).cast("int")
    wide_salted = wide.withColumn("_salt", F.when(is_hot, spread).otherwise(F.lit(0)))
    return narrow_salted.join(wide_salted, [key, "_salt"]).drop("_salt")


#: Rows that one task groups, sorts and joins in memory; each takes some hundred bytes there.
TASK_ROWS = 500_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions give each task about ``TASK_ROWS`` of ``rows`` rows, and every core a task.

    Adaptive execution sizes tasks by compressed bytes, and rows of a few repeated values take
    many times those bytes in memory.  A number of partitions that follows the rows keeps a task's memory level.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Column | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group of ``by`` under ``order`` (``row_number <= k``).

    A group may be enormous (one channel, one mail drop), so the rows are first
    cut to ``k`` within ``buckets`` sub-groups made by hashing ``spread``; the
    final ranking then sees at most ``k * buckets`` rows per group.  The first
    ``k`` of the union of per-bucket winners are exactly the first ``k``
    overall, so the result is unchanged.
    """
    rank = "__rank"
    if spread is not None:
        part = "__bucket"
        w1 = Window.partitionBy(*by, part).orderBy(*order)
        df = (
            df.withColumn(part, F.pmod(F.xxhash64(spread), F.lit(buckets)))
            .withColumn(rank, F.row_number().over(w1))
            .where(F.col(rank) <= k)
            .drop(rank, part)
        )
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k).drop(rank)


def date_windows_predicate(starts: DataFrame, start_col: str, target: Column, window_days: int) -> Column:
    """A predicate keeping ``target`` dates within ``window_days`` after any start date.

    The calendar bounds the number of distinct start dates, so they are read into
    the driver, merged into non-overlapping ranges, and turned into a literal
    ``BETWEEN ... OR ...`` filter that Parquet can use to skip row groups.
    """
    import datetime as dt

    rows = starts.select(start_col).where(F.col(start_col).isNotNull()).distinct().collect()
    ranges: list[list[dt.date]] = []
    for (day,) in sorted(rows):
        end = day + dt.timedelta(days=window_days)
        if ranges and day <= ranges[-1][1] + dt.timedelta(days=1):
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([day, end])
    if not ranges:
        return F.lit(False)
    predicate = None
    for lo, hi in ranges:
        cond = target.between(F.lit(lo), F.lit(hi))
        predicate = cond if predicate is None else predicate | cond
    return predicate
