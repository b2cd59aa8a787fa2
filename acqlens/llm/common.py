"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without ``spark.checkpoint.dir`` gets a folder of its own;
    on a cluster the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir().rstrip("/")


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def preceding_total(df: DataFrame, group: list[str], cell: str, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same group that come earlier.

    Rows are ordered by ``cell`` and then by ``order``.  ``cell`` cuts each
    group into many small ranges of that order: totals per cell are summed
    first, so no task ever sorts a whole group, however large it is.
    """
    df = df.withColumn("_amount", amount)
    earlier = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = df.groupBy(*group, cell).agg(F.sum("_amount").alias("_cell_total"))
    starts = cells.select(*group, cell, F.coalesce(F.sum("_cell_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.join(starts, [*group, cell])
    return placed.withColumn(name, F.col("_start") + F.coalesce(F.sum("_amount").over(inside), F.lit(0))).drop("_amount", "_start")


def even_sample(rows: DataFrame, mark: Column, limit: int) -> DataFrame:
    """The ``limit`` rows with the smallest ``mark``, a 64-bit hash, or all if there are fewer.

    Larger tables are first thinned to about twice ``limit`` rows by the hash itself,
    so that what all tasks together send to be sorted does not grow with the table.
    """
    total = rows.count()
    if total > 2 * limit:
        rows = rows.where(mark < F.lit(2**65 * limit // total - 2**63))
    return rows.orderBy(mark).limit(limit)


def labelled_sample(rows: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Up to ``limit`` rows of ``rows`` with their quality and toxic label, drawn evenly by a hash of doc_id."""
    marks = labels.where("quality is not null").select(F.col("doc_id").alias("_id"), "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
    joined = rows.join(marks, F.col("doc_id") == F.col("_id")).drop("_id")
    return even_sample(joined, F.xxhash64("doc_id", F.lit(5)), limit)


def without_rows(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``gone``; rows without an id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
