"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a share of the mix in proportion to its weight, but no more
than ``max_epochs`` times its own size; what it cannot take goes to the others
by weight.  A source that has to be repeated gives complete epochs first.  The
remaining fraction of an epoch is an Efraimidis-Spirakis sample: each document
draws an exponential key divided by its quality, and documents enter in key
order until the running total of their sizes reaches the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, cut, preceding_total, read_table

#: Ranges of the sampling key into which each source is cut.
KEY_CELLS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of letters among a text's characters, from 0.05 to 1: plain prose scores higher than symbol-ridden text."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.05)))


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, max_epochs: int) -> DataFrame:
    """One row per source: its size and how much of it the mix should hold.

    ``sizes`` has (source, source_size).  Weights are dealt to the sources in code-point order, repeating, NULL last.
    Sources reach their cap in the order of cap / weight, so running totals in that order tell
    which of them are capped and what one unit of weight is worth to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    ranked = ranked.withColumn("cap", (F.col("source_size") * max_epochs).cast("double"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    total = F.sum("source_size").over(whole) * F.lit(float(volume))
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    unit = ranked.withColumn("unit", left / weight_left)
    unit = unit.withColumn("capped", F.col("unit") * F.col("weight") >= F.col("cap"))
    # The first source that is not capped sees the final worth of a unit of weight, also among sources that tie.
    unit = unit.withColumn("turn", F.row_number().over(by_cap))
    worth = F.min(F.when(~F.col("capped"), F.struct("turn", "unit"))).over(whole)["unit"]
    target = F.when(F.col("capped"), F.col("cap")).otherwise(worth * F.col("weight"))
    return unit.select("source", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.0,
    max_epochs: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters a mix of ``volume`` times the corpus.

    Returns doc_id, source, size, source_size, target (of its source), quality
    and copies (0 to ``max_epochs``), one row per input row.  NULL sources form
    one source.  Empty documents cost nothing and enter whenever their turn
    comes.  Rows that repeat a doc_id count as documents of their own.  The draw depends on
    ``seed`` and the ids alone, so reruns agree.  Other columns of ``docs`` are ignored.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / F.lit(float(2**53 + 1))
    rows = docs.select("doc_id", "source", size.alias("size"), quality.alias("quality"))
    rows = cut(rows.withColumn("key", -F.log(uniform) / F.col("quality")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, volume, max_epochs)
    # NULL cannot be joined or windowed by equality, so sources are told apart by a text that never is NULL.
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
    rows = rows.select("*", name).withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * KEY_CELLS).cast("int"))
    rows = preceding_total(rows, ["name"], "cell", ["key", "doc_id", "size"], F.col("size"), "before")
    mixed = rows.join(targets.select(name, "source_size", "target"), "name")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    drawn = (F.col("epochs") < max_epochs) & (F.col("before") + F.col("size") / 2 <= budget)
    return mixed.withColumn("epochs", epochs.cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "quality", (F.col("epochs") + drawn.cast("int")).alias("copies")
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document contributes to a mix as large as the corpus, with weights 5, 2, 1 and at most 3 epochs."""
    docs = read_table(spark, folder, "documents")
    mixed = mix(docs, word_count(F.col("text")), letter_share(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "quality")


def mixed_corpus(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it was drawn, with the columns of ``docs``."""
    copies = mix(docs, word_count(F.col("text")), letter_share(F.col("text")))
    return repeat_documents(docs, copies)


def repeat_documents(docs: DataFrame, drawn: DataFrame) -> DataFrame:
    """Emit each document as often as ``drawn`` says; rows without a doc_id, or that share one, keep the largest count of that id."""
    counts = drawn.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    left, right = docs.alias("d"), counts.alias("c")
    joined = left.join(right, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")))
    return joined.where("c.copies > 0").select("d.*", F.explode(F.sequence(F.lit(1), F.col("c.copies"))).alias("_copy")).drop("_copy")
