"""Keep or drop documents by rules that gradient-boosted trees learn from document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boosting
from .common import cut, labelled_sample, read_table

STATISTICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks", "n_digits",
]
SPACE = b" \t\n\v\f\r"
#: The bytes that continue a UTF-8 character; without them, bytes count code points.
CONTINUED = bytes(range(0x80, 0xC0))
SYMBOLS, CAPITALS, MARKS, DIGITS = b"#*$%&|<>", bytes(range(65, 91)), b"!?.,;:", b"0123456789"
REPEAT_WINDOW = 5


def _count(data: bytes, of: bytes) -> int:
    return len(data) - len(data.translate(None, of))


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> tuple[int, int]:
    """Words inside windows that occur twice or more, the first occurrence included, and distinct words."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(ids) <= window:
        return 0, len(numbers)
    # Number the windows one word longer at a time, so a number always stands for exactly one run of words.
    runs, kinds = ids, len(numbers)
    for k in range(1, window):
        runs = runs[: len(ids) - k] * len(numbers) + ids[k:]
        kinds *= len(numbers)
        if kinds > 2**62 // max(len(numbers), 1):
            found, runs = np.unique(runs, return_inverse=True)
            kinds = len(found)
    order = np.sort(runs)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0, len(numbers)
    edges = np.zeros(len(ids) + 1, np.int64)
    hits = np.flatnonzero(np.isin(runs, twice))
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + window, -1)
    return int((edges.cumsum() > 0).sum()), len(numbers)


def statistics_of(text: bytes) -> tuple[int, ...]:
    """The :data:`STATISTICS` of one UTF-8 text."""
    words = text.split()
    seen: set[bytes] = set()
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    dup_lines = sum(line in seen or seen.add(line) or False for line in lines)
    repeats, distinct = repeated_words(words)
    letters = len(text.translate(None, SPACE + CONTINUED))
    counts = [_count(text, of) for of in (CAPITALS, MARKS, DIGITS)]
    return (len(words), letters, _count(text, SYMBOLS), dup_lines, repeats, len(lines), distinct, *counts)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the :data:`STATISTICS` of every row; NULL texts count as empty."""
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATISTICS)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics_of(t.as_py() or b"") for t in batch.column(1)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(compute, schema)


#: Features of the trees and how the verdict may depend on them: more symbols, repeats or shouting never help a document.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 0,
    "capital_share": -1,
    "mark_share": 0,
    "digit_share": -1,
}


def features(stats: np.ndarray) -> np.ndarray:
    """:data:`FEATURES` from an array with the columns :data:`STATISTICS`."""
    s = dict(zip(STATISTICS, stats.T.astype(float)))
    words, chars, lines = (np.maximum(s[c], 1) for c in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log(words), chars / words, s["n_symbols"] / chars, s["n_dup_lines"] / lines, s["n_repeat_words"] / words,
            s["n_distinct_words"] / words, s["n_capitals"] / chars, s["n_marks"] / chars, s["n_digits"] / chars,
        ],
        axis=1,
    )


def judge(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Statistics, score and verdict of every row of ``docs`` (doc_id, text, ...).

    base_failed marks documents of fewer than 10 words, or with over 20 % of
    their words in repeated 5-word windows.  The others are kept if trees
    trained on up to ``sample`` labelled documents (``labels``: doc_id,
    quality 0/1) give good quality at least even odds.  Without labels of
    both kinds, only the base rules decide.
    """
    stats = cut(document_statistics(docs))
    known = labelled_sample(stats, labels, sample).select(*STATISTICS, "quality").collect()
    good = np.array([r.quality for r in known])
    trees = None
    if 0 < good.sum() < len(good):
        trees = boosting.fit(features(np.array([r[:-1] for r in known])), good, list(FEATURES.values()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(np.stack([batch.column(c).to_numpy() for c in STATISTICS], axis=1))
            odds = trees.score(x) if trees else np.zeros(len(x))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds)], [*batch.schema.names, "log_odds"])

    schema = ", ".join(f"{c} long" for c in stats.columns) + ", log_odds double"
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    scored = stats.mapInArrow(score, schema).withColumn("base_failed", failed)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("log_odds") >= 0))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "log_odds")
