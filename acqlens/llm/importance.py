"""Select documents that read like known good ones, by importance resampling.

Two bag-of-n-grams models over hashed words and word pairs are counted: one on
the target text (documents labelled good), one on the whole raw corpus.  The
log ratio of a document's probabilities under the two is its importance
weight, and Gumbel noise on top of it turns the best k documents into a sample
drawn without replacement in proportion to the weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, even_sample, labelled_sample, read_table, without_rows

BUCKETS = 1 << 16
#: Share of the raw model mixed into the target model.
SMOOTHING = 0.1
#: Runs of word characters, and runs of punctuation.
TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Characters counted at a time, so that very long texts need little memory.
PIECE = 1 << 20


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a text's words and word pairs, in runs of bounded length."""
    last = np.empty(0, np.uint64)
    hashes: list[int] = []
    for m in TOKEN.finditer(text) if len(text) > PIECE else [None]:
        hashes += [crc32(w.encode()) for w in ([m.group()] if m else TOKEN.findall(text))]
        if m is None or len(hashes) >= PIECE:
            words = np.array(hashes, np.uint64)
            yield _buckets(last, words)
            last, hashes = words[-1:], []
    if hashes:
        yield _buckets(last, np.array(hashes, np.uint64))


def _buckets(last: np.ndarray, words: np.ndarray) -> np.ndarray:
    run = np.concatenate((last, words))
    pairs = (run[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ run[1:]) * np.uint64(0xD6E8FEB86659FD93)
    singles = words * np.uint64(0x9E3779B97F4A7C15)
    return (np.concatenate((singles, pairs)) >> np.uint64(48)).astype(np.int64)


def _per_text(docs: DataFrame, schema: str, compute: Callable) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(1):
                for found in hashed_ngrams(text.as_py() or ""):
                    np.add.at(total, found, 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for r in _per_text(docs, "bucket long, n long", count).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per bucket, both smoothed towards the raw corpus."""
    raw_share = (raw + 1) / (raw.sum() + BUCKETS)
    # What a small target sample happens to lack must not outweigh all that it has.
    smooth = SMOOTHING * max(target.sum(), 1)
    return np.log((target + smooth * raw_share) / (target.sum() + smooth) / raw_share)


def log_weights(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """(doc_id, log_weight) of every row; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [sum((float(shared.value[b].sum()) for b in hashed_ngrams(t.as_py() or "")), 0.0) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.float64())], ["doc_id", "log_weight"])

    return _per_text(docs, "doc_id long, log_weight double", weigh)


def dividing_weight(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that tells good from poor labelled documents with the fewest errors; halfway between neighbours."""
    order = np.argsort(weights, kind="stable")
    w, g = weights[order], good[order]
    # Cutting before position i drops the good ones before it and keeps the poor ones from it on.
    errors = np.concatenate(([0], np.cumsum(g))) + np.concatenate((np.cumsum((1 - g)[::-1])[::-1], [0]))
    at = int(errors.argmin())
    return -np.inf if at == 0 else np.inf if at == len(w) else float((w[at - 1] + w[at]) / 2)


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a double column, by counting ever narrower ranges; no sort and no large collect."""
    if k <= 0:
        return float("inf")
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        width = (high - low) / bins
        if not width or low + width == low:
            return low
        inside = rows.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("lo"), F.max(column).alias("hi"))
        for r in sorted(counts.collect(), key=lambda r: -r.bin):
            if r.n >= k:
                low, high = r.lo, r.hi
                break
            k -= r.n
        if low == high or k == r.n:
            return low


def resample(docs: DataFrame, labels: DataFrame, sample: int = 20_000, target_docs: int = 50_000, seed: int = 11) -> DataFrame:
    """doc_id, log_weight, sample_key and kept of every row of ``docs`` (doc_id, text, ...).

    The target model is counted on up to ``target_docs`` documents of quality 1
    that are not toxic, the raw model on all documents.  As many documents are drawn as
    weigh more than the value that best divides up to ``sample`` labelled
    ones.  Without labels of both kinds every document is kept.  NULL texts
    count as empty.  The noise depends on ``seed`` and the doc_id alone; rows that tie with the last one drawn are kept.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    good = even_sample(good, F.xxhash64("doc_id", F.lit(seed)), target_docs)  # bounded, so it can be broadcast
    target = ngram_counts(docs.join(F.broadcast(good), "doc_id", "left_semi"))
    weights = cut(log_weights(docs, log_ratio(target, ngram_counts(docs))))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 1) / F.lit(float(2**53 + 1))
    keyed = weights.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    known = labelled_sample(weights, labels, sample).select("log_weight", "quality").collect()
    quality = np.array([r.quality for r in known])
    if not 0 < quality.sum() < len(quality):
        return keyed.withColumn("kept", F.lit(True))
    border = dividing_weight(np.array([r.log_weight for r in known]), quality)
    last = kth_largest(keyed, "sample_key", keyed.where(F.col("log_weight") > border).count())
    return keyed.withColumn("kept", F.col("sample_key") >= last)


def resampled_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling selects, with their log weights."""
    drawn = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return drawn.where("kept").select("doc_id", "log_weight", "sample_key")


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that importance resampling rejects."""
    return without_rows(docs, resample(docs, labels).where("not kept"))
