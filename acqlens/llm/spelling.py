"""Group spelling variants: tie each word to the common word from which it differs by one letter.

Two words one edit apart have nearly the same letters: seen as a binary vector with one
place per letter and repetition, they differ in two places at most.  The alphabet is dealt
into parts, and a word's signatures are its sorted letters without those of any two
parts.  Two changed places lie in two parts at most, so near words always share a signature.
An equi-join on signatures therefore finds every pair, and the edit distance confirms it.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut

#: Letters of words: A to Z and the Latin letters beyond ASCII, U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
ALPHABET = ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n, how often it occurs, of the words with at least ``min_length`` letters and ``min_count`` occurrences.

    A word is a longest run of :data:`LETTERS`; only A to Z are lower-cased.
    """
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def signatures(words: DataFrame, shorter: bool, parts: int) -> DataFrame:
    """word and signature, a hash of the word's sorted letters without those of some parts of the alphabet.

    Words of equal length differ in two places, so any two of ``parts`` parts are left out.  If one
    word is a letter longer, a single place differs and one part is left out; such a pair meets where
    one side takes the role of the ``shorter`` word and the other that of the longer one.
    """
    letters, length = F.col("letters"), F.length("word")
    without = lambda left_out: F.translate(letters, "".join(ALPHABET[i::parts] for i in left_out), "")
    equal = [F.xxhash64(length, F.lit(i), F.lit(j), without((i, j))) for i, j in combinations(range(parts), 2)]
    unequal = [F.xxhash64(length if shorter else length - 1, F.lit(i), without((i,))) for i in range(parts)]
    ordered = words.select("word", F.array_join(F.sort_array(F.split("word", "")), "").alias("letters"))
    return ordered.select("word", F.explode(F.array(*equal, *unequal)).alias("signature"))


def near_words(words: DataFrame, parts: int = 6) -> DataFrame:
    """word and near: every ordered pair of the distinct ``words`` that one inserted, deleted or replaced letter separates."""
    longer = signatures(words, False, parts).withColumnRenamed("word", "near")
    a, b = F.col("word"), F.col("near")
    half = F.floor(F.length(a) / 2).cast("int")
    # One edit leaves the first or the last half as it is; this cheap test spares most pairs the distance.
    same_half = (F.substring(a, F.lit(1), half) == F.substring(b, F.lit(1), half)) | (F.substring(a, -half, half) == F.substring(b, -half, half))
    once = (F.length(a) < F.length(b)) | (a < b)
    pairs = signatures(words, True, parts).join(longer, "signature").where(once & same_half & (F.levenshtein(a, b, 1) == 1))
    pairs = pairs.select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def roots(forms: DataFrame) -> DataFrame:
    """word and root: the last word reached from ``word`` by following ``forms`` (word, form).

    Each round doubles the length of the steps.  A form is more frequent than its word, so no chain is a loop.
    """
    steps = cut(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if longer.where("next is not null").isEmpty():
            return longer.select("word", "root")
        steps = longer.drop("next")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts, each with the form that it is probably a variant of.

    Returns word, form, root, n (occurrences), n_near (words one edit away) and form_n (occurrences of the form).
    The form is the most frequent near word, and the first in code-point order among equals, if it occurs at
    least ``ratio`` times as often as the word; otherwise it is NULL.  ``root`` follows forms to the last one.
    NULL and empty texts have no words, repeated rows count again, and an empty table gives no rows.
    """
    words = cut(word_counts(docs, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    around = near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = words.join(around, "word", "left")
    frequent = -F.col("best.less") >= ratio * F.col("n")
    rows = cut(
        rows.select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    ends = roots(rows.where("form is not null"))
    return rows.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
