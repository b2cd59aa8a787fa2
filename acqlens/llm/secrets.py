"""Find credentials in text: broad candidates, and a random forest that removes false positives.

A candidate is any long run of key characters, any value that follows the name of a
credential, and the password of a URL.  Every occurrence is one of its own.  The forest
looks at its length, how often the kind of character changes, how much of it
ordinary words cover, whether it is part of a path, and the words around it.
One occurrence judged a credential makes its value one wherever the text has it.
It learns from labelled findings; where nobody has labelled any, clear cases
in the corpus itself serve as such.  All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table

KEY = "[A-Za-z0-9+/_-]"
#: Names that credentials are assigned to.
NAMES = r"(?i:pass(?:word|wd|phrase)?|pwd|secret(?:[ _-]?key)?|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credentials?|auth|bearer)"
#: What stands between such a name and its value if the value is assigned, not just the next word.
ASSIGNS = r"""["'`]?\s{0,3}(?:=>|:=|[:=])\s{0,3}(?:(?i:bearer|basic|token)\s{1,3})?"""
#: The part of a URL before its password.
LOGIN = r"""://[^\s/:@"'<>]*:"""
#: A quoted value, or one that ends at white space, a quote, closing punctuation or the next assignment; never a URL or another assignment.
VALUE = (
    rf"""(?!\w{{1,20}}://|[^\s"'`]{{0,200}}{NAMES}["'`]?\s{{0,3}}[:=])"""
    r"""((?<=["'`])[^"'`\r\n]++(?=["'`])|(?:[^\s"'`<>&;,.)]|[&;,](?!\s|\z|["'`<]|[\w .-]{1,30}=)|[.)](?!\s|\z|["'`<]))++)"""
)
CANDIDATE = (
    rf"""({LOGIN})([^\s/"'<>]+)(?=@)|((?<!{KEY}){KEY}*?{NAMES}(?:{ASSIGNS}|\s{{1,3}})["'`]?){VALUE}|(?<!{KEY})({KEY}{{16,}})"""
)
#: Characters that no text has, set around candidates.
OPEN, CLOSE = "\ufffe", "\uffff"
#: Names of values that look random but are public.
PUBLIC = r"""(?i)(?:sha-?\d*|md5|checksum|digest|hash|commit|revision|uuid|guid|isbn|doi|serial|order|invoice|tracking|card|phone|account)["']?\s{0,3}[:=#]?\s{0,3}["']?$"""
#: Formats that cloud and code-hosting services give to their keys.
ISSUED = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{20,}|sk_live_\w{16,}|xox[abprs]-[\w-]{10,}|AIza[\w-]{35})$"
#: Words common in identifiers, file names and placeholders.
WORDS = (
    "example sample test dummy placeholder changeme your my insert here demo fake key secret token password user name file image photo "
    "page index view item list data date time version release build update download upload content static assets media news blog post "
    "article product category search archive public default config module package service server client model table column"
).split()
#: Text kept before and after a candidate, and parts of the text (candidates and what lies between) that it is taken from.
CONTEXT, AROUND = 48, 9
#: Parts of a text whose places are added up at a time.
RUN = 500
FEATURES = ["length", "transitions", "digits", "capitals", "vowels", "hexadecimal", "word_cover", "in_path", "assigned", "public", "quoted", "word_after"]


def _share(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern)) / F.length(value)


def _running_starts(sizes: Column, first: Column) -> Column:
    """``first`` and its sums with ever more of ``sizes``, the last left out."""
    none = F.struct(first.alias("at"), F.array().cast("array<int>").alias("starts"))
    step = lambda s, size: F.struct((s["at"] + size).alias("at"), F.array_append(s["starts"], s["at"]).alias("starts"))
    return F.aggregate(sizes, none, step, lambda s: s["starts"])


def _starts(parts: Column, gap: Column) -> Column:
    """Where each part begins if ``gap`` characters stand between them.

    Appending copies an array, so the parts of a very long text are added up in runs of :data:`RUN`.
    """
    sizes = F.transform(parts, lambda part: F.length(part) + gap)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts), F.lit(1)), F.lit(RUN)), lambda i: F.slice(sizes, i, F.lit(RUN)))
    totals = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda a, b: a + b))
    return F.flatten(F.zip_with(runs, _running_starts(totals, F.lit(0)), _running_starts))


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, value, start (characters before it) and :data:`FEATURES` of every occurrence of a candidate in every row."""
    marked = F.regexp_replace(F.translate("text", OPEN + CLOSE, "  "), F.lit(CANDIDATE), F.lit(f"$1$3{OPEN}$2$4$5{CLOSE}"))
    # Every second part is a candidate.  No filter on the parts: Spark would search each text twice for it.
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split(marked, f"[{OPEN}{CLOSE}]").alias("parts"))
    found = found.withColumn("starts", F.when(F.size("parts") > 1, _starts(F.col("parts"), F.lit(0))))
    # Context comes from the parts around, as finding a place in a long text means reading it from its beginning.
    near = lambda first, last: F.array_join(F.slice("parts", first + 1, last - first + 1), "")
    context = F.transform(
        F.sequence(F.lit(1), F.size("parts") - 1, F.lit(2)),
        lambda i: F.struct(
            F.get("parts", i).alias("value"),
            F.get("starts", i).alias("start"),
            F.right(near(F.greatest(i - AROUND, F.lit(0)), i - 1), F.lit(CONTEXT)).alias("before"),
            F.left(near(i + 1, i + AROUND), F.lit(CONTEXT)).alias("after"),
        ),
    )
    rows = found.select("doc_id", "text_hash", F.inline(F.when(F.size("parts") > 1, context)))
    value, before = F.col("value"), F.col("before")
    changes = r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"
    words = "|".join(sorted(WORDS, key=len, reverse=True))
    login = before.rlike(f"{LOGIN}$") & F.col("after").startswith("@")
    return rows.select(
        "doc_id",
        "text_hash",
        "value",
        "start",
        F.length(value).cast("double").alias("length"),
        _share(value, changes).alias("transitions"),
        _share(value, "[0-9]").alias("digits"),
        _share(value, "[A-Z]").alias("capitals"),
        _share(value, r"(?i)[aeiouy]|[^\x00-\x7F]").alias("vowels"),
        value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double").alias("hexadecimal"),
        (1 - F.length(F.regexp_replace(F.lower(value), words, "")) / F.length(value)).alias("word_cover"),
        (~login & (before.rlike(r"(?:://|[/.\\@])\S*$") | value.contains("/"))).cast("double").alias("in_path"),
        # Half for a value that only stands behind the name.
        F.when(login | before.rlike(rf"""{NAMES}{ASSIGNS}["'`]?$"""), 1.0).when(before.rlike(rf"""{NAMES}\s{{1,3}}["'`]?$"""), 0.5).otherwise(0.0).alias("assigned"),
        before.rlike(PUBLIC).cast("double").alias("public"),
        before.rlike("[\"'`]$").cast("double").alias("quoted"),
        F.col("after").rlike(r"^\W*\s+\p{L}").cast("double").alias("word_after"),
    )


def clear_cases(found: DataFrame) -> DataFrame:
    """Candidates that need no reader to label: ``secret`` is 1 for issued formats and assigned irregular values,
    0 for plain numbers, paths, named public values, program code, values made of words and ordinary words that nothing assigns."""
    value, assigned = F.col("value"), F.col("assigned") == 1
    code = value.rlike(r"^[$%]?[{(\[]|^[\w.]+[(\[]|^\$\w+$")
    mixed = value.rlike(r"[A-Za-z]") & value.rlike("[0-9]")
    irregular = mixed | (F.col("transitions") > 0.3) | ((F.col("vowels") < 0.2) & (F.col("digits") < 1) & (F.col("length") >= 8))
    given = (assigned & irregular) | ((F.col("assigned") > 0) & mixed & (F.col("length") >= 8))
    secret = value.rlike(ISSUED) | (given & ~code & ~value.rlike(r"\s") & (F.col("word_cover") < 0.5))
    word = value.rlike(r"^\p{L}[\p{Ll}'-]*$") & (F.col("vowels") >= 0.2)
    plain = ~assigned & ((F.col("digits") == 1) | word)
    harmless = plain | code | (F.col("public") == 1) | (F.col("in_path") == 1) | (F.col("word_cover") > 0.5)
    return found.withColumn("secret", F.when(secret, 1.0).when(harmless, 0.0)).where("secret is not null")


def judged_values(docs: DataFrame, labelled: DataFrame | None, sample: int, trees: int) -> DataFrame:
    """doc_id, text_hash, value and probability of every value that is a credential at one of its occurrences."""
    found = cut(candidates(docs))
    known = clear_cases(found) if labelled is None else labelled
    # As many of either kind as half the sample holds, so that rare secrets are not outnumbered.  They are drawn row by row:
    # a hash of the features would take all of the equal cases, such as numbers of one length, or none.
    picked = [known.where(f"secret = {s}").orderBy(F.rand(7)).limit(sample // 2).select(*FEATURES, "secret") for s in (0, 1)]
    train = cut(picked[0].union(picked[1]))
    # Kinds of secrets that are rare in the corpus are too few to learn from, so clear ones stand without the forest.
    clear = clear_cases(found).where("secret = 1").withColumn("p", F.lit(1.0))
    columns = ["doc_id", "text_hash", "value", "p"]
    if train.select("secret").distinct().count() < 2:
        judged = clear.select(columns)
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=6, seed=7).fit(vectors.transform(train))
        scored = forest.transform(vectors.transform(found)).withColumn("p", vector_to_array("probability")[1])
        judged = scored.where("p >= 0.5").select(columns)
        judged = judged.union(clear.select(columns)) if labelled is None else judged
    return judged.groupBy("doc_id", "text_hash", "value").agg(F.max("p").alias("probability"))


def _place(value: Column) -> Column:
    """Pattern of the places of a value; a short one counts only where it is no part of a longer word."""
    literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.when(F.length(value) >= 16, literal).otherwise(F.concat(F.lit("(?<![A-Za-z0-9])"), literal, F.lit("(?![A-Za-z0-9])")))


def _with_secrets(docs: DataFrame, labelled: DataFrame | None = None, sample: int = 20_000, trees: int = 30) -> DataFrame:
    """``docs`` and ``_found``: the credentials of each row, longest first, or NULL."""
    values = F.sort_array(F.collect_list(F.struct(F.length("value").alias("n"), "value", "probability")), asc=False)
    found = judged_values(docs, labelled, sample, trees).groupBy("doc_id", "text_hash").agg(values.alias("_found"))
    d, f = docs.alias("d"), found.alias("f")
    # The text's hash finds rows without a doc_id, and tells apart those that share one.
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_hash"))
    return d.join(f, same, "left").select("d.*", "f._found")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, sample: int = 20_000, trees: int = 30) -> DataFrame:
    """doc_id, value, start, length and probability of every place of every credential of every row of ``docs`` (doc_id, text, ...).

    ``labelled`` has :data:`FEATURES` and ``secret`` (0 or 1) of known findings,
    of which up to ``sample`` train the forest; by default they are the
    :func:`clear_cases` of ``docs``, whose secrets are also findings themselves.
    NULL and empty texts have no findings.  Rows that repeat a doc_id are searched one by one.
    """
    rows = _with_secrets(docs.select("doc_id", "text"), labelled, sample, trees).select("doc_id", "text", F.explode("_found").alias("v"))
    # The text between the places of a value tells where they are.
    starts = _starts(F.split("text", _place(F.col("v.value")), -1), F.col("v.n"))
    places = rows.select("doc_id", "v.*", F.explode(F.slice(starts, 2, F.size(starts))).alias("next"))
    return places.select("doc_id", "value", (F.col("next") - F.col("n")).alias("start"), F.col("n").alias("length"), "probability")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a credential in the documents, named by its hash so that the report leaks none."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "length", F.sha2("value", 256).alias("value_sha256"), "probability")


def masked_secrets(spark: SparkSession, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every credential replaced by ``mask`` and n_chars brought up to date; no row is dropped."""
    literal = F.lit(mask.replace("\\", r"\\").replace("$", r"\$"))
    # Longest first, so that no secret is cut by a shorter one inside it.
    text = F.aggregate("_found", F.col("text"), lambda t, v: F.regexp_replace(t, _place(v["value"]), literal))
    joined = _with_secrets(docs).withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(text))
    size = F.when(F.col("_found").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return joined.withColumn("n_chars", size).select(docs.columns)
