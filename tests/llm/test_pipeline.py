"""All stages of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"
SECRET = "ghp_" + "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8"  # made up, not a real credential


def _write(spark, folder, documents, labels):
    spark.createDataFrame(documents, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")


def test_pipeline_packs_clean_documents_once(spark, scratch_dir):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    prose = lambda: " ".join(rng.choices(words, k=80))
    junk = lambda: " ".join(rng.choices(["$$$", "%%", "1&1", "<<>>", "#|#"], k=80))
    texts = {i: prose() if i % 4 else junk() for i in range(400)}
    texts[401] = texts[1]
    texts[402] = f'{prose()} token = "{SECRET}" {prose()}'
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t)) for i, t in texts.items()]
    rows += [rows[2], (None, prose(), "en", "s1", 1), (403, None, None, None, None), (404, "", "en", "s1", 0)]
    _write(spark, scratch_dir, rows, [(i, int(i % 4 > 0), 0) for i in range(300)] + [(None, 1, None), (1, None, 1)])

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    good = {i for i in range(400) if i % 4}
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    selected = corpus_pipeline.select_quality(spark, docs, scratch_dir)
    assert selected.columns == docs.columns and None in ids(selected)
    assert len(good & ids(selected)) > 0.95 * len(good) and len(set(range(400)) & ids(selected) - good) < 5
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert single.columns == docs.columns and len({1, 401} & ids(single)) == 1 and good - {1} <= ids(single)
    masked = corpus_pipeline.mask_credentials(spark, docs, scratch_dir)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where(F.col("text").contains(SECRET)).count() == 0

    pieces = corpus_pipeline.run(spark, scratch_dir).toPandas()
    assert not pieces.fillna(-1).duplicated(["doc_id", "sequence_id", "start"]).any()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 4096).all()
    packed = set(pieces["doc_id"].dropna().astype(int))
    assert len(packed & good) > 100 and len(packed & {1, 401}) < 2 and packed <= ids(selected)


def test_pipeline_of_empty_tables(spark, scratch_dir):
    _write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).agg(F.count("*")).first()[0] == 0
