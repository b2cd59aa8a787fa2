"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents for the next
one, with the columns it was given; the last returns packed sequences.
``folder`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from acqlens.llm.common import read_table, shared_folder
from acqlens.llm.importance import good_documents
from acqlens.llm.mixing import mixed_corpus
from acqlens.llm.packing import pack
from acqlens.llm.secrets import masked_secrets
from acqlens.llm.simhash import without_near_duplicates


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that read unlike the labelled good ones."""
    return good_documents(spark, docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(spark, docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace keys and passwords in the texts."""
    return masked_secrets(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents so that sources meet their target weights."""
    return mixed_corpus(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
