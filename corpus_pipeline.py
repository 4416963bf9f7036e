"""Prepares a folder's documents for training: sound texts, one of each group of near-copies, no secrets, packed.

Each stage takes the rows that the stage before it kept and returns a
DataFrame; all but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.llm.near_copies import near_copy_groups
from replicant.llm.packing import pack
from replicant.llm.quality import sound_documents
from replicant.llm.secret_scan import mask_secrets
from replicant.plans.scratch import scratch_dir


def reject_unsound(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents that the quality rules reject."""
    return sound_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out all but the document of the smallest id in each group of near-copies.

    Rows with equal id and text are one document and stay together; an id on
    different texts is judged text by text.  Rows without an id stay.
    """
    digest = F.xxhash64("text")
    groups = near_copy_groups(docs.select("doc_id", "text", digest.alias("digest")), keep=("digest",))
    others = groups.filter("doc_id <> component").select("doc_id", "digest").distinct()
    return docs.withColumn("digest", digest).join(others, ["doc_id", "digest"], "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks the secrets in every text and counts its characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", reject_unsound),
    ("near_copies", keep_one_of_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn; each one's rows are written before the next reads them."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
