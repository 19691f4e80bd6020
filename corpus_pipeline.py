"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes what the one before it kept. The first four return documents
with their columns unchanged; the last returns one row of token ids per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm import bpe, exact_dedup, mixing, quality, simhash
from indexflow.llm.tables import saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: three-word shingles, two bits apart at most."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat documents until the sources have their target weights."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``source``, ``n_tokens``, ``ids``."""
    content = bpe.vocabulary_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.select("doc_id", "source", bpe.encode(F.col("text"), content).alias("ids")).select(
        "doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
