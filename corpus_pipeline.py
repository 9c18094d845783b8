"""Prepare the documents table for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that the stage before it kept, and
returns a DataFrame that is written as Parquet and read again for the next one. All stages but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import exact_copies, mixing, packing, quality, queries, simhash
from daymark.session import scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.filter(quality.quality_score(F.col("text"), model) >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Select documents by the mixture's weights. Each is taken once: a repeat would be a copy again."""
    mixed = mixing.mix_sources(
        docs, queries.mixture_levels(), queries.MIX_WEIGHTS, queries.MIX_BUDGET, max_epochs=1, seed=1
    )
    return mixed.drop("mix_epoch")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the selected documents into training sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the checkpoint folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
