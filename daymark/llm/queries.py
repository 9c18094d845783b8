"""Corpus operators applied to the tables of a folder, with production parameters.

Each function takes (spark, tables_dir), where tables_dir holds one `<name>.parquet` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import (
    alignment,
    embeddings,
    exact_copies,
    language,
    language_model,
    mixing,
    packing,
    passages,
    quality,
    secrets,
    shards,
    simhash,
    tokens,
)

QUALITY_THRESHOLD = 0.3

# Mixture of the training data: general crawl, reference works and community sites, then languages.
CRAWL = ["src0"]
REFERENCE = ["src1", "src2", "src3", "src4"]
MIX_WEIGHTS = {
    ("crawl",): 2.0,
    ("reference",): 3.0,
    ("community",): 5.0,
    **{(domain, "en"): 4.0 for domain in ("crawl", "reference", "community")},
}
MIX_BUDGET = 0.8


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(one_in: int = 5) -> Column:
    """One in `one_in` documents, by doc_id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % one_in == 0


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of exact copies and whether the document stays."""
    return exact_copies.exact_copies(_read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of near-equal bytes, equal texts together."""
    return shards.balanced_shards(_read(spark, tables_dir, "documents"), shards=24)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locate credentials in every document; the character models learn from the same documents."""
    docs = _read(spark, tables_dir, "documents")
    return secrets.find_secrets(docs, secrets.labelled_strings(docs))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language from samples of the languages in the training fold."""
    docs = _read(spark, tables_dir, "documents")
    samples = language.language_samples(docs.filter(~held_out()))
    found = language.predicted_language(F.col("text"), samples)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train the quality model on a sample of the labelled documents outside the held-out fold."""
    return quality.train_quality(quality.labelled_sample(docs, labels.filter(~held_out())))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality and predict its label."""
    docs = _read(spark, tables_dir, "documents")
    model = quality_model(docs, _read(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def mixture_levels() -> list[Column]:
    """A document's place in the mixture: domain, language, source."""
    source = F.col("source")
    domain = F.when(source.isin(CRAWL), "crawl").when(source.isin(REFERENCE), "reference").otherwise("community")
    return [domain, F.col("lang"), source]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mixture, small sources read up to three times."""
    docs = _read(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(docs, mixture_levels(), MIX_WEIGHTS, MIX_BUDGET, max_epochs=3, seed=1)
    return mixed.select("doc_id", "lang", "source", mixing.word_count(F.col("text")).alias("words"), "mix_epoch")


def vocabulary() -> tokens.Vocabulary:
    """The vocabulary byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, without its ids."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"), vocabulary(), keep_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    return simhash.near_copies(_read(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to nearly equal vectors of its label, and its group."""
    return embeddings.close_vectors(_read(spark, tables_dir, "embeddings"), min_cosine=0.98)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that an earlier document has; digests of what is left."""
    cleaned = passages.remove_repeats(_read(spark, tables_dir, "documents"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of a byte-level BPE and a sentencepiece vocabulary in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    docs = _read(spark, tables_dir, "documents")
    return alignment.align_tokenizers(docs, vocabulary(), pieces, keep_groups=False).drop("groups")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by language models that learn from nine in ten of them."""
    scored = language_model.score_texts(_read(spark, tables_dir, "documents"), learns=~held_out(10))
    return scored.select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
