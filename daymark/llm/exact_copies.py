"""Exact deduplication of whole texts that stays even when one text fills much of the table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.session import ensure_checkpoint_dir

SALTS = 32


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def exact_copies(
    docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Find the documents whose normalised texts are identical, and the one of each group to keep.

    Takes `doc_id` and `text`; other columns are ignored. Copies are combined in three steps, and
    each compares the full text, not only its digest: within every task before the shuffle,
    then per digest and salt, then per digest over all salts. A text that fills a third of the
    table therefore reaches its last task as one row per salt.

    Returns one row per input row: doc_id, keep_id (the group's smallest doc_id), group_size,
    kept, text_sha256. A NULL text counts as empty. Rows with a NULL doc_id are counted in their
    group, and kept only if the group has no other rows. Rows that repeat a doc_id and text are
    all kept or all dropped.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = normalised(F.col("text"))
    rows = docs.select("doc_id", body.alias("body"), digest(body).alias("digest"))
    salted = (
        rows.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
        .groupBy("digest", "salt", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    texts = _merge(salted.repartition("digest"), "digest", "body")
    winners = texts.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("texts"),
    )
    winners = winners.checkpoint()
    groups = rows.join(winners.filter("texts = 1").drop("texts"), "digest")
    clashes = winners.filter("texts > 1").select("digest")
    if not clashes.isEmpty():
        # Different texts with one digest: group these few by the text itself.
        mixed = rows.join(clashes, "digest", "left_semi")
        each = mixed.groupBy("digest", "body").agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        groups = groups.unionByName(mixed.join(each, ["digest", "body"]))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        (F.col("digest") if digest is sha256 else sha256(F.col("body"))).alias("text_sha256"),
    )


def _merge(groups: DataFrame, *keys: str) -> DataFrame:
    return groups.groupBy(*keys).agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of exact copies, with all its columns.

    Where several rows of a group have its smallest doc_id (or all have none), any one of them stays.
    """
    kept = (
        exact_copies(docs)
        .filter("kept")
        .groupBy(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_text"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .checkpoint()
    )
    text = sha256(normalised(docs["text"]))
    same = docs["doc_id"].eqNullSafe(F.col("_kept_id")) & (text == F.col("_kept_text"))
    single = docs.join(kept.filter("_rows = 1"), same, "left_semi")
    tied = kept.filter("_rows > 1")
    if tied.isEmpty():
        return single
    repeats = docs.join(tied, same, "left_semi").withColumn("_kept_text", text)
    return single.unionAll(repeats.dropDuplicates(["doc_id", "_kept_text"]).drop("_kept_text"))
