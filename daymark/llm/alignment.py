"""Align the tokens of two tokenizers over the same texts, and count which ids meet."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from sentencepiece import SentencePieceProcessor

from daymark.llm.tokens import Vocabulary, encoder
from daymark.session import scratch_dir

IDS = 1 << 16
COMMON_PAIRS = 1_000_000
PAIRS_AT_ONCE = 4_000_000

ALIGNED = """n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string,
    pairs binary, times binary"""
SUMS = "n_best long, count_sum long, rare array<struct<pair: long, times: long>>"


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id of a sentencepiece model stands for: U+2581 is a space, <0xHH> one byte."""
    return [
        bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()
        for number, piece in ((number, pieces.id_to_piece(number)) for number in range(pieces.vocab_size()))
    ]


def shared_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both lists of the ends that both have, in order."""
    at_a, at_b = ({end: at for at, end in enumerate(ends)} for ends in (ends_a, ends_b))
    shared = sorted(at_a.keys() & at_b.keys())
    a, b = (np.fromiter(map(at.__getitem__, shared), np.int64, len(shared)) for at in (at_a, at_b))
    return a, b


def links_of(ends_a: np.ndarray, ends_b: np.ndarray, last_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of positions whose tokens overlap, group by group.

    Within a group no two ends are equal, so each end but the last starts one more link.
    """
    inner = np.ones(len(ends_b), bool)
    inner[last_b] = False  # groups end for both; count these ends once
    ends = np.sort(np.concatenate([ends_a, ends_b[inner]]), kind="stable")
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)


def _group_texts(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, names: np.ndarray) -> str:
    """Groups as `a1,a2|b1;a3|b2,b3`. `names` has each number followed by `,`, by `|` and by `;`."""
    follow_a, follow_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    follow_a[last_a], follow_b[last_b] = 1, 2
    before_a = np.concatenate([[0], last_b[:-1] + 1])  # B tokens in earlier groups
    place_a = np.arange(len(a)) + np.repeat(before_a, np.diff(last_a, prepend=-1))
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    parts = np.empty(len(a) + len(b), object)
    parts[place_a], parts[place_b] = names[follow_a, a], names[follow_b, b]
    return "".join(parts.tolist())[:-1]


def aligned_tokens(text: Column, vocabulary: Vocabulary, piece_model: bytes, keep_groups: bool) -> Column:
    """Encode each text by both tokenizers and align them; the id pairs that meet are kept as arrays."""
    ranks = Vocabulary(vocabulary.ranks, {})  # strings of added tokens are plain text here

    @pandas_udf(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode, pieces = encoder(ranks), SentencePieceProcessor(model_proto=piece_model)
        bytes_b = piece_bytes(pieces)
        lengths_a, lengths_b = np.zeros(IDS, np.int64), np.array([len(piece) for piece in bytes_b])
        for token, number in ranks.ranks.items():
            lengths_a[number] = len(token)
        names = np.array([[f"{number}{follow}" for number in range(IDS)] for follow in ",|;"], object)
        for texts in batches:
            yield pd.DataFrame([one(text, encode, pieces, bytes_b, lengths_a, lengths_b, names) for text in texts])

    def one(
        text: str | None,
        encode: Callable[[str], list[int]],
        pieces: SentencePieceProcessor,
        bytes_b: list[bytes],
        lengths_a: np.ndarray,
        lengths_b: np.ndarray,
        names: np.ndarray,
    ) -> dict:
        ids_b = pieces.encode(text, num_threads=1) if text else []
        # The other tokenizer's ids always give back the bytes of the text.
        if not ids_b or b"".join(map(bytes_b.__getitem__, ids_b)) != f" {text}".encode():
            return dict(n_a=0, n_b=0, n_groups=0, n_links=0, groups="", groups_sha256="", pairs=b"", times=b"")
        a, b = np.array(encode(f" {text}")), np.array(ids_b)
        ends_a, ends_b = lengths_a[a].cumsum(), lengths_b[b].cumsum()
        last_a, last_b = shared_ends(ends_a.tolist(), ends_b.tolist())
        link_a, link_b = links_of(ends_a, ends_b, last_b)
        pairs, times = np.unique((b[link_b] * IDS + a[link_a]).astype(np.uint32), return_counts=True)
        groups = _group_texts(a, b, last_a, last_b, names)
        return {
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(last_a),
            "n_links": len(link_a),
            "groups": groups if keep_groups else None,
            "groups_sha256": hashlib.sha256(groups.encode()).hexdigest(),
            "pairs": pairs.tobytes(),
            "times": times.astype(np.uint32).tobytes(),
        }

    return align(text)


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each id pair in one task's texts, in one or more parts."""

    def total() -> tuple[np.ndarray, np.ndarray]:
        pairs, at = np.unique(np.concatenate(held_pairs), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate(held_times), len(pairs)).astype(np.int64)

    held_pairs, held_times, held = [], [], 0
    for batch in batches:
        for pairs, times in zip(batch["pairs"], batch["times"]):
            held_pairs.append(np.frombuffer(pairs, np.uint32))
            held_times.append(np.frombuffer(times, np.uint32).astype(np.int64))
            held += len(held_pairs[-1])
            if held >= PAIRS_AT_ONCE:
                pairs, times = total()
                if len(pairs) * 2 > PAIRS_AT_ONCE:
                    yield pd.DataFrame({"pair": pairs.astype(np.int64), "links": times})
                    pairs, times = pairs[:0], times[:0]
                held_pairs, held_times, held = [pairs], [times], len(pairs)
    if held:
        pairs, times = total()
        yield pd.DataFrame({"pair": pairs.astype(np.int64), "links": times})


def _sums(pairs: Column, times: Column, common: pd.DataFrame) -> Column:
    """Sums over a text's links of the counts in `common`; pairs that it lacks are returned."""
    known, links, best = common["pair"].to_numpy(), common["links"].to_numpy(), common["is_best"].to_numpy()

    @pandas_udf(SUMS)
    def sums(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        rows = []
        for own, counts in zip(pairs, times):
            own, counts = np.frombuffer(own, np.uint32).astype(np.int64), np.frombuffer(counts, np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
            found = known[at] == own if len(known) else np.zeros(len(own), bool)
            at, here = at[found], counts[found]
            rare = [{"pair": p, "times": n} for p, n in zip(own[~found].tolist(), counts[~found].tolist())]
            rows.append(((here * best[at]).sum() if len(at) else 0, (here * links[at]).sum() if len(at) else 0, rare))
        return pd.DataFrame(rows, columns=["n_best", "count_sum", "rare"])

    return sums(pairs, times)


def align_tokenizers(
    docs: DataFrame,
    vocabulary: Vocabulary,
    piece_model: bytes,
    keep_groups: bool = True,
    common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Align the tokens that a byte-level BPE (A) and a sentencepiece model (B) give for each text.

    Takes `doc_id` and `text`; other columns are ignored. Both encode the text after one space, without
    special tokens. Where a token of A and one of B end at the same byte, a group ends. Two tokens are
    linked when their bytes overlap. All links of the corpus are counted by id pair: the counts show which
    id of A stands for an id of B. A first pass stores each text's pairs; a second one adds up their
    counts. The `common_pairs` most frequent counts are sent to every task, the others are joined.

    Returns one row per input row: doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair
    is the most frequent of its B id, ties included), count_sum (the counts of all links), groups (text:
    ids of A and B, `a1,a2|b1;a3|b2,b3`; NULL without `keep_groups`) and groups_sha256. Texts that are NULL
    or empty, or that B changes, have no tokens: zeros and empty strings.
    """
    if max(vocabulary.ranks.values(), default=0) >= IDS:
        raise ValueError("the vocabulary has ids that do not fit 16 bits")
    spark = docs.sparkSession
    path = scratch_dir(spark, "aligned-tokens")
    aligned = aligned_tokens(F.col("text"), vocabulary, piece_model, keep_groups)
    rows = docs.select("doc_id", aligned.alias("found"), F.expr("uuid()").alias("row"))
    rows.select("row", "doc_id", "found.*").write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)
    summed = texts.select("pairs", "times").mapInPandas(_summed, "pair long, links long")
    same_piece = Window.partitionBy(F.shiftright("pair", 16))
    counts = summed.groupBy("pair").agg(F.sum("links").alias("links"))
    counts = counts.withColumn("is_best", F.col("links") == F.max("links").over(same_piece))
    path = scratch_dir(spark, "pair-counts")
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    common = counts.orderBy(F.desc("links"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    path = scratch_dir(spark, "pair-sums")
    sums = _sums(F.col("pairs"), F.col("times"), common).alias("sums")
    texts.withColumn("sums", sums).drop("pairs", "times").write.parquet(path)
    texts = spark.read.parquet(path)
    rare = texts.select("row", F.explode("sums.rare").alias("own")).join(counts, F.col("own.pair") == F.col("pair"))
    rare = rare.groupBy("row").agg(
        F.sum(F.col("own.times") * F.col("is_best").cast("long")).alias("rare_best"),
        F.sum(F.col("own.times") * F.col("links")).alias("rare_sum"),
    )
    return texts.join(rare, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("sums.n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("sums.count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups",
        "groups_sha256",
    )
