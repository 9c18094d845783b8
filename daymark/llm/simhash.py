"""Group documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from daymark.llm.components import connected_components, join_labels
from daymark.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
NODE_SIZE = 8192
PART_SIZE = 1 << 20
MOST_NODES = 4096
LEAF_PAIRS = 32
FRONTIER = 1 << 16
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a whole text's word shingles, as an unsigned 64-bit number.

    ASCII letters are lower-cased and words are separated by ASCII white space. A bit is set if
    more than half of the shingles' XXH64 values have it. A text with fewer words than a shingle
    is one shingle; without words (or NULL) it has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, count = xxhash.xxh64_intdigest, max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = zip(*[part[i:] for i in range(min(shingle_words, len(words)))])
        hashes = np.array([digest(b" ".join(shingle), SEED) for shingle in shingles], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def simhash(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints as signed longs with the same 64 bits."""

    @pandas_udf("long")
    def fingerprint_of(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return fingerprint_of(text)


def close_pairs(left: np.ndarray, right: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of two sorted arrays of distinct fingerprints within `budget` bits.

    Both arrays are binary tries: a node is a run of fingerprints that share their leading bits.
    Pairs of nodes are traversed together, one bit at a time, with the number of bits in which
    their prefixes differ; a pair over the budget is dropped with everything below it. Pairs of
    small nodes are compared directly. At most FRONTIER pairs of nodes are expanded at once.
    """
    root = np.array([[0, len(left), 0, len(right), 0]], np.int64).T
    stack = [(root, BITS - 1)] if len(left) and len(right) else []
    while stack:
        nodes, bit = stack.pop()
        if nodes.shape[1] > FRONTIER:
            stack += [(nodes[:, :FRONTIER], bit), (nodes[:, FRONTIER:], bit)]
            continue
        sizes = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = sizes <= LEAF_PAIRS
        if small.any():
            a, _, c, d, _ = nodes[:, small]
            pair = np.repeat(np.arange(len(a)), sizes[small])
            nth = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
            i, j = a[pair] + nth // (d - c)[pair], c[pair] + nth % (d - c)[pair]
            near = np.bitwise_count(left[i] ^ right[j]) <= budget
            yield i[near], j[near]
            nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            continue
        a, b, c, d, differ = nodes
        one = np.uint64(1) << np.uint64(bit)
        # Within a node, fingerprints with this bit set follow those without.
        middle_left = np.searchsorted(left, (left[a] & ~(one | (one - np.uint64(1)))) | one)
        middle_right = np.searchsorted(right, (right[c] & ~(one | (one - np.uint64(1)))) | one)
        children = np.concatenate(
            [
                [a, middle_left, c, middle_right, differ],
                [middle_left, b, middle_right, d, differ],
                [a, middle_left, middle_right, d, differ + 1],
                [middle_left, b, c, middle_right, differ + 1],
            ],
            axis=1,
        )
        alive = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)
        stack.append((children[:, alive], bit - 1))


def close_fingerprints(
    prints: DataFrame, max_bits: int, node_size: int = NODE_SIZE, part_size: int = PART_SIZE
) -> DataFrame:
    """Edges `a`, `b` that connect the `rep` of distinct fingerprints within `max_bits`.

    Takes `print` (long, distinct) and `rep` (long). The top of the trie is cut into nodes of about
    `node_size` fingerprints, or up to `part_size` in a table with many. Each node is joined with itself and with the nodes whose prefix
    differs in at most `max_bits` bits: their fingerprints visit the lower-numbered node. Where many
    fingerprints share their leading bits, a node is split into parts of about `part_size`, joined
    two at a time. A task returns no more edges than it has fingerprints, however many are close.
    """
    count = prints.count()
    # Every level of depth copies fingerprints to more nodes: once there are nodes for all tasks, they grow instead.
    node_size = max(node_size, min(part_size, count // MOST_NODES))
    depth = max(0, (count // node_size).bit_length())
    visits = _masks(depth, max_bits)
    home = F.shiftrightunsigned("print", BITS - depth).cast("long") if depth else F.lit(0).cast("long")
    placed = (
        prints.withColumn("home", home)
        .withColumn("mask", F.explode(F.lit(visits).cast("array<long>")))
        .withColumn("node", F.col("home").bitwiseXOR(F.col("mask")))
        .filter("node <= home")
        .select("print", "rep", "node", (F.col("mask") == 0).alias("at_home"))
    )
    parts = placed.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"))
    blocks = (
        placed.join(parts, "node")
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    )

    def join_node(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(print=group["print"].to_numpy(np.int64).view(np.uint64)).sort_values("print")
        prints, at_home = group["print"].to_numpy(), group["at_home"].to_numpy(bool)
        reps, rank = np.unique(group["rep"].to_numpy(np.int64), return_inverse=True)
        labels = np.arange(len(reps))
        low, high = (group["part"] == group["low"]).to_numpy(), (group["part"] == group["high"]).to_numpy()
        sides = [(low & at_home, high)]
        if not low.all():  # two parts: visitors in the first also meet residents of the second
            sides.append((low & ~at_home, high & at_home))
        for left, right in sides:
            left, right = np.flatnonzero(left), np.flatnonzero(right)
            for i, j in close_pairs(prints[left], prints[right], max_bits):
                labels = join_labels(labels, rank[left[i]], rank[right[j]])
        linked = np.flatnonzero(labels != np.arange(len(reps)))
        return pd.DataFrame({"a": reps[linked], "b": reps[labels[linked]]})

    return blocks.groupBy("node", "low", "high").applyInPandas(join_node, "a long, b long")


def _masks(depth: int, max_bits: int) -> list[int]:
    masks = {0}
    for _ in range(max_bits):
        masks |= {mask | 1 << bit for mask in masks for bit in range(depth)}
    return sorted(masks)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Every row's doc_id, a hash of its text, its fingerprint and its group."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle_words).alias("print")
    ).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("rep"))
    components = connected_components(close_fingerprints(prints.filter("rep is not null"), max_bits))
    groups = prints.join(components, prints["rep"] == components["node"], "left").select(
        "print", F.coalesce("component_id", "rep").alias("component_id")
    )
    return rows.join(groups, "print")


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents that are connected by fingerprints at most `max_bits` apart.

    Takes `doc_id` and `text`; other columns are ignored. Equal fingerprints are joined as one, so
    many copies cost no more than one. Returns one row per input row: doc_id, fingerprint (16
    hexadecimal digits) and component_id, the smallest doc_id of the group. Texts without words
    (or NULL) share the fingerprint 0. Rows with a NULL doc_id belong to their fingerprint's group,
    whose id is NULL if no row with that fingerprint has one.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group of near copies, with all its columns.

    The document with the group's smallest doc_id stays, and where several texts have that id, one
    of them. Rows with a NULL doc_id stay only if no other row has their fingerprint. Rows that
    repeat both doc_id and text stay together: drop exact copies first.
    """
    unnamed = F.when(F.col("doc_id").isNull(), F.col("print"))
    kept = (
        _grouped(docs, shingle_words, max_bits)
        .filter("doc_id <=> component_id")
        .groupBy(F.col("doc_id").alias("_kept_id"), unnamed.alias("_unnamed"))
        .agg(F.min("text_hash").alias("_kept_text"))
    )
    same = docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(docs["text"]) == kept["_kept_text"])
    return docs.join(kept, same, "left_semi")
