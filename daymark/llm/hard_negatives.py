"""Find, for pairs of like vectors, the unlike vectors that score nearly as high."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from daymark.session import ensure_checkpoint_dir

STEPS = 256
LARGEST = 1 << 22
EXACT_SINGLE = 1 << 24  # single precision holds whole numbers up to here
QUERIES_PER_BLOCK = 8192
ROWS_PER_BLOCK = 8192
QUERIES_AT_ONCE = 256
GROUPS = 64
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
FOUND_COLUMNS = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]


def whole_vector(vector: Column, steps: int = STEPS) -> Column:
    """Components rounded down to whole 1/`steps`, so that scores are exact in any order of addition.

    NULL for vectors that are NULL, or hold a NULL, NaN, infinite or huge component (beyond 2^22 steps).
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) * steps < LARGEST), F.lit(False)))
    return F.when(usable, scaled)


def packed_vector(vector: Column, width: int) -> Column:
    """The whole-numbered vector, filled with zeros to `width`, as single-precision bytes, which hold it exactly."""

    @pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        full = np.zeros((len(vectors), width), np.float32)
        for out, vector in zip(full, vectors):
            out[: len(vector)] = vector
        return pd.Series([row.tobytes() for row in full])

    return pack(vector)


def _unpacked(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1)


def _greatest_length(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max()))


def _ranges(scores: pd.Series, least_percent: int, most_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score wanted for each positive of each anchor; places without a positive want none."""
    low = np.full((len(scores), max(map(len, scores))), np.inf)
    high = np.full(low.shape, -np.inf)
    for i, own in enumerate(scores):
        low[i, : len(own)] = np.ceil(own * least_percent / 100)
        high[i, : len(own)] = np.floor(own * most_percent / 100)
    empty = low > high
    low[empty], high[empty] = np.inf, -np.inf
    return low, high


def _least_needed(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """A score for each anchor that the k best rows of each of its ranges reach.

    The k-th best row within the lowest range's upper end is also a lower limit for the higher ranges.
    The best rows of at least k separate groups of rows give such a limit without sorting.
    """
    top = np.where(low <= high, high, np.inf).min(axis=1)
    groups = min(GROUPS, scores.shape[1])
    if groups < k:
        return low.min(axis=1)
    even = scores[:, : scores.shape[1] // groups * groups]
    within = np.where(even <= top.astype(scores.dtype)[:, None], even, -np.inf).reshape(len(scores), -1, groups)
    return np.maximum(low.min(axis=1), np.partition(within.max(axis=1), groups - k, axis=1)[:, groups - k])


def _search(k: int, same_label: bool, percents: tuple[int, int] | None):
    """For a block of anchors and a block of rows: the k best rows in the range of each positive.

    Without `percents` an anchor has one range, which holds every score.
    """

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=FOUND_COLUMNS, dtype=np.int64)]
        if not len(rows) or not len(queries):
            return found[0]
        ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _unpacked(rows["packed"])
        length = _greatest_length(vectors)
        for at in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries.iloc[at : at + QUERIES_AT_ONCE]
            own, anchors = _unpacked(part["packed"]), part["anchor_id"].to_numpy()
            # No part of a product exceeds the lengths' product, so below the limit single precision is exact.
            if _greatest_length(own) * length >= EXACT_SINGLE:
                own = own.astype(float)
            scores = own @ vectors.T.astype(own.dtype, copy=False)
            unwanted = (part["label"].to_numpy()[:, None] == labels) != same_label
            scores[unwanted | (anchors[:, None] == ids)] = -np.inf
            if percents is None:
                low, high = np.full((len(part), 1), -np.inf), np.full((len(part), 1), np.inf)
            else:
                low, high = _ranges(part["positive_scores"], *percents)
            least = np.maximum(_least_needed(scores, low, high, k), np.finfo(np.float32).min)
            i, j = np.nonzero(scores >= least.astype(scores.dtype)[:, None])
            best_first = np.lexsort((ids[j], -scores[i, j], i))
            i, j = i[best_first], j[best_first]
            score = scores[i, j]
            for place in range(low.shape[1]):
                inside = np.flatnonzero((score >= low[i, place]) & (score <= high[i, place]))
                line = i[inside]
                inside = inside[np.arange(len(line)) - np.searchsorted(line, line) < k]
                chosen = part.iloc[i[inside]]
                positive = [0 if percents is None else liked[place] for liked in chosen["positive_ids"]]
                limit = [0 if percents is None else liked[place] for liked in chosen["positive_scores"]]
                values = (chosen["anchor_id"].to_numpy(), positive, limit, ids[j[inside]], score[inside])
                found.append(pd.DataFrame({c: np.asarray(v, np.int64) for c, v in zip(FOUND_COLUMNS, values)}))
        return pd.concat(found)

    return search


def _best_rows(
    queries: DataFrame, points: DataFrame, k: int, same_label: bool, percents: tuple[int, int] | None = None
) -> DataFrame:
    """Compare all anchors with all points, block by block, and rank each range's k best (`rank`, from 1)."""
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    row_blocks = max(1, -(-points.count() // ROWS_PER_BLOCK))

    def dealt(rows: DataFrame, key: str, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_blocks)).cast("int")).withColumn(other, every)

    left = dealt(queries, "anchor_id", "_q", query_blocks, "_r", row_blocks)
    own_columns = points.toDF(*points.columns)  # both sides may come from one table; cogroup mixes up shared columns
    right = dealt(own_columns, "vec_id", "_r", row_blocks, "_q", query_blocks)
    search = _search(k, same_label, percents)
    found = left.groupBy("_q", "_r").cogroup(right.groupBy("_q", "_r")).applyInPandas(search, FOUND)
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Find each anchor's hard negatives: rows of another label that score nearly as high as a positive.

    Takes `vec_id` (long), `embedding` and `label`; other columns are ignored. `anchors` is a condition
    on these columns. A score is the inner product of two vectors in whole 1/256 (`whole_vector`);
    higher scores come first, of equal ones the smaller vec_id. An anchor's positives are its first
    `positives` other rows of the same label. For each, the first `negatives` rows of other labels are
    returned whose score is between `least_percent` and `most_percent` of the positive's.

    Every anchor is scored against every row, once for its positives and once for the negatives of all of
    them, so the work grows with anchors times rows. Results are exact. A task holds one block of anchors
    and one of rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Rows
    without a label, an id or a usable vector take no part. Of rows that share an id, one takes part:
    the one with the smallest label, then vector. Without anchors or rows the result is empty.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = (
        vectors.select("vec_id", "label", whole_vector(F.col("embedding")).alias("vector"), anchors.alias("is_anchor"))
        .filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    width = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    points = usable.select(
        "vec_id", "label", packed_vector(F.col("vector"), width).alias("packed"), "is_anchor"
    ).checkpoint()
    rows = points.drop("is_anchor")
    chosen = points.filter("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "packed")
    no_scores = F.lit(None).cast("array<long>")
    liked = _best_rows(
        chosen.withColumns({"positive_ids": no_scores, "positive_scores": no_scores}), rows, positives, True
    )
    # Both lists come from one, so that their places agree.
    listed = liked.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("liked"))
    queries = listed.checkpoint().join(chosen, "anchor_id").select(
        "anchor_id",
        "label",
        "packed",
        F.col("liked.found_id").alias("positive_ids"),
        F.col("liked.score").alias("positive_scores"),
    )
    return _best_rows(queries, rows, negatives, False, (least_percent, most_percent)).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
