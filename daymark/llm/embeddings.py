"""Link embedding vectors of the same label that point in nearly the same direction."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from daymark.llm.components import connected_components, join_labels
from daymark.session import ensure_checkpoint_dir

MIN_COSINE = 0.98
CELL_SIZE = 8192
MAX_PIVOTS = 4096
BLOCK = 4096
ROWS_AT_ONCE = 512


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros, which keeps every product."""
    rows = [np.asarray(vector, np.float64) for vector in vectors]
    full = np.zeros((len(rows), max([width, *map(len, rows)])))
    for out, row in zip(full, rows):
        out[: len(row)] = row
    return full


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """True for vectors with a direction: no NULL, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def cells_of(vector: Column, pivots: np.ndarray, min_cosine: float) -> Column:
    """Cells where a vector is compared: first its own, the one of the nearest pivot, then others.

    Distances are between unit vectors, where the cosine limit is a distance r. Let p and q be the
    nearest pivots of x and y. A vector between x and y is as far from p as from q, so if x is within r
    of y, it is within r of these vectors: (|x q|^2 - |x p|^2) / (2 |p q|) <= r. x visits every cell q
    with a lower number for which this holds, and each close pair meets in just one cell.
    """
    limit = np.sqrt(2 - 2 * min_cosine) + 1e-9
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    @pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        units = _unit(_matrix(vectors, pivots.shape[1]))
        centres = np.zeros((len(pivots), units.shape[1]))
        centres[:, : pivots.shape[1]] = pivots
        squares = 2 - 2 * units @ centres.T
        own = squares.argmin(axis=1)
        near = squares - squares.min(axis=1, keepdims=True) <= 2 * limit * between[own] + 1e-9
        return pd.Series([[home, *np.flatnonzero(row[:home])] for home, row in zip(own.tolist(), near)])

    return cells(vector)


def _links(min_cosine: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Links within one block: for each vector its linked copies and the least id connected."""
        vectors = _matrix(group["vector"])
        lengths = np.linalg.norm(vectors, axis=1)
        at_home, part = group["at_home"].to_numpy(bool), group["part"].to_numpy()
        copies, reps = group["copies"].to_numpy(np.int64), group["rep"].to_numpy(np.int64)
        order = np.argsort(reps, kind="stable")
        rank = np.empty(len(reps), np.int64)
        rank[order] = np.arange(len(reps))
        labels, linked = np.arange(len(reps)), np.zeros(len(reps), np.int64)
        first = np.flatnonzero(part == part.min())
        second = first if part.min() == part.max() else np.flatnonzero(part == part.max())
        if second is first and group["low"].iloc[0] != group["high"].iloc[0]:  # the other part is empty
            return pd.DataFrame({"a": reps[:0], "b": reps[:0], "links": linked[:0]})
        for at in range(0, len(first), ROWS_AT_ONCE):
            rows = first[at : at + ROWS_AT_ONCE]
            cosines = vectors[rows] @ vectors[second].T / lengths[rows, None] / lengths[None, second]
            near = (cosines >= min_cosine) & (at_home[rows, None] | at_home[None, second])
            if second is first:
                near &= rows[:, None] < second[None, :]
            i, j = np.nonzero(near)
            i, j = rows[i], second[j]
            np.add.at(linked, i, copies[j])
            np.add.at(linked, j, copies[i])
            labels = join_labels(labels, rank[i], rank[j])
        found = np.flatnonzero(linked)
        return pd.DataFrame({"a": reps[found], "b": reps[order[labels[rank[found]]]], "links": linked[found]})

    return links


def close_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Find every pair of vectors with the same label and a cosine of at least `min_cosine`.

    Takes `vec_id`, `embedding` and `label`; other columns are ignored. Equal vectors are joined as
    one. Pivots, at most MAX_PIVOTS vectors, partition the rest into cells that are joined
    independently; a cell with more than `block` vectors is joined in pairs of blocks, so no task
    holds more than two. Cosines are computed in double precision.

    Returns one row per input row: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id connected by links) and kept (vec_id = component_id). Vectors without a label
    or a direction (NULL, zero, NULL or non-finite components) have no links.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), "label")
    fit = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    classes = (
        rows.filter(fit)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    count = min(MAX_PIVOTS, -(-classes.count() // CELL_SIZE))
    drawn = classes.orderBy(F.xxhash64("vector"), "rep").limit(count).select("vector").toPandas()
    pivots = _unit(_matrix(drawn["vector"])) if count else np.zeros((1, 1))
    members = (
        classes.select("*", F.posexplode(cells_of(F.col("vector"), pivots, min_cosine)).alias("visit", "cell"))
        .withColumn("at_home", F.col("visit") == 0)
        .drop("visit")
    )
    parts = members.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    blocks = (
        members.join(parts, ["label", "cell"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    links = (
        blocks.groupBy("label", "cell", "low", "high")
        .applyInPandas(_links(min_cosine), "a long, b long, links long")
        .checkpoint()
    )
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(links)
    found = (
        classes.join(counts, classes["rep"] == counts["a"], "left")
        .join(components, classes["rep"] == components["node"], "left")
        .select(
            F.col("label").alias("_label"),
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "rep").alias("component_id"),
        )
    )
    same = fit & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return rows.join(found, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
