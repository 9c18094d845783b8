"""Connected components of graphs that only fit the cluster, and of arrays that fit a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.session import ensure_checkpoint_dir


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups that pairs of positions connect; a group's label is its smallest position."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they are connected to.

    Takes edges `a`, `b` (long) and returns `node`, `component_id` for every node that has an edge
    to another. Alternates two steps until nothing changes: link each node's larger neighbours,
    then its smaller ones, to the smallest. Neither collects a node's neighbours, so a node may be
    linked to most of the graph. Edges with a NULL end are ignored. Every round is checkpointed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    found = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    found = found.distinct().checkpoint()
    before = None
    while (now := _fingerprint(found)) != before:
        before = now
        both = found.unionAll(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_smallest(both), "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "smallest").alias("b"))
            .distinct()
        )
        least = _smallest(larger)
        smaller = larger.join(least, "a").filter("b != smallest").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
        found = smaller.unionAll(least.select("a", F.col("smallest").alias("b"))).distinct().checkpoint()
    roots = found.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return found.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionAll(roots)


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("smallest"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
