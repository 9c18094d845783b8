"""Score the quality of texts with an additive model of binned features and pairs of features."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SAMPLE_ROWS = 20_000
FEATURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "plain_mark_share",
    "distinct_share",
    "top_word_share",
    "repeat_share",
    "symbol_word_share",
    "distinct_line_share",
)
BINS = 32
ROUNDS = 150
PAIRS = 8
RATE = 0.1
RIDGE = 1.0

_PLAIN_MARKS = np.frombuffer(b".,;:'\"()?-", np.uint8)
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
_MARKS = np.array([c for c in range(33, 127) if not chr(c).isalnum() and c not in _PLAIN_MARKS])
_MARK_SET = frozenset(_MARKS.tolist())


def text_features(text: str | None) -> list[float]:
    """The FEATURES of one whole text; a NULL or blank text has the features of no words: all 0."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shown = len(raw) - int(seen[_SPACES].sum())
    upper = seen[65:91].sum()
    counts = Counter(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        float(np.log1p(len(words))),
        shown / len(words),
        upper / max(1, upper + seen[97:123].sum()),
        seen[48:58].sum() / shown,
        seen[_MARKS].sum() / shown,
        seen[_PLAIN_MARKS].sum() / shown,
        len(counts) / len(words),
        max(counts.values()) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        sum(n for word, n in counts.items() if word[-1] in _MARK_SET) / len(words),
        len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """Lookup tables over binned features; a text's log-odds are the sum of one entry of each."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        codes = binned(features, self.edges)
        total = np.full(len(features), self.base)
        for table, code in zip(self.tables, codes):
            total += table[code]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[codes[a], codes[b]]
        return 1 / (1 + np.exp(-total))


def binned(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [np.searchsorted(edge, column, side="right") for edge, column in zip(edges, features.T)]


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of consecutive bins; place 0 when no split helps."""
    left, held = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gains = left**2 / (held + RIDGE) + (slope.sum() - left) ** 2 / (weight.sum() - held + RIDGE)
    if not len(gains):
        return 0.0, 0
    best = int(np.argmax(gains))
    gain = gains[best] - slope.sum() ** 2 / (weight.sum() + RIDGE)
    return (float(gain), best + 1) if gain > 1e-9 else (0.0, 0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """One shallow tree over the bins of a feature, as the value it gives to each bin."""
    _, cut = _best_cut(slope, weight) if depth else (0.0, 0)
    if not cut:
        return np.full(len(slope), slope.sum() / (weight.sum() + RIDGE))
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that splits each of two features once."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def quarters(c: np.ndarray) -> list[np.ndarray]:
        return [c, c[:, -1:] - c, c[-1:, :] - c, c[-1, -1] - c[:, -1:] - c[-1:, :] + c]

    parts = list(zip(quarters(s), quarters(w)))
    gains = sum(g**2 / (np.maximum(h, 0) + RIDGE) for g, h in parts)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [g[i, j] / (max(h[i, j], 0) + RIDGE) for g, h in parts]
    table = np.empty_like(slope)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :] = values[0], values[1]
    table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values[2], values[3]
    return float(gains[i, j]), table


def fit_quality(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> QualityModel:
    """Boost shallow trees on one feature after the other, then on the pairs that add most.

    Every tree is added, shrunk, to its feature's lookup table. With no rows, or rows of one label
    only, the model gives every text that label's share.
    """
    labels = labels.astype(float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0) for column in features.T]
    codes, sizes = binned(features, edges), [len(edge) + 1 for edge in edges]
    tables = [np.zeros(size) for size in sizes]
    if not 0 < labels.sum() < len(labels):
        return QualityModel(base, edges, tables, [], [])
    total = np.full(len(labels), base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for table, code, size in zip(tables, codes, sizes):
            slope, weight = residuals()
            step = RATE * _tree(np.bincount(code, slope, size), np.bincount(code, weight, size), depth=2)
            table += step
            total += step[code]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        slope, weight = residuals()
        cell, shape = codes[a] * sizes[b] + codes[b], (sizes[a], sizes[b])
        sums = (np.bincount(cell, part, sizes[a] * sizes[b]).reshape(shape) for part in (slope, weight))
        return _pair_tree(*sums)

    chosen = sorted(combinations(range(len(sizes)), 2), key=lambda pair: -pair_tree(*pair)[0])[:pairs]
    pair_tables = [np.zeros((sizes[a], sizes[b])) for a, b in chosen]
    for _ in range(rounds):
        for (a, b), table in zip(chosen, pair_tables):
            step = RATE * pair_tree(a, b)[1]
            table += step
            total += step[codes[a], codes[b]]
    return QualityModel(base, edges, tables, chosen, pair_tables)


def train_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on `text` and `quality` (0 or 1) of at most `sample_rows` labelled rows.

    `labelled` should hold no more rows than that; `labelled_sample` draws them. Features are
    computed by the tasks; only these numbers reach the driver. Rows with another or a NULL label
    teach nothing.
    """

    @pandas_udf("array<double>")
    def features_of(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    rows = labelled.filter("quality in (0, 1)").limit(sample_rows)
    table = rows.select(features_of("text").alias("features"), F.col("quality").cast("int")).toPandas()
    features = np.array(table["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort([*features.T, table["quality"].to_numpy(float)])  # the same model in any row order
    return fit_quality(features[order], table["quality"].to_numpy(float)[order])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and labels of at most `sample_rows` labelled documents, drawn by the hash of doc_id.

    The drawn labels are small enough to be sent to every task, so the texts are not shuffled.
    """
    drawn = (
        labels.filter("quality in (0, 1) and doc_id is not null")
        .select(F.col("doc_id"), F.col("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text has label 1; NULL and blank texts get one too."""

    @pandas_udf("double")
    def score_of(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(text) for text in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.scores(features))

    return score_of(text)
