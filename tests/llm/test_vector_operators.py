"""Near copies, embedding links, packing and the quality model against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from daymark.llm import components, embeddings, packing, quality, simhash, tokens


def smallest_connected(count, pairs):
    parent = list(range(count))

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(node) for node in range(count)]


def test_connected_components(spark):
    pick = random.Random(2)
    pairs = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(0, i) for i in range(200, 260)]
    pairs += [(i, i + 1) for i in range(300, 360)]
    edges = spark.createDataFrame([*pairs, (None, 5)], "a long, b long")
    found = dict(map(tuple, components.connected_components(edges).collect()))
    expected = smallest_connected(361, pairs)
    assert [found.get(node, node) for node in range(361)] == expected
    assert components.connected_components(edges.limit(0)).count() == 0


def test_fingerprints():
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \t", 3) == 0
    assert simhash.fingerprint("One  Two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint("É b c", 3) == xxhash.xxh64_intdigest("É b c".encode(), 42)
    words = [str(i % 97) for i in range(simhash.SHINGLES_AT_ONCE + 500)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words), 3) == bits


@pytest.mark.parametrize("part_size", [simhash.PART_SIZE, 40])
def test_close_fingerprints(spark, part_size):
    pick = np.random.default_rng(4)
    made = [0, 1]
    for base in pick.integers(0, 2**63, 25).tolist():
        for _ in range(60):
            flips = pick.integers(0, 64, pick.integers(0, 5)).tolist()
            made.append(base ^ sum({1 << bit for bit in flips}))
    prints = pick.permutation(np.unique(np.array(made, np.uint64)))
    table = pd.DataFrame({"print": prints.view(np.int64), "rep": np.arange(len(prints))})
    edges = simhash.close_fingerprints(spark.createDataFrame(table), max_bits=2, node_size=50, part_size=part_size)
    found = dict(map(tuple, components.connected_components(edges).collect()))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2).tolist()
    assert [found.get(i, i) for i in range(len(prints))] == smallest_connected(len(prints), near)


def test_near_copies_of_odd_texts(spark):
    docs = spark.createDataFrame([(3, None), (2, ""), (9, "a b c d"), (7, "A b  C d"), (None, "a b c d"), (1, "q r s")], "doc_id long, text string")
    rows = {(row["doc_id"], row["component_id"]) for row in simhash.near_copies(docs).collect()}
    assert rows == {(3, 2), (2, 2), (9, 7), (7, 7), (None, 7), (1, 1)}
    assert simhash.near_copies(docs.limit(0)).count() == 0
    more = docs.unionAll(spark.createDataFrame([(None, "only here"), (1, "another text"), (7, "q r s")], docs.schema))
    kept = {tuple(row) for row in simhash.drop_near_copies(more).collect()}
    assert {(2, ""), (7, "A b  C d"), (None, "only here")} <= kept and not {(3, None), (9, "a b c d")} & kept
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_close_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_SIZE", 60)
    pick = np.random.default_rng(1)
    spread = pick.choice([0, 0.05, 0.12, 0.3], 500)[:, None]
    vectors = (np.repeat(pick.normal(size=(25, 8)), 20, 0) + pick.normal(size=(500, 8)) * spread).astype(np.float32)
    vectors[40:60] = vectors[40]
    labels = pick.integers(0, 2, 500).tolist()
    rows = [(i, vector, label) for i, (vector, label) in enumerate(zip(vectors.tolist(), labels))]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(500 + i, vector, 0) for i, vector in enumerate(odd)] + [(506, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    exact = vectors.astype(float)
    lengths = np.linalg.norm(exact, axis=1)
    close = (exact @ exact.T / lengths / lengths[:, None] >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(close, False)
    groups = smallest_connected(507, np.argwhere(close).tolist())
    links = [*close.sum(axis=0).tolist(), *[0] * 7]
    expected = {(i, links[i], groups[i], groups[i] == i) for i in range(507)}
    found = embeddings.close_vectors(table, block=16)
    assert {tuple(row) for row in found.collect()} == expected
    assert embeddings.close_vectors(table.limit(0)).count() == 0


def test_pivots_keep_most_vectors_out_of_most_cells(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("embedding")
    units = np.array([row["embedding"] for row in rows.collect()], float)
    pivots = units[:64] / np.linalg.norm(units[:64], axis=1, keepdims=True)
    visits = rows.select(F.size(embeddings.cells_of(F.col("embedding"), pivots, 0.98)).alias("n")).agg(F.avg("n"))
    assert visits.first()[0] < 20


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_ids_equal_the_tokenizer(vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = tokens.encoder(vocabulary)
    pick = random.Random(8)
    parts = ["a", " ", "  ", "\n", "\t", "é", "ß", "'ll", "'S", "12", "<|endoftext|>", "日本", "🙂", " ", "word", "!?"]
    for _ in range(500):
        text = "".join(pick.choices(parts, k=30))
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids
    assert encode(" " * 1_500_000)


@pytest.mark.parametrize("targets", [None, {"s1": 3.0, "s2": 1.0}])
def test_packing_round_trip(spark, vocabulary, targets):
    pick = random.Random(6)
    rows = [(i, "word " * pick.randrange(90), f"s{pick.choice([1, 1, 1, 2, 3])}") for i in range(300)]
    rows += [(300, None, None), (301, "", "s1"), (302, "long " * 5000, "s2"), (7, "a repeated id", "s1")]
    rows += [(None, "no id", "s1"), (2**62 + 1, "a large id", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {row["doc_id"] for row in packing.pack_documents(docs, vocabulary).collect()} == {row[0] for row in rows}
    pieces = packing.pack_documents(docs, vocabulary, targets, window=128, quantum=32).toPandas()
    encode = tokens.encoder(vocabulary)
    pieces = pieces.sort_values(["sequence_id", "offset"])
    sizes = pieces.groupby("sequence_id")["length"].sum()
    assert sizes.index.tolist() == list(range(len(sizes))) and (sizes[:-1] == 128).all()
    running = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (running == pieces["offset"]).all()
    for doc_id, text, _ in rows:
        if doc_id is not None and doc_id < 2**53 and doc_id != 7:
            own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
            assert [i for part in own["ids"] for i in part] == [*encode(text or ""), tokens.END_OF_TEXT]
    if targets is None:  # no source is ever more than two turns from its share
        share = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
        taken = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0).cumsum()
        assert (taken.sub(np.outer(sizes.cumsum(), share)).abs() <= 3 * 32).all().all()
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_small_sources_keep_their_targets(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "QUEUES", 3)
    rows = [(i, "word " * 40, f"s{i % 4}") for i in range(400)] + [(400 + i, "word " * 40, "small") for i in range(50)]
    rows += [(450 + i, "word " * 40, None) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = {"s0": 2.0, "s1": 1.0, "small": 1.0, None: 1.0}
    pieces = packing.pack_documents(docs, vocabulary, targets, window=128, quantum=32).toPandas()
    early = pieces[pieces["sequence_id"] < 50].fillna({"source": "none"}).groupby("source")["length"].sum() / (50 * 128)
    assert {source: round(share, 1) for source, share in early.items() if share > 0.02} == {
        "s0": 0.4, "s1": 0.2, "small": 0.2, "none": 0.2
    }
    assert pieces["length"].sum() == pieces.drop_duplicates("doc_id")["doc_tokens"].sum()


def test_quality_model(spark):
    pick = random.Random(9)
    words = ["plain", "words", "of", "a", "good", "text", "that", "reads", "well"]
    rows = []
    for i in range(600):
        text = " ".join(pick.choices(words, k=pick.randrange(5, 80)))
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0)))
    train = spark.createDataFrame(rows[:400], "doc_id long, text string, quality int")
    model = quality.train_quality(train)
    asked = spark.createDataFrame([*rows[400:], (900, None, None), (901, " ", None)], train.schema)
    scored = asked.select("doc_id", "quality", quality.quality_score(F.col("text"), model).alias("score")).toPandas()
    known = scored[scored["quality"].notna()]
    assert ((known["score"] >= 0.3) == known["quality"]).mean() > 0.97
    assert scored["score"].between(0, 1).all()
    assert quality.train_quality(train.limit(0)).scores(np.zeros((2, len(quality.FEATURES)))).tolist() == [0.5, 0.5]


def test_pairs_of_features_are_learned():
    """Neither feature alone tells the label; both together do."""
    pick = np.random.default_rng(3)
    features = pick.random((4000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)
    model = quality.fit_quality(features[:3000], labels[:3000], pairs=1)
    assert ((model.scores(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
