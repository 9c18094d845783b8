"""Token alignment, hard negatives and language-model scores against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daymark.llm import alignment, hard_negatives, language_model, recurrent, tokens

ODD = ["", None, " ", "two words", "two words", "Ünïcode 💡 and\tTABS\n\n", "a▁b", "<|endoftext|> x", "the " * 4000, "0" * 300]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    """Real documents and odd ones, with columns whose names the operators use themselves."""
    rows = [tuple(row) for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(150).collect()]
    rows += [(10_000 + at, text) for at, text in enumerate(ODD)]
    frame = spark.createDataFrame([(*row, 7, "x") for row in rows], "doc_id long, text string, score long, row string")
    return rows, frame.repartition(3)


# ---- token alignment ------------------------------------------------------------------
def plainly_aligned(text, a_tokens, b_tokens):
    """Groups and links by comparing every pair of byte ranges near each other."""
    ends_a, ends_b = ([*accumulate(len(piece) for _, piece in side)] for side in (a_tokens, b_tokens))
    shared = set(ends_a) & set(ends_b)
    groups, links, j = [[[], []]], [], 0
    for (a, piece), end in zip(a_tokens, ends_a):
        start = end - len(piece)
        while ends_b[j] <= start:
            j += 1
        k = j
        while k < len(b_tokens) and ends_b[k] - len(b_tokens[k][1]) < end:
            links.append((a, b_tokens[k][0]))
            k += 1
    for side, (side_tokens, ends) in enumerate(((a_tokens, ends_a), (b_tokens, ends_b))):
        group = 0
        for (number, _), end in zip(side_tokens, ends):
            if len(groups) <= group:
                groups.append([[], []])
            groups[group][side].append(str(number))
            group += end in shared
    return ";".join("|".join(map(",".join, group)) for group in groups), len(groups), links


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 50])
def test_alignment(spark, texts, common_pairs):
    rows, frame = texts
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = tokens.read_vocabulary(f"{folder}/byte_bpe_50k.json")
    bytes_of = {number: token for token, number in vocabulary.ranks.items()}
    piece_bytes = alignment.piece_bytes(pieces)

    expected, pairs = {}, Counter()
    for doc_id, text in rows:
        a = [(i, bytes_of[i]) for i in byte_level.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece_bytes[i]) for i in pieces.encode(text)] if text else []
        if text and b"".join(piece for _, piece in b) == f" {text}".encode():
            groups, count, links = plainly_aligned(text, a, b)
            expected[doc_id] = (len(a), len(b), count, groups, links)
            pairs.update(links)
    best = Counter()
    for (_, b), count in pairs.items():
        best[b] = max(best[b], count)

    found = alignment.align_tokenizers(frame, vocabulary, model, common_pairs=common_pairs).collect()
    assert len(found) == len(rows) and len(expected) > 150
    for row in found:
        n_a, n_b, n_groups, groups, links = expected.get(row["doc_id"], (0, 0, 0, "", []))
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, n_groups, len(links))
        assert row["groups"] == groups
        assert row["groups_sha256"] == (hashlib.sha256(groups.encode()).hexdigest() if links else "")
        assert row["n_best"] == sum(pairs[link] == best[link[1]] for link in links)
        assert row["count_sum"] == sum(pairs[link] for link in links)
    assert alignment.align_tokenizers(frame.limit(0), vocabulary, model).count() == 0


# ---- hard negatives -------------------------------------------------------------------
def test_hard_negatives(spark, monkeypatch):
    """Made-up vectors: clusters, equal vectors, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "QUERIES_PER_BLOCK", 30)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(6, 10))
    rows = []
    for i in range(400):
        vector = (centres[i % 6] + pick.normal(0, 0.4, 10)).tolist() if i % 9 else [0.5] * 10
        rows.append((i, vector, int(pick.integers(3)), "x"))
    rows += [(400, None, 1, "x"), (450, [float("nan")] * 10, 1, "x"), (500, [None] * 10, 1, "x"), (550, [1.0] * 10, None, "x")]
    rows += [(600, [1.0] * 7, 1, "x"), (650, [], 2, "x"), (3, rows[3][1], rows[3][2], "x"), (None, [1.0] * 10, 1, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string").repartition(5)

    used = {i: (label, [math.floor(256 * x) for x in vector] + [0] * (10 - len(vector)))
            for i, vector, label, _ in rows
            if i is not None and vector is not None and label is not None and all(x is not None and x == x for x in vector)}
    expected = set()
    for anchor in (i for i in used if i % 50 == 0):
        scores = {i: sum(map(int.__mul__, vector, used[anchor][1])) for i, (_, vector) in used.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if used[i][0] == used[anchor][0]][:4]:
            limit = scores[positive]
            hard = [i for i in order if used[i][0] != used[anchor][0] and 50 * limit <= 100 * scores[i] <= 95 * limit][:3]
            expected |= {(anchor, positive, at + 1, i, limit, scores[i]) for at, i in enumerate(hard)}
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0, positives=4)
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(expected) > 60
    assert set(got) == expected
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_an_anchor_is_scored_once_for_all_its_positives(spark, monkeypatch):
    """Made-up vectors, some too long for exact scores in single precision."""
    pick = np.random.default_rng(5)
    lengths = np.where(np.arange(300) % 3 == 0, 900.0, 1.0)[:, None]
    rows = [(i, vector.tolist(), i % 4) for i, vector in enumerate(pick.normal(size=(300, 6)) * lengths)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    searched = []
    best_rows = hard_negatives._best_rows

    def noted(queries, *rest):
        searched.append(queries.count())
        return best_rows(queries, *rest)

    monkeypatch.setattr(hard_negatives, "_best_rows", noted)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert searched == [30, 30]
    vectors = [[math.floor(256 * x) for x in vector] for _, vector, _ in rows]
    assert len(found) > 100
    for row in found:
        for other, score in ((row["positive_id"], row["positive_score"]), (row["negative_id"], row["negative_score"])):
            assert score == sum(map(int.__mul__, vectors[row["anchor_id"]], vectors[other]))


# ---- language model -------------------------------------------------------------------
def test_recurrent_gradients():
    pick = np.random.default_rng(1)
    symbols = recurrent.WORDS + 8
    weights = {name: value.astype(float) for name, value in recurrent.new_weights(pick.integers(1, 99, symbols)).items()}
    given, targets = pick.integers(0, symbols, (2, 5, 4))
    given[2, 1] = end = 3
    start = np.zeros((4, recurrent.HIDDEN))

    def loss():
        state, total = start, 0
        for symbol, target in zip(given, targets):
            state = recurrent._step(weights, np.where((symbol == end)[:, None], 0, state), symbol)[0]
            total -= recurrent.log_probabilities(weights, state, target).sum()
        return total / targets.size

    _, slopes = recurrent._gradients(weights, start, given, targets, end)
    for name, slope in slopes.items():
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, around = weights[name][place], []
        for step in (1e-5, -1e-5):
            weights[name][place] = value + step
            around.append(loss())
        weights[name][place] = value
        assert slope[place] == pytest.approx((around[0] - around[1]) / 2e-5, rel=1e-4)


def test_probabilities_add_up_and_windows_hand_on_their_state(monkeypatch):
    pick = np.random.default_rng(2)
    weights = recurrent.new_weights(pick.integers(1, 99, recurrent.WORDS + 4))
    every = np.arange(recurrent.WORDS + 4)
    state = np.repeat(pick.normal(size=(1, recurrent.HIDDEN)).astype(np.float32), len(every), axis=0)
    assert np.exp(recurrent.log_probabilities(weights, state, every)).sum() == pytest.approx(1, abs=1e-4)
    lengths = np.array([1, 700, 3, 90])
    symbols = pick.integers(0, len(every), lengths.sum())
    whole = recurrent.score_documents(weights, symbols, lengths, 0)
    monkeypatch.setattr(recurrent, "TOKENS_AT_ONCE", 5)
    assert recurrent.score_documents(weights, symbols, lengths, 0) == pytest.approx(whole, rel=1e-6)


def test_text_scores(spark, texts):
    """Counts and base scores equal plain ones, over chunks of a few texts."""
    rows, frame = texts
    learned = {doc_id for doc_id, _ in rows if doc_id % 10}
    words = {doc_id: [*(text or "").encode().lower().split(), b""] for doc_id, text in rows}
    counts = Counter(word for doc_id in learned for word in words[doc_id])
    total = sum(counts.values())
    found = language_model.score_texts(frame, F.col("doc_id") % 10 != 0).collect()
    assert sorted(row["doc_id"] for row in found) == sorted(words)
    for row in found:
        own = words[row["doc_id"]]
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in own)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(word in counts for word in own))
        assert (row["learned"], row["train_tokens"]) == (row["doc_id"] in learned, total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] < 0
    assert language_model.score_texts(frame.limit(0), F.lit(True)).count() == 0
    alone = language_model.score_texts(frame.filter("doc_id >= 10000"), F.lit(None).cast("boolean")).collect()
    assert {row["n_known"] for row in alone} == {0} and len(alone) == len(ODD)


def test_the_model_predicts_held_out_texts_better_than_counts(spark):
    """Made-up sentences in which each word tells much of the next."""
    pick = random.Random(1)
    follow = {word: [f"w{pick.randrange(40)}" for _ in range(3)] for word in (f"w{i}" for i in range(40))}
    rows = []
    for doc_id in range(1500):
        word, text = "w0", []
        for _ in range(60):
            word = pick.choice(follow[word])
            text.append(word)
        rows.append((doc_id, " ".join(text)))
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 != 0)
    base, score = scored.filter(~F.col("learned")).agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.8 * base  # both are negative


def test_the_network_learns_from_every_training_text():
    """Texts made up for the test: each training text's words reach a trainer, whole and once."""
    texts = [b"one two", None, b"three", b"one one four"] * 500
    learned = [True, True, False, True] * 500
    rows = pa.RecordBatch.from_pydict({"doc_id": range(2000), "learned": learned, "text": pa.array(texts, pa.binary())})
    (chunk,) = language_model._encoded(iter([rows]))
    symbols = {language_model.END: 0, b"one": 1, b"two": 2, b"three": 3, b"four": 4}
    corpus = language_model.Corpus(8 * 500, 4, symbols, np.zeros(0), np.zeros(0))
    columns = chunk.select(["chunk", "learned", "lengths", "tokens", "words"])
    lessons = list(language_model._lessons(corpus, 3)(iter([columns])))
    read = np.frombuffer(b"".join(part["symbols"][0].as_py() for part in lessons), np.int16)
    assert read.tolist() == [1, 2, 0, 0, 1, 1, 4, 0] * 500
