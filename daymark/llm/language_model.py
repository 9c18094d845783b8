"""Score whole texts by a recurrent language model and by single word counts."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm import recurrent
from daymark.session import scratch_dir

END = b""  # closes every text; no word is empty
SMOOTHING = 0.1
ENDINGS = 32  # classes of words outside the model's vocabulary, by their last two bytes
CHUNK_BYTES = 16 << 20
LEAST_LEARNED = 1_000_000
TOKENS_PER_TRAINER = 1_000_000
ROUNDS = 3
MODELS_PER_TASK = 32

CHUNKS = """chunk long, doc_ids array<long>, learned array<boolean>, lengths array<long>, tokens binary,
    words array<binary>, counts array<long>"""
SCORES = """doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"""


class Corpus(NamedTuple):
    """Counts over the training texts: all tokens, distinct ones, and how words map to the model's symbols."""

    tokens: int
    distinct: int
    symbols: dict[bytes, int]
    counts: np.ndarray
    ending_mass: np.ndarray

    def symbols_of(self, words: list[bytes]) -> np.ndarray:
        known = self.symbols.get
        return np.fromiter(
            (recurrent.WORDS + crc32(word[-2:]) % ENDINGS if (at := known(word)) is None else at for word in words),
            np.int64,
            len(words),
        )


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, in chunks with a dictionary of their own and its training counts."""

    def chunk() -> pa.RecordBatch:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        numbers = np.concatenate(tokens)
        training = numbers[np.repeat(np.array(learned, bool), lengths)]
        row = {
            "chunk": uuid.uuid4().int >> 65,
            "doc_ids": ids,
            "learned": learned,
            "lengths": lengths.tolist(),
            "tokens": numbers.tobytes(),
            "words": list(dictionary),
            "counts": np.bincount(training, minlength=len(dictionary)).tolist(),
        }
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
        types += [pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    def empty() -> tuple:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        return numbers, [], [], [], 0

    dictionary, ids, learned, tokens, size = empty()
    for batch in batches:
        for doc_id, learns, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = [*(text or b"").lower().split(), END]  # of bytes: A-Z and ASCII white space only
            tokens.append(np.fromiter(map(dictionary.__getitem__, words), np.int32, len(words)))
            ids.append(doc_id)
            learned.append(learns)
            size += len(text or b"")
            if size >= CHUNK_BYTES:
                yield chunk()
                dictionary, ids, learned, tokens, size = empty()
    if ids:
        yield chunk()


def _corpus(places: DataFrame) -> Corpus:
    """Totals of the corpus and its most frequent words, from one row per known word."""
    known = places.filter("is_first AND total > 0")
    ending = F.pmod(F.crc32(F.substring("word", -2, 2)), F.lit(ENDINGS)).cast("int")
    endings = known.groupBy(ending.alias("ending")).agg(F.sum("total").alias("total"), F.count("*").alias("words"))
    totals = np.zeros((ENDINGS, 2))
    for row in endings.collect():
        totals[row["ending"]] = row["total"], row["words"]
    tokens, distinct = totals.sum(axis=0).astype(int).tolist()
    words = known.orderBy(F.desc("total"), "word").limit(recurrent.WORDS).select("word", "total").collect()
    for word, total in words:
        totals[crc32(word[-2:]) % ENDINGS] -= total, 1
    counts = np.zeros(recurrent.WORDS + ENDINGS)
    counts[: len(words)] = [total for _, total in words]
    counts[recurrent.WORDS :] = totals[:, 0]
    mass = totals[:, 0] + SMOOTHING * (totals[:, 1] + 1)  # one more for all words never seen
    return Corpus(tokens, distinct, {bytes(word): at for at, (word, _) in enumerate(words)}, counts, mass)


def _lessons(corpus: Corpus, trainers: int):
    """A chunk's training texts, all of them, as symbols of the recurrent model."""

    def lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, learned, lengths, tokens, words in zip(*(column.to_pylist() for column in batch.columns)):
                taken = np.repeat(np.array(learned, bool), lengths)
                symbols = corpus.symbols_of(words)[np.frombuffer(tokens, np.int32)[taken]].astype(np.int16)
                ends = np.flatnonzero(symbols == corpus.symbols[END]) + 1  # parts are cut between texts
                cuts = ends[np.searchsorted(ends, np.arange(TOKENS_PER_TRAINER, len(symbols), TOKENS_PER_TRAINER))]
                for at, part in enumerate(np.split(symbols, cuts)):
                    row = {"trainer": [(chunk + at) % trainers], "symbols": [part.tobytes()]}
                    yield pa.RecordBatch.from_pydict(row)

    return lessons


def _trainer(weights: recurrent.Weights, end: int, part: int, least: int):
    def trained(lessons: pd.DataFrame) -> pd.DataFrame:
        symbols = np.frombuffer(b"".join(sorted(lessons["symbols"])), np.int16).astype(np.int64)
        own = np.array_split(symbols, ROUNDS)[part]
        flat = np.concatenate([v.ravel() for v in recurrent.train(weights, own, end, least).values()])
        return pd.DataFrame({"trainer": lessons["trainer"][:1], "tokens": [len(own)], "weights": [flat.tobytes()]})

    return trained


def _mean(models: pd.DataFrame) -> pd.DataFrame:
    """One model from several, by the tokens that each has read."""
    shares = models["tokens"].to_numpy(float) / max(1, models["tokens"].sum())
    mean = sum(share * np.frombuffer(flat, np.float32) for share, flat in zip(shares, models["weights"]))
    flat = np.asarray(mean, np.float32).tobytes()
    return pd.DataFrame({"trainer": models["trainer"][:1], "tokens": [models["tokens"].sum()], "weights": [flat]})


def _train(chunks: DataFrame, corpus: Corpus) -> recurrent.Weights:
    """Train in parallel on parts of the corpus; after each round, the models' mean goes on."""
    weights = recurrent.new_weights(corpus.counts)
    if END not in corpus.symbols:
        return weights
    trainers = -(-corpus.tokens // TOKENS_PER_TRAINER)
    path = scratch_dir(chunks.sparkSession, "lessons")
    columns = chunks.select("chunk", "learned", "lengths", "tokens", "words")
    columns.mapInArrow(_lessons(corpus, trainers), "trainer long, symbols binary").write.parquet(path)
    lessons = chunks.sparkSession.read.parquet(path)
    schema = "trainer long, tokens long, weights binary"
    for part in range(ROUNDS):
        learn = _trainer(weights, corpus.symbols[END], part, LEAST_LEARNED // ROUNDS)
        models, left = lessons.groupBy("trainer").applyInPandas(learn, schema), trainers
        while left > 1:
            left = -(-left // MODELS_PER_TASK)
            group = F.pmod("trainer", F.lit(left)).alias("trainer")
            models = models.select(group, "tokens", "weights").groupBy("trainer").applyInPandas(_mean, schema)
        flat, at = np.frombuffer(models.first()["weights"], np.float32), 0
        for name, values in weights.items():
            weights[name] = flat[at : at + values.size].reshape(values.shape)
            at += values.size
    return weights


def _scorer(corpus: Corpus, weights: recurrent.Weights):
    """Scores of one chunk's texts, from the corpus-wide counts of its words."""

    def scores(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        row = {name: chunk[name][0] for name in chunk.column_names}
        count = np.zeros(len(row["words"]))
        count[totals["at"].to_numpy()] = totals["total"].to_numpy()
        tokens, lengths = np.frombuffer(row["tokens"].as_py(), np.int32), row["lengths"].values.to_numpy()
        starts = np.cumsum(lengths) - lengths
        symbols = corpus.symbols_of(row["words"].as_py())
        base = np.log10((count + SMOOTHING) / (corpus.tokens + SMOOTHING * (corpus.distinct + 1)))
        other = symbols >= recurrent.WORDS
        within = np.zeros(len(count))
        within[other] = np.log10((count[other] + SMOOTHING) / corpus.ending_mass[symbols[other] - recurrent.WORDS])
        found = recurrent.score_documents(weights, symbols[tokens], lengths, corpus.symbols.get(END, 0))
        return pa.table(
            {
                "doc_id": row["doc_ids"].values,
                "learned": row["learned"].values,
                "n_tokens": lengths,
                "n_known": np.add.reduceat((count > 0).astype(np.int64)[tokens], starts),
                "base_score": np.add.reduceat(base[tokens], starts),
                "score": np.add.reduceat(within[tokens], starts) + found / np.log(10),
            }
        )

    return scores


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every whole text of `docs` by models that learn from the rows where `learns` is true.

    Takes `doc_id` (long) and `text`; other columns are ignored. Tokens are the words between ASCII white
    space, A-Z in lower case, then one end. All training texts are counted. `base_score` is the log10
    probability of a text by these counts alone, each raised by 0.1. `score` is that of a gated recurrent
    network, which predicts a class of words from its state, then the word. The most frequent words have
    places in these classes; others are grouped by their last letters and told apart by their counts.

    The network learns from every training text, and reads a small corpus more than once. Parts
    are learned in parallel from common weights, and their mean goes on, in three rounds. Texts are held
    in chunks of about 16 MB, and a task scores one chunk at a time, so memory is bounded.

    Returns one row per input row: doc_id, learned (the row was used for learning), n_tokens, n_known
    (tokens that a training text has), train_tokens, base_score, score. A NULL text counts as empty, and
    a NULL condition as false. Without training texts, all words are equally unknown.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "word-chunks")
    rows = docs.select("doc_id", F.coalesce(learns, F.lit(False)), F.col("text").cast("binary"))
    rows.mapInArrow(_encoded, CHUNKS).write.parquet(path)
    chunks = spark.read.schema(CHUNKS).parquet(path)
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry"))
    same_word = Window.partitionBy("word")
    places = entries.select("chunk", "at", F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
    places = places.select(
        "chunk",
        "at",
        "word",
        F.sum("count").over(same_word).alias("total"),
        (F.col("chunk") == F.min("chunk").over(same_word)).alias("is_first"),
    )
    path = scratch_dir(spark, "word-counts")
    places.write.parquet(path)
    places = spark.read.parquet(path)
    corpus = _corpus(places)
    weights = _train(chunks, corpus)
    totals = places.select("chunk", "at", "total").groupBy("chunk")
    scored = chunks.drop("counts").groupBy("chunk").cogroup(totals).applyInArrow(_scorer(corpus, weights), SCORES)
    return scored.select(
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
