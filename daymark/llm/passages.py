"""Remove passages that repeat an earlier document, word for word, from documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm.exact_copies import normalised
from daymark.session import ensure_checkpoint_dir

WINDOW = 13
FIRST_LENGTH = 8  # the first level's windows have at most this many words
SALTS = 1 << 20
COPY_SALTS = 256

_STEP, _MIX_A, _MIX_B = (np.uint64(odd) for odd in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def levels(window: int) -> list[int]:
    """Window lengths from short to long, each at most twice the one before; the last is `window`."""
    lengths = [window]
    while lengths[0] > FIRST_LENGTH:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every run of `length` consecutive words, from the words' hashes."""
    count = max(0, len(hashes) - length + 1)
    runs = np.zeros(count, np.uint64)
    for at in range(length if count else 0):
        runs = runs * _STEP + hashes[at : at + count]
    runs = (runs ^ (runs >> np.uint64(30))) * _MIX_A
    runs = (runs ^ (runs >> np.uint64(27))) * _MIX_B
    return runs ^ (runs >> np.uint64(31))


def anchors(hashes: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every run of `window` words, the least hash of the runs of `length` words inside it.

    Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a window
    needs a look only if its anchor occurs elsewhere. At the full length it is the window's hash.
    """
    runs = window_hashes(hashes, length)
    count = max(0, len(hashes) - window + 1)
    least = runs[:count].copy()
    for at in range(1, window - length + 1):
        np.minimum(least, runs[at : at + count], out=least)
    return least


def covered(hashes: np.ndarray, window: int, repeated: np.ndarray) -> np.ndarray:
    """Mark the words inside any window whose hash is in `repeated`."""
    starts = np.flatnonzero(np.isin(window_hashes(hashes, window), repeated))
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return change.cumsum()[:-1] > 0


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").split()


def _unsigned(hashes: list[int] | None) -> np.ndarray:
    return np.array([] if hashes is None else hashes, np.int64).view(np.uint64)


def _candidates(length: int, before: int | None, window: int) -> Callable:
    """Rows of hash and doc_id for one level, from texts and the anchors that repeat at `before`.

    What a batch of documents can settle by itself leaves it with a salt, so that a passage in most
    documents sends one open row per batch to the task that compares its hash.
    """

    def rows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text, repeated in zip(batch["doc_id"], batch["text"], batch["repeated"]):
                words = word_hashes(_words(text))
                hashes = anchors(words, length, window)
                if before is not None:
                    hashes = hashes[np.isin(anchors(words, before, window), _unsigned(repeated))]
                hashes = np.unique(hashes)
                found.append(hashes)
                ids.append(np.full(len(hashes), doc_id, np.int64))
            hashes, docs = np.concatenate(found), np.concatenate(ids)
            order = np.lexsort((docs, hashes))
            hashes, docs = hashes[order], docs[order]
            # Rows that share a doc_id are one document: its hashes count once.
            other = np.ones(len(hashes), bool)
            other[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
            hashes, docs = hashes[other], docs[other]
            again = np.zeros(len(hashes), bool)
            again[1:] = hashes[1:] == hashes[:-1]
            settled = again.copy()
            if length < window:  # here the first document counts as repeated too
                settled[:-1] |= again[1:]
                opening = np.flatnonzero(settled & ~again)
                hashes, docs = np.append(hashes, hashes[opening]), np.append(docs, docs[opening])
                settled = np.append(settled, np.zeros(len(opening), bool))
            salts = np.where(settled, 1 + docs % SALTS, 0).astype(np.int32)
            yield pd.DataFrame({"hash": hashes.view(np.int64), "doc_id": docs, "salt": salts})

    return rows_of


def _repeated(rows: DataFrame, earlier_only: bool) -> DataFrame:
    """Per document, the hashes that another document has too (or an earlier one)."""
    same = Window.partitionBy("hash", "salt")
    if earlier_only:
        elsewhere = F.min("doc_id").over(same) < F.col("doc_id")
    else:
        elsewhere = F.count(F.lit(1)).over(same) > 1
    kept = rows.withColumn("elsewhere", elsewhere).filter("salt > 0 or elsewhere")
    return kept.groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))


def full_repeats(rows: DataFrame) -> DataFrame:
    """`doc_id` of the documents whose words are, from first to last, those of an earlier one.

    Where rows share a doc_id, every one of them must repeat an earlier document.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Used twice: the digests are stored, so that the texts are read once.
    digests = rows.select("doc_id", F.sha2(F.trim(normalised(F.col("text"))), 256).alias("digest")).checkpoint()
    # A text with many copies meets its first document in as many tasks as it has salts.
    salt = F.pmod(F.hash("doc_id"), F.lit(COPY_SALTS))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.collect_set(salt).alias("salts"))
    firsts = firsts.select("digest", "first", F.explode("salts").alias("salt"))
    judged = digests.withColumn("salt", salt).join(firsts, ["digest", "salt"])
    judged = judged.groupBy("doc_id").agg(F.bool_and(F.expr("first < doc_id")).alias("repeats"))
    return judged.filter("repeats").select("doc_id")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a run of `window` words that also starts in an earlier document.

    Takes `doc_id` and `text`; other columns are ignored. Earlier means a smaller doc_id, and runs
    are judged on the input, not on what is left. Repeats are found level by level: runs of a few
    words first, and only those that occur in more than one document are extended to twice the
    length, up to `window`. Documents that repeat an earlier one in full are settled before the
    first level: all their runs start there.

    Returns one row per input row: doc_id, n_words, n_removed, text (the kept words joined by one
    space). A NULL text has no words. Rows with a NULL doc_id are earlier than none and keep all
    their words; rows that share a doc_id count as one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Each join below shuffles these same rows by doc_id, so Spark shuffles the texts once.
    rows = texts.filter("doc_id is not null")
    repeats = full_repeats(rows)
    fresh = rows.join(repeats, "doc_id", "left_anti").withColumn("repeated", F.lit(None).cast("array<long>"))
    before = None
    for length in levels(window):
        if before is not None:
            fresh = rows.join(known, "doc_id")
        found = fresh.mapInPandas(_candidates(length, before, window), "hash long, doc_id long, salt int")
        known, before = _repeated(found, earlier_only=length == window), length

    def kept_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, full, repeated in batch.itertuples(index=False):
                words = _words(text)
                if full and len(words) >= window:
                    gone = np.ones(len(words), bool)
                elif repeated is None:
                    gone = np.zeros(len(words), bool)
                else:
                    gone = covered(word_hashes(words), window, _unsigned(repeated))
                kept = b" ".join([word for word, out in zip(words, gone.tolist()) if not out])
                rows.append((doc_id, len(words), int(gone.sum()), kept.decode("utf-8")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    nothing = F.lit(None).cast("array<long>")
    gone = known.select("doc_id", F.lit(False).alias("full_repeat"), "repeated").unionAll(
        repeats.select("doc_id", F.lit(True), nothing)
    )
    unnamed = texts.filter("doc_id is null").select("doc_id", "text", F.lit(False), nothing)
    judged = rows.join(gone, "doc_id", "left").unionAll(unnamed)
    return judged.mapInPandas(kept_words, "doc_id long, n_words long, n_removed long, text string")
