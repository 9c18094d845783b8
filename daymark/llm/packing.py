"""Pack documents into full training sequences that keep the sources' target proportions."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.running import running_total
from daymark.llm.tokens import Vocabulary, token_ids
from daymark.session import scratch_dir

WINDOW = 2048
QUANTUM = 256
QUEUES = 256
RATE_UNITS = 1 << 20

PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids array<int>"
)


def turn_positions(
    queue: np.ndarray, turn: np.ndarray, totals: list[int], rates: list[int], quantum: int
) -> np.ndarray:
    """Where the queues' turns start in the packed stream of all tokens.

    Each turn serves the queue that is furthest behind its target: turn i of a queue is due at
    (2i + 1) / rate, and the tokens before it are those of every turn due earlier. This needs only
    each queue's total, so any task can place any turn, and what a queue lacks in one sequence is
    made up in the next, whichever task writes it.
    """
    rate = np.array(rates, np.int64)[queue]
    position = np.zeros(len(queue), np.int64)
    for other, (total, other_rate) in enumerate(zip(totals, rates)):
        due = (2 * turn + 1) * other_rate - (other >= queue)  # on a tie the first queue goes first
        position += np.minimum(total, quantum * ((due // rate + 1) // 2))
    return position


def cut_pieces(
    first: np.ndarray, tokens: np.ndarray, queue: np.ndarray, totals: list[int], rates: list[int], window: int, quantum: int
) -> pd.DataFrame:
    """Cut documents, given by their place in their queue, into pieces of one sequence each.

    Returns doc (its index), start, length and position in the packed stream, in document order.
    """
    turns = (first + tokens - 1) // quantum - first // quantum + 1
    doc = np.repeat(np.arange(len(first)), turns)
    turn = first[doc] // quantum + np.arange(len(doc)) - np.repeat(np.cumsum(turns) - turns, turns)
    begin = np.maximum(first[doc], turn * quantum)
    length = np.minimum(first[doc] + tokens[doc], (turn + 1) * quantum) - begin
    position = turn_positions(queue[doc], turn, totals, rates, quantum) + begin - turn * quantum
    room = window - position % window
    over = np.flatnonzero(length > room)
    pieces = pd.DataFrame(
        {
            "doc": np.concatenate([doc, doc[over]]),
            "start": np.concatenate([begin - first[doc], (begin - first[doc] + room)[over]]),
            "length": np.concatenate([np.minimum(length, room), (length - room)[over]]),
            "position": np.concatenate([position, (position + room)[over]]),
        }
    ).sort_values(["doc", "start"], ignore_index=True)
    # Neighbours that also meet in their sequence are one piece.
    ends = pieces["position"] + pieces["length"]
    meets = (pieces["doc"] == pieces["doc"].shift()) & (pieces["position"] == ends.shift())
    piece = (~meets | (pieces["position"] % window == 0)).cumsum()
    return pieces.groupby(piece, sort=False).agg(
        doc=("doc", "first"), start=("start", "first"), length=("length", "sum"), position=("position", "first")
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    targets: dict[str, float] | None = None,
    window: int = WINDOW,
    quantum: int = QUANTUM,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack all documents into sequences of `window` tokens; only the last may be shorter.

    Takes `doc_id`, `text` and `source`; other columns are ignored. Every source has a queue,
    served in turns of `quantum` tokens by deficit: sequences hold the sources in proportion to
    `targets` (by default their share of all tokens, so that no queue runs dry early), and a
    source's shortfall carries over to the next sequence. Queues that run dry leave their share
    to the others. Every source with a target has its own queue, and so have the largest others up
    to QUEUES - 1 in all. The rest share one, in hashed order, where each keeps its share on average.

    Returns one row per piece: doc_id, source, start (the document's ids before it), length,
    ids_crc32 (of its ids as 32-bit little-endian integers), doc_tokens, sequence_id, offset, ids
    (NULL unless `keep_ids`).
    A document has the ids of its text and one end-of-text id; NULL texts are empty, a NULL source
    is a source of its own, and repeated rows are packed as often as they occur.
    """
    if not 0 < quantum <= window:
        raise ValueError("quantum must be from 1 to window")
    spark = docs.sparkSession
    path = scratch_dir(spark, "token-ids")
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        token_ids(F.col("text"), vocabulary).alias("ids"),
    ).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path).withColumn("tokens", F.expr("cast(octet_length(ids) / 2 as long)"))
    # pandas would turn long ids beside a NULL into floats and round them.
    encoded = encoded.withColumn("unnamed", F.col("doc_id").isNull()).fillna(0, "doc_id")

    by_source = encoded.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    named = targets or {}
    is_named = F.when(F.col("source").isNull(), None in named).otherwise(
        F.col("source").isin([source for source in named if source is not None])
    )
    own = max(QUEUES - 1, len(named))
    largest = by_source.orderBy(F.desc(is_named), F.desc("tokens"), "source").limit(own).collect()
    everything = encoded.agg(F.sum("tokens")).first()[0] or 0
    totals = [row["tokens"] for row in largest] + [everything - sum(row["tokens"] for row in largest)]
    shares = [float(total) for total in totals]
    if targets is not None:
        shares = [targets.get(row["source"], 0.0) for row in largest] + [0.0]
    rates = [max(1, round(RATE_UNITS * share / (sum(shares) or 1))) for share in shares]

    sources = [row["source"] for row in largest]
    place = F.array_position(F.array(*map(F.lit, sources)).cast("array<string>"), F.col("source"))
    queue = F.when(place > 0, place - 1).otherwise(len(sources))
    if None in sources:
        queue = F.when(F.col("source").isNull(), sources.index(None)).otherwise(queue)
    queued = encoded.select("row", "tokens", queue.alias("queue"))
    placed = running_total(queued, "queue", "tokens", "row", "first").select("row", "queue", "first")

    def pieces_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = [batch[name].to_numpy(np.int64) for name in ("first", "tokens", "queue")]
            pieces = cut_pieces(*columns, totals, rates, window, quantum)
            doc = pieces["doc"].to_numpy()
            doc_ids = pd.arrays.IntegerArray(batch["doc_id"].to_numpy(np.int64), batch["unnamed"].to_numpy(bool))
            ids = [np.frombuffer(raw, "<u2").astype("<i4") for raw in batch["ids"]]
            cut = [ids[d][s : s + n] for d, s, n in zip(doc, pieces["start"], pieces["length"])]
            yield pd.DataFrame(
                {
                    "doc_id": doc_ids[doc],
                    "source": batch["source"].array[doc],
                    "start": pieces["start"].to_numpy(),
                    "length": pieces["length"].to_numpy(),
                    "ids_crc32": [zlib.crc32(part) for part in cut],
                    "doc_tokens": columns[1][doc],
                    "sequence_id": pieces["position"].to_numpy() // window,
                    "offset": pieces["position"].to_numpy() % window,
                    "ids": cut if keep_ids else None,
                }
            )

    return encoded.join(placed, "row").mapInPandas(pieces_of, PIECE_SCHEMA)
