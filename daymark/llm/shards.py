"""Split documents into shards of near-equal bytes without separating equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.running import running_total
from daymark.session import ensure_checkpoint_dir

UNIT_BITS = 16
ROW_BYTES = 8


def smallest_capacity(ends: list[int], shards: int) -> int:
    """Smallest shard capacity for which consecutive groups fit; `ends` are their running sums."""
    sizes = [end - start for start, end in zip([0, *ends], ends)]
    low, high = max([-(-ends[-1] // shards), *sizes]), ends[-1]
    while low < high:
        capacity = (low + high) // 2
        filled = 0
        for _ in range(shards):
            reached = bisect_right(ends, filled + capacity)
            filled = ends[reached - 1] if reached else 0
        if filled == ends[-1]:
            high = capacity
        else:
            low = capacity + 1
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cut ordered groups into `shards` runs whose largest run is as small as possible.

    Returns the index of the first group of each run but the first. Under that capacity each run
    takes its share of what is left, so one large group does not leave the other runs empty.
    """
    ends = list(accumulate(sizes))
    if not ends or not ends[-1]:
        return [0] * (shards - 1)
    capacity = smallest_capacity(ends, shards)
    # Least filling after each run from which the runs that follow can still take the rest.
    starts = [0, *ends]
    least = [ends[-1]]
    for _ in range(shards - 1):
        least.append(starts[bisect_left(starts, least[-1] - capacity)])
    least = least[::-1]
    cuts, filled = [], 0
    for shard in range(shards - 1):
        share = filled + (ends[-1] - filled) / (shards - shard)
        near = bisect_left(starts, share)
        if near and share - starts[near - 1] < starts[near] - share:
            near -= 1
        latest = bisect_right(starts, filled + capacity) - 1
        near = min(max(near, bisect_left(starts, least[shard])), latest)
        cuts.append(near)
        filled = starts[near]
    return cuts


def balanced_shards(docs: DataFrame, shards: int = 24, unit_bits: int = UNIT_BITS) -> DataFrame:
    """Assign every document to a shard so that the largest shard is as small as possible.

    Takes `doc_id` and `text`; other columns are ignored. A document's size is its text's UTF-8
    bytes plus 8 (NULL: 8). Texts are ordered by hash; texts that share the leading `unit_bits`
    of it form one atomic group, so equal texts always stay together. The sizes of these groups
    (at most 2**unit_bits, whatever the table's size) are cut into consecutive shards under the
    smallest capacity that works.

    Returns doc_id, size, text_crc32, law (`bytes`), shard, slot (numbers the shard's documents
    from 0 without gaps), grown_shard (always NULL: this law does not place documents in a larger
    number of shards). Rows with a NULL doc_id and repeated rows are placed like any other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - unit_bits).alias("unit"),
    ).checkpoint()
    units = sorted(rows.groupBy("unit").agg(F.sum("size")).collect())
    cuts = contiguous_cuts([size for _, size in units], shards)
    firsts = [units[cut][0] if cut < len(units) else 1 << unit_bits for cut in cuts]
    shard = sum([(F.col("unit") >= first).cast("int") for first in firsts], F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("one", F.lit(1).cast("long"))
    return running_total(placed, "shard", "one", "doc_id", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
