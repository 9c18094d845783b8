"""Run a stateful streaming aggregation into an append-only changelog, and read its state.

A streaming aggregation in update mode emits, per micro-batch, the new value of every key
the batch touched. Each batch is written by `foreachBatch` to its own folder, named by
batch id and a unique attempt id, so a batch replayed after a failure never overwrites or
deletes anything. The current state is the row of each key from its highest batch id; rows
of a replayed batch are identical, so taking either is the same. Progress (source offsets
and the aggregation's state store) lives in the checkpoint folder, so a restarted query
resumes without losing or double-counting rows.

So that reading the state does not scan every batch ever written, `snapshot_state` writes
the state as of the latest batch to a snapshot folder; reads then combine the newest
snapshot with the batches after it. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymark.schemas import PAYMENT_EVENTS
from daymark.sources.tables import is_folder, table_path, written_folders

BATCH_COLUMN = "_batch"


# Files per micro-batch when a stream starts on a backlog; the available-now trigger still
# processes everything, in batches of this size.
MAX_FILES_PER_TRIGGER = 1000


def event_stream(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """The event store's files read as a stream, in file (ingestion) order.

    The table may be a folder, plain or laid out by day, or a single file. Streams read folders or
    patterns only, so a single file is named by a pattern that matches nothing else.
    """
    path = table_path(tables_dir, "payment_events")
    if not is_folder(spark, path):
        path = table_path(tables_dir, "payment_event[s]")
    return event_stream_from(spark, path, max_files_per_trigger)


def event_stream_from(spark: SparkSession, events_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder that receives event files, read as a stream (one micro-batch per file when asked)."""
    reader = spark.readStream.schema(PAYMENT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(events_dir)


def run_to_changelog(aggregated: DataFrame, root: str, available_now: bool = True):
    """Start the update-mode query writing per-batch changes under `root`; returns the query.

    With `available_now` the query processes what is there and stops; call
    `awaitTermination()` on the result.
    """
    changes = f"{root}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{changes}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(path)

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def _read(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(_with_batch(schema)).option("recursiveFileLookup", "true").parquet(*paths)


def _batches(spark: SparkSession, path: str) -> dict[str, int]:
    """The finished folders in `path` with the batch id in their name."""
    folders = [name for name in written_folders(spark, path, "_SUCCESS") if "=" in name]
    return {f"{path}/{name}": int(name.split("=")[1].split("-")[0]) for name in folders}


def _newest_parts(spark: SparkSession, root: str) -> tuple[list[str], dict[str, int]]:
    """The newest snapshot, if there is one, and the batches written after it."""
    snapshots = _batches(spark, f"{root}/snapshots")
    newest = max(snapshots, key=snapshots.get, default=None)
    upto = -1 if newest is None else snapshots[newest]
    later = {path: batch for path, batch in _batches(spark, f"{root}/changes").items() if batch > upto}
    return [] if newest is None else [newest], later


def current_state(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Latest row per key: the newest snapshot plus the batches written after it, and no other file."""
    snapshot, later = _newest_parts(spark, root)
    changes = _read(spark, [*snapshot, *later] or [f"{root}/changes/empty"], schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def snapshot_state(
    spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], least_batches: int = 1
) -> int | None:
    """Write the current state as a snapshot tagged with the latest batch id; returns that id.

    Does nothing, and returns None, with fewer than `least_batches` batches since the last snapshot.
    """
    _, later = _newest_parts(spark, root)
    if len(later) < least_batches:
        return None
    upto = max(later.values())
    state = current_state(spark, root, schema, keys).withColumn(BATCH_COLUMN, F.lit(upto).cast("long"))
    state.write.mode("errorifexists").parquet(f"{root}/snapshots/upto={upto:012d}-{uuid.uuid4().hex[:8]}")
    return upto


def prepare_changelog(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create the changelog and snapshot folders with empty files, so they read before any batch.

    Folders that an earlier run created stay as they are.
    """
    empty = spark.createDataFrame([], _with_batch(schema)).coalesce(1)
    empty.write.mode("ignore").parquet(f"{root}/changes/empty")
    empty.write.mode("ignore").parquet(f"{root}/snapshots/empty")
