"""An append-only report mart with a run log as its commit record.

Parquet has no transactions, and overwriting a table the same query reads fails, so the
mart never changes in place. Instead:

1. A run writes its rows to a folder of its own, `report_name=<r>/run_id=<id>/`.
2. It then appends one row to the run log. That append is the commit: a run whose log row
   is missing (a crash, a failure) is never visible.
3. Readers keep a mart row when its (report, run) has a Done log row, unless a later Done
   run of the same report started on or before the row's day: that run replaced it.

So the delete of a report's tail and the insert of its new rows become visible together,
with the log row, and a failed run leaves what readers see unchanged. Superseded rows stay
on disk until a compaction writes the visible rows to a new generation folder and switches
readers to it by appending a generation row; old files are never touched.

Limit: one writer per report at a time. Compacting the store and folding its log are safe at any
time. A run that commits before readers switch to the new generation is carried over to it. One that
notices the switch when it commits raises StoreCompacted and must be done again.

Layout under the store root:

    generations/g<nnnnnn>/   one row per generation: its mart and log folders and base tables
    mart-<n>/report_name=<r>/run_id=<id>/   rows written by runs (generation n)
    run_log-<n>/<run_id>/    one log row per run committed in generation n
    log-<n>/                 the whole log as of compaction n, as one table

An existing mart table and run log can be adopted read-only as the store's base.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymark.functions.clocks import from_micros, instant, midnight, ts_lit, utc_date
from daymark.operators.enrich import broadcast_if_small
from daymark.schemas import KPI_MART, MART_COLUMNS, MART_DATA_COLUMNS, REPORT_RUNS, RUN_LOG_COLUMNS
from daymark.sources.tables import one_row, read_table, written_folders

DONE = "Done"
GENERATIONS = T.StructType(
    [
        T.StructField("generation", T.LongType(), False),
        T.StructField("mart_dir", T.StringType(), False),
        T.StructField("log_dir", T.StringType(), False),
        T.StructField("base_mart", T.ArrayType(T.StringType()), False),
        T.StructField("base_log", T.ArrayType(T.StringType()), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

# Schema of a generation's mart folder: the data columns, then the two partition columns.
STORED_MART = T.StructType(
    [f for f in KPI_MART.fields if f.name in MART_DATA_COLUMNS]
    + [T.StructField("report_name", T.StringType(), True), T.StructField("run_id", T.StringType(), True)]
)


# Characters that cannot stand in a partition folder name as they are; Spark reads `%XX` back
# as the character with that code, so only these (all below U+0080) are encoded.
PATH_UNSAFE = set('"#%\'*/:=?\\{[]^\x7f') | {chr(c) for c in range(1, 32)}


def escape_partition_value(value: str) -> str:
    """Percent-encode the characters of a partition value that a folder name cannot hold."""
    return "".join(f"%{ord(ch):02X}" if ch in PATH_UNSAFE else ch for ch in value)


class StoreCompacted(RuntimeError):
    """The store was compacted after this run was written; the run must be done again."""


def new_run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class LastRun:
    """What the next run of a report needs to know: the last successful end and the last sequence number."""

    success: dt.datetime | None = None
    run_seq: int = 0


@dataclass(frozen=True)
class Generation:
    """Where a generation's runs write, and which read-only tables it reads besides."""

    generation: int
    mart_dir: str
    log_dir: str
    base_mart: tuple[str, ...]
    base_log: tuple[str, ...]


def logged_runs(log: DataFrame) -> DataFrame:
    """Committed runs with their cutoff: (report_name, run_id, cutoff).

    A committed run is a Done log row with a run id; repeated log rows count once. Its
    cutoff is the earliest start among Done runs of the report with a larger run_seq; rows
    of the run dated on or after the cutoff's day were replaced. Should one run id be logged
    twice, the later entry (later cutoff) decides.
    """
    done = (
        log.where((F.col("status") == F.lit(DONE)) & F.col("run_id").isNotNull())
        .select("report_name", "run_id", "run_seq", "start_time")
        .distinct()
    )
    later = Window.partitionBy("report_name").orderBy("run_seq").rangeBetween(1, Window.unboundedFollowing)
    with_cutoff = done.withColumn("cutoff", F.min("start_time").over(later))
    return with_cutoff.groupBy("report_name", "run_id").agg(
        F.when(F.count_if(F.col("cutoff").isNull()) > 0, F.lit(None).cast("timestamp"))
        .otherwise(F.max("cutoff"))
        .alias("cutoff")
    )


def visible_rows(mart: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of committed runs that no later committed run of their report replaced.

    Rows with a NULL report day stay visible; rows of uncommitted runs and of reports absent
    from the log are not. The committed-run table has one row per run, so it is broadcast
    when a count proves it small and shuffled otherwise.
    """
    runs = broadcast_if_small(logged_runs(log))
    replaced = F.col("cutoff").isNotNull() & (utc_date(F.col("create_timestamp")) >= utc_date(F.col("cutoff")))
    return (
        mart.join(runs, ["report_name", "run_id"], "inner")
        .where(~F.coalesce(replaced, F.lit(False)))
        .select(*MART_COLUMNS)
    )


def delete_report_tail(mart: DataFrame, report_name: str, start: dt.datetime | dt.date) -> DataFrame:
    """Mart without one report's rows dated on or after `start`'s day (no upper bound).

    Rows with a NULL report day and rows of other reports stay.
    """
    doomed = (F.col("report_name") == F.lit(report_name)) & (F.col("create_timestamp") >= ts_lit(midnight(start)))
    return mart.where(~F.coalesce(doomed, F.lit(False)))


class MartStore:
    """A report mart and its run log, kept as append-only Parquet folders under `root`."""

    def __init__(self, spark: SparkSession, root: str, generation: Generation):
        self.spark = spark
        self.root = root.rstrip("/")
        self.generation = generation
        # What the log says of each report, and the log folders and generation that this comes from.
        self._last_runs: dict[str, LastRun] = {}
        self._last_runs_from: tuple[int, frozenset[str]] | None = None

    # ---- creation -------------------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        base_mart: Sequence[str] = (),
        base_log: Sequence[str] = (),
    ) -> "MartStore":
        """Start a store at an unused `root`, optionally over an existing mart and log."""
        root = root.rstrip("/")
        gen = Generation(0, f"{root}/mart-0", f"{root}/run_log-0", tuple(base_mart), tuple(base_log))
        store = cls(spark, root, gen)
        store._append_generation(gen)
        return store

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "MartStore":
        """Open an existing store at its latest committed generation."""
        root = root.rstrip("/")
        rows = (
            spark.read.schema(GENERATIONS)
            .option("recursiveFileLookup", "true")
            .parquet(f"{root}/generations")
            .orderBy(F.col("generation").desc())
            .limit(1)
            .collect()
        )
        if not rows:
            raise FileNotFoundError(f"no store at {root}")
        r = rows[0]
        gen = Generation(r["generation"], r["mart_dir"], r["log_dir"], tuple(r["base_mart"]), tuple(r["base_log"]))
        return cls(spark, root, gen)

    def _read_folder(self, path: str, schema: T.StructType, recursive: bool) -> DataFrame:
        """A folder of Parquet files with an explicit schema; a folder not written yet is empty."""
        reader = self.spark.read.schema(schema)
        if recursive:
            reader = reader.option("recursiveFileLookup", "true")
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _append_generation(self, gen: Generation) -> None:
        row = [
            gen.generation,
            gen.mart_dir,
            gen.log_dir,
            list(gen.base_mart),
            list(gen.base_log),
            dt.datetime.now(dt.timezone.utc),
        ]
        one_row(self.spark, row, GENERATIONS).write.mode("errorifexists").parquet(
            f"{self.root}/generations/{_generation_folder(gen)}"
        )

    # ---- reads ----------------------------------------------------------------------
    def stored_rows(self, report_name: str | None = None) -> DataFrame:
        """Every stored mart row, of all runs, with the declared mart schema."""
        own = self._read_folder(self.generation.mart_dir, STORED_MART, recursive=False).select(*MART_COLUMNS)
        parts = [own] + [read_table(self.spark, p, KPI_MART) for p in self.generation.base_mart]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        if report_name is not None:
            rows = rows.where(F.col("report_name") == F.lit(report_name))
        return rows

    def log(self) -> DataFrame:
        """Every run log row, with the declared log schema."""
        own = self._read_folder(self.generation.log_dir, REPORT_RUNS, recursive=True).select(*RUN_LOG_COLUMNS)
        for path in self.generation.base_log:
            own = own.unionByName(read_table(self.spark, path, REPORT_RUNS))
        return own

    def visible_rows(self, report_name: str | None = None, upto_run_seq: int | None = None) -> DataFrame:
        """The mart as readers see it; optionally one report as of one of its earlier runs."""
        log = self.log()
        if report_name is not None:
            log = log.where(F.col("report_name") == F.lit(report_name))
            if upto_run_seq is not None:
                log = log.where(F.col("run_seq") <= F.lit(upto_run_seq))
        return visible_rows(self.stored_rows(report_name), log)

    def run_rows(self, report_name: str, run_id: str) -> DataFrame:
        """The rows one run wrote."""
        return self.stored_rows(report_name).where(F.col("run_id") == F.lit(run_id))

    def last_run(self, report_name: str) -> LastRun:
        """The report's last successful end and largest sequence number in the log.

        The log is read when it holds runs that this object has neither read nor committed.
        """
        found = (self.generation.generation, frozenset(written_folders(self.spark, self.generation.log_dir)))
        if found != self._last_runs_from:
            success = F.max(F.when(F.col("status") == DONE, F.col("end_time")))
            rows = self.log().groupBy("report_name").agg(
                F.unix_micros(success).alias("success"), F.max("run_seq").alias("run_seq")
            )
            self._last_runs = {
                row["report_name"]: LastRun(from_micros(row["success"]), row["run_seq"] or 0) for row in rows.collect()
            }
            self._last_runs_from = found
        return self._last_runs.get(report_name, LastRun())

    def _remember(self, entry: dict, folder: str) -> None:
        """Take a run that this object committed into what it knows of the log."""
        if self._last_runs_from is None:
            return
        last = self._last_runs.get(entry["report_name"], LastRun())
        ends = [end for end in (last.success, instant(entry["end_time"])) if end is not None]
        self._last_runs[entry["report_name"]] = LastRun(max(ends), max(last.run_seq, entry["run_seq"]))
        generation, folders = self._last_runs_from
        self._last_runs_from = (generation, folders | {folder})

    # ---- writes ---------------------------------------------------------------------
    def write_run(self, rows: DataFrame, report_name: str, run_id: str) -> int:
        """Write one run's rows to its own folder; returns the count observed on the write."""
        path = (
            f"{self.generation.mart_dir}/report_name={escape_partition_value(report_name)}"
            f"/run_id={escape_partition_value(run_id)}"
        )
        observation = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
        (
            rows.select(*MART_DATA_COLUMNS)
            .observe(observation, F.count(F.lit(1)).alias("rows"))
            .write.mode("errorifexists")
            .parquet(path)
        )
        return int(observation.get.get("rows", 0) or 0)

    def commit_run(self, entry: dict) -> None:
        """Append one log row; this makes the run with `entry['run_id']` visible.

        Another process may have folded the log since this store was opened. The row then goes to
        the current log folder too; repeated log rows count once.
        """
        self._follow()
        values = [entry.get(name) for name in RUN_LOG_COLUMNS]
        for i, name in enumerate(RUN_LOG_COLUMNS):
            if name in ("start_time", "end_time", "last_update_ts") and values[i] is not None:
                values[i] = instant(values[i])
        frame = one_row(self.spark, values, REPORT_RUNS)
        folder = escape_partition_value(entry["run_id"])
        while True:
            written_to = self.generation.log_dir
            frame.write.mode("errorifexists").parquet(f"{written_to}/{folder}")
            self._follow()
            if self.generation.log_dir == written_to:
                if entry.get("status") == DONE and entry.get("end_time") is not None and entry.get("run_seq"):
                    self._remember(entry, folder)
                return

    def _follow(self) -> None:
        """Switch to the latest generation; raise if its mart is not the one this store writes to."""
        if _generation_folder(self.generation) == max(written_folders(self.spark, f"{self.root}/generations")):
            return
        latest = MartStore.open(self.spark, self.root).generation
        if latest.mart_dir != self.generation.mart_dir:
            raise StoreCompacted(f"the store at {self.root} was compacted; run the refresh again")
        self.generation = latest

    # ---- maintenance ----------------------------------------------------------------
    def fold_log(self) -> "MartStore":
        """Write the run log as one table and commit later runs to a fresh log folder.

        The log gains one folder per run, and every run reads it; folding keeps that read
        small. The mart is untouched. Readers switch with the new generation row; this
        store object switches too and is returned. Runs that other processes commit meanwhile to
        the old folder are copied to the new one.
        """
        nxt = self.generation.generation + 1
        log_table = f"{self.root}/log-{nxt}"
        self.log().repartition(1).write.mode("errorifexists").parquet(log_table)
        current = self.generation
        gen = Generation(nxt, current.mart_dir, f"{self.root}/run_log-{nxt}", current.base_mart, (log_table,))
        self._switch(gen)
        return self

    def compact(self) -> "MartStore":
        """Write the visible rows and the log to a new generation and switch readers to it.

        Run ids stay, so the same log keeps describing the rows; the log (one row per run) is
        written as one table, and later runs commit to the new generation's log folder. Until
        the generation row is appended, readers keep the old generation; no old file is
        modified or removed. This store object switches too and is returned.

        Which rows are visible is decided by the written copy of the log. Every run in it had its rows
        on disk before the mart is listed. Runs committed after the copy, and before readers switch,
        are carried over. A compaction that stops early leaves files that nobody reads.
        """
        nxt = self.generation.generation + 1
        log_table = f"{self.root}/log-{nxt}"
        gen = Generation(nxt, f"{self.root}/mart-{nxt}", f"{self.root}/run_log-{nxt}", (), (log_table,))
        self.log().repartition(1).write.mode("errorifexists").parquet(log_table)
        visible = visible_rows(self.stored_rows(), read_table(self.spark, log_table, REPORT_RUNS))
        _write_runs(visible.repartitionByRange("report_name", "run_id", "create_timestamp"), gen.mart_dir)
        self._switch(gen)
        return self

    def _switch(self, gen: Generation) -> None:
        """Switch readers to a new generation, and take over the runs that its log was too early for.

        A commit looks for a new generation after writing its log row. So it either wrote the row before
        the switch, and the row is found here, or it sees the switch.
        """
        before = self.generation
        self._append_generation(gen)
        self.generation = gen
        known = self.log().select("report_name", "run_id").distinct()
        late = self._read_folder(before.log_dir, REPORT_RUNS, recursive=True).join(
            known, ["report_name", "run_id"], "left_anti"
        )
        if late.isEmpty():
            return
        if before.mart_dir != gen.mart_dir:
            rows = self._read_folder(before.mart_dir, STORED_MART, recursive=False)
            _write_runs(rows.join(late.select("report_name", "run_id"), ["report_name", "run_id"], "left_semi"), gen.mart_dir)
        late.select(*RUN_LOG_COLUMNS).coalesce(1).write.parquet(f"{gen.log_dir}/late-{uuid.uuid4().hex}")


def _generation_folder(gen: Generation) -> str:
    return f"g{gen.generation:06d}"


def _write_runs(rows: DataFrame, mart_dir: str) -> None:
    rows.select(*MART_DATA_COLUMNS, "report_name", "run_id").write.mode("append").partitionBy(
        "report_name", "run_id"
    ).parquet(mart_dir)
