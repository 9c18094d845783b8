"""Read tables with their declared schemas.

A read checks the stored schema against the declared one and fails on a missing column or a
type that does not match, instead of silently returning NULLs; only the declared columns
come back, in declared order. Column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daymark import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables (one `<name>.parquet` each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise SchemaMismatch unless every declared field is stored with the declared type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet table, validate it against `schema`, and return the declared columns.

    Columns named in `keep` (such as a partition column) are kept too when the table has them.
    A folder without files is an empty table; a path that does not exist is an error.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema).parquet(path)
    check_schema(df.schema, schema, path)
    extra = [c for c in keep if c in df.columns and c not in schema.fieldNames()]
    return df.select(*schema.fieldNames(), *extra)


def read_named(spark: SparkSession, tables_dir: str, name: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read one of the known tables from a folder of tables, with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), schemas.TABLE_SCHEMAS[name], keep)


def one_row(spark: SparkSession, values: Sequence, schema: T.StructType) -> DataFrame:
    """One row made of literals. Unlike a row built from Python data, it needs no Python worker to be written."""
    columns = [F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(values, schema.fields)]
    return spark.range(1, numPartitions=1).select(*columns)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(store.exists(place) and store.getFileStatus(place).isDirectory())


def written_folders(spark: SparkSession, path: str, file: str = "*.parquet") -> set[str]:
    """Names of the folders in `path` that hold a file of this name, found without a Spark job."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(path, f"*/{file}")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return {found.getPath().getParent().getName() for found in files or []}


# Partition column of event tables laid out by ingestion day; refresh reads prune on it.
INGEST_DATE = "ingest_date"


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event store with its ingestion-day column, if it has one, so that reads can skip days."""
    return read_named(spark, tables_dir, "payment_events", keep=(INGEST_DATE,))


@dataclass(frozen=True)
class EventSources:
    """The three inputs of a report refresh: the event store, the office lookup and loss cases.

    `measures` (per-payment loss measures) and `lookup_fits_broadcast` may be settled once
    for a series of runs; see `daymark.plans.report.prepare_sources`.
    """

    events: DataFrame
    lookup: DataFrame
    loss_cases: DataFrame
    measures: DataFrame | None = None
    lookup_fits_broadcast: bool | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "EventSources":
        return cls(
            events=read_events(spark, tables_dir),
            lookup=read_named(spark, tables_dir, "office_channels"),
            loss_cases=read_named(spark, tables_dir, "loss_cases"),
        )
