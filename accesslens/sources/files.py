"""Typed scans of the raw inputs and stored tables.

Each scan enforces a fixed schema: a file that lacks a declared column, or holds
one under a type that cannot be read as the declared one, fails the read instead
of silently yielding NULLs. Extra columns are dropped. The scan is declared with
the fixed schema, so Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.schemas import (
    CATALOG_SCHEMA,
    EVENTS_SCHEMA,
    QUERY_LOG_SCHEMA,
    SNAPSHOT_SCHEMA,
)


class SchemaMismatchError(ValueError):
    """A file does not carry a declared column under a compatible type."""


# Stored integer types that read losslessly as a declared INT.
_NARROW_INTS = (T.ByteType, T.ShortType, T.IntegerType)


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.IntegerType):
        return isinstance(found, _NARROW_INTS)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _compatible(
            found.elementType, declared.elementType
        )
    return type(found) is type(declared)


def _typed(name: str, found: T.DataType, declared: T.DataType):
    """Column ``name`` as the declared type.

    Times stored without a zone are UTC wall-clock times: they are turned
    into instants from UTC, not from the session time zone.
    """
    if isinstance(declared, T.TimestampType) and isinstance(found, T.TimestampNTZType):
        local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(name))
        return local.cast(declared)
    return F.col(name).cast(declared)


def _files_lacking_columns(spark: SparkSession, path: str, schema: T.StructType, fmt: str, options: dict) -> list[str]:
    """For each declared column, one of the files under ``path`` that lacks it while others have it.

    Spark takes a folder's schema from some of its files and fills up the rest
    with NULLs. To tell them apart each column is read once as a type that no
    file can hold it under. Files that have the column fail at their first
    rows and are skipped, which costs little more than opening them; what comes
    back is from files without it. All of it is one job.
    """
    wrong = [T.ArrayType(T.BooleanType()), T.BooleanType()]
    if fmt == "parquet":
        wrong = [T.BooleanType(), T.ArrayType(T.BooleanType())]
    lacking = []
    for field in schema.fields:
        probe = T.StructType([T.StructField(field.name, wrong[isinstance(field.dataType, T.ArrayType)])])
        rows = spark.read.schema(probe).options(**options).option("ignoreCorruptFiles", "true").format(fmt).load(path)
        file = F.when(F.col(field.name).isNull(), F.col("_metadata.file_path"))
        lacking.append(rows.agg(F.lit(field.name).alias("name"), F.min(file).alias("file")))
    found = reduce(DataFrame.union, lacking).where(F.col("file").isNotNull()).collect()
    return [f"missing column {r.name} in {r.file}" for r in found]


def _json_files_lacking_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """As :func:`_files_lacking_columns`, for files with a JSON object on each line.

    A file lacks a column if none of its objects has the key.
    """
    keys = F.json_object_keys("value")
    has = [F.max(F.coalesce(F.array_contains(keys, f.name), F.lit(False))).alias(f.name) for f in schema.fields]
    files = spark.read.text(path).groupBy(F.col("_metadata.file_path").alias("_file")).agg(*has)
    worst = files.agg(*[F.min(F.when(~F.col(f.name), F.col("_file"))).alias(f.name) for f in schema.fields]).first()
    return [f"missing column {name} in {file}" for name, file in worst.asDict().items() if file]


def read_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict | None = None,
    with_position: bool = False,
) -> DataFrame:
    """Read ``path`` under ``schema``; fail on a missing or incompatible column.

    ``with_position=True`` adds ``_file`` and ``_row``: each row's file and its
    index in that file, a stable row identity however the scan is split.
    """
    options = dict(options or {})
    if fmt in ("csv", "json"):
        # Text formats carry no types of their own: declare them and fail fast.
        if fmt == "json" and str(options.get("multiLine", "false")).lower() != "true":
            if problems := _json_files_lacking_columns(spark, path, schema):
                raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
        reader = spark.read.schema(schema).options(mode="FAILFAST", **options)
        return reader.format(fmt).load(path).select(*[f.name for f in schema.fields])
    df = spark.read.options(**options).format(fmt).load(path)
    found = df.schema
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in schema.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _compatible(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if not problems and fmt in ("parquet", "orc") and len(df.inputFiles()) > 1:
        problems = _files_lacking_columns(spark, path, schema, fmt, options)
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    cols = [_typed(f.name, by_name[f.name], f.dataType).alias(f.name) for f in schema.fields]
    if with_position:
        cols += [
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        ]
    return df.select(*cols)


def scan_catalog(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Column catalog rows under ``host, port, db_name, tab_name, col_name``."""
    return read_typed(spark, path, CATALOG_SCHEMA, fmt, options)


def scan_query_log(
    spark: SparkSession, path: str, fmt: str = "parquet", with_position: bool = False, **options
) -> DataFrame:
    """Query log rows under ``timestamp, orig_h, orig_p, resp_h, resp_p, cmd``."""
    return read_typed(spark, path, QUERY_LOG_SCHEMA, fmt, options, with_position)


def scan_stored_events(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stored access events (``dynamic_data``)."""
    return read_typed(spark, path, EVENTS_SCHEMA, fmt, options)


def scan_stored_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stored table snapshot (``static_data``)."""
    return read_typed(spark, path, SNAPSHOT_SCHEMA, fmt, options)


@dataclass(frozen=True)
class InputTables:
    """The inputs of one run, read from ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def query_log(self, with_position: bool = False) -> DataFrame:
        return scan_query_log(self.spark, self.path("query_log"), with_position=with_position)

    def gateway_log(self) -> DataFrame:
        """The log of prepared statements, under the query log's columns."""
        return scan_query_log(self.spark, self.path("gateway_log"))

    def catalog(self) -> DataFrame:
        return scan_catalog(self.spark, self.path("column_catalog"))

    def stored_events(self) -> DataFrame:
        return scan_stored_events(self.spark, self.path("stored_events"))

    def stored_snapshot(self) -> DataFrame:
        return scan_stored_snapshot(self.spark, self.path("stored_snapshot"))
