"""Stored tables in a relational database, through Spark's JDBC data source.

The caller supplies the connection (URL and properties such as user,
password and driver); nothing here names a server or a credential.

Array columns: databases with array types (PostgreSQL ``TEXT[]``) take them
as they are (``arrays="native"``). For databases without arrays,
``arrays="json"`` stores each array column as JSON text and turns it back on
read, which keeps order, repeats, empty strings, commas, quotes and non-ASCII
text exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def encode_arrays(df: DataFrame) -> DataFrame:
    """Array columns as JSON text; other columns unchanged."""
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def decode_arrays(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` read back, JSON text parsed where the schema has arrays."""
    return df.select(
        *[
            F.from_json(F.col(f.name), f.dataType).alias(f.name)
            if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    arrays: str = "native",
    batchsize: int = 10_000,
    num_partitions: int | None = None,
    truncate: bool = False,
) -> None:
    """Replace ``table`` with the rows of ``df``.

    Each task writes its partition in batches of ``batchsize`` rows;
    ``num_partitions`` caps the number of concurrent connections.
    ``truncate=True`` empties the existing table instead of dropping it, so
    keys and grants defined on it survive.
    """
    out = encode_arrays(df) if arrays == "json" else df
    writer = out.write.mode("overwrite").option("batchsize", str(batchsize))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    if truncate:
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, properties=dict(properties or {}))


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType | None = None,
    properties: dict | None = None,
    arrays: str = "native",
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read ``table``, in ``num_partitions`` parallel ranges of ``partition_column`` if given.

    Spark splits [lower_bound, upper_bound) into equal strides; the first
    range also takes NULLs and everything below, the last everything above,
    so no row is lost or read twice whatever the bounds.
    """
    options = {"fetchsize": str(fetchsize)}
    props = dict(properties or {})
    if partition_column:
        df = spark.read.options(**options).jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.options(**options).jdbc(url, table, properties=props)
    if schema is None:
        return df
    if arrays == "json":
        return decode_arrays(df, schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of ``column``, computed by the database, as text usable as bounds."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return row["lo"], row["hi"]


def jdbc_load_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    schema: T.StructType | None = None,
    properties: dict | None = None,
    arrays: str = "native",
) -> DataFrame:
    """Read a large table in ``num_partitions`` parallel ranges of ``column``.

    The bounds come from the table itself, so every row, including rows
    whose ``column`` is NULL or lies on a range edge, is read exactly once.
    """
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return jdbc_scan(spark, url, table, schema, properties, arrays)
    return jdbc_scan(
        spark,
        url,
        table,
        schema,
        properties,
        arrays,
        partition_column=column,
        lower_bound=str(lo),
        upper_bound=str(hi),
        num_partitions=max(1, num_partitions),
    )
