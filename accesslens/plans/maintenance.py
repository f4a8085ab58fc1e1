"""Jobs that change the stored tables: merges, compaction, retention, partitioned appends.

Each job here treats the input folder's ``stored_snapshot`` / ``stored_events``
as the stored table before the run and writes the table after the run into
the table store, so a rerun over the same inputs gives the same table.
:func:`merge_events_in_store` and friends apply the same operators in place
to a table already in the store.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.timestamps import utc_date
from accesslens.operators import catalog as catalog_ops
from accesslens.operators import events as event_ops
from accesslens.operators import maintenance as ops
from accesslens.plans.core import EVENTS_TABLE, SNAPSHOT_TABLE
from accesslens.schemas import EVENT_COLUMNS, EVENTS_SCHEMA, SNAPSHOT_SCHEMA
from accesslens.sources.files import InputTables
from accesslens.sources.store import TableStore, staged

UNMERGED_TABLE = "dynamic_data_unmerged"
EVENT_FOLDER = "event_folder"
_FOLDER_SCHEMA = T.StructType(
    EVENTS_SCHEMA.fields
    + [T.StructField("event_date", T.DateType(), True), T.StructField("batch_id", T.StringType(), True)]
)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge today's snapshot into the stored one by node key; stored as static_data."""
    tables = InputTables(spark, data_dir)
    store = TableStore.for_inputs(spark, data_dir, "snapshot_upsert")
    today = catalog_ops.catalog_snapshot(tables.catalog())
    store.overwrite(SNAPSHOT_TABLE, ops.upsert_snapshot(tables.stored_snapshot(), today))
    return store.read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)


def events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge today's events into the stored ones by (ts, node_id); stored as dynamic_data.

    New events with a NULL key are set aside in ``dynamic_data_unmerged``.
    Today's events feed three passes (set-aside rows, key range, merge), so
    they are materialized once (without the SQL text, smaller than the log)
    instead of re-reading and re-parsing the log for each.
    """
    tables = InputTables(spark, data_dir)
    store = TableStore.for_inputs(spark, data_dir, "events_upsert")
    with staged(event_ops.access_events(tables.query_log())) as new:
        store.overwrite(UNMERGED_TABLE, ops.unmergeable_events(new))
        store.overwrite(EVENTS_TABLE, ops.upsert_events(tables.stored_events(), new))
    return store.read(EVENTS_TABLE, EVENTS_SCHEMA)


def stored_events_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with one row per (ts, node_id); stored as dynamic_data."""
    store = TableStore.for_inputs(spark, data_dir, "stored_events_compaction")
    store.overwrite(EVENTS_TABLE, ops.compact_events(InputTables(spark, data_dir).stored_events()))
    return store.read(EVENTS_TABLE, EVENTS_SCHEMA)


def events_retention_purge(spark: SparkSession, data_dir: str, retention_days: int = 30) -> DataFrame:
    """Stored events within ``retention_days`` of the latest; stored as dynamic_data."""
    store = TableStore.for_inputs(spark, data_dir, "events_retention_purge")
    kept = ops.purge_events(InputTables(spark, data_dir).stored_events(), retention_days)
    store.overwrite(EVENTS_TABLE, kept)
    return store.read(EVENTS_TABLE, EVENTS_SCHEMA)


def merge_events_in_store(store: TableStore, new: DataFrame) -> None:
    """Merge ``new`` events into the store's dynamic_data in place."""
    merged = ops.upsert_events(store.read(EVENTS_TABLE, EVENTS_SCHEMA), new)
    store.overwrite(UNMERGED_TABLE, ops.unmergeable_events(new))
    store.overwrite(EVENTS_TABLE, merged)


def merge_snapshot_in_store(store: TableStore, today: DataFrame) -> None:
    """Merge today's snapshot into the store's static_data in place."""
    merged = ops.upsert_snapshot(store.read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA), today)
    store.overwrite(SNAPSHOT_TABLE, merged)


# --- stored events partitioned by date ------------------------------------------------


def write_dated_events(events: DataFrame, path: str) -> None:
    """Create a new event table at ``path``, partitioned by UTC event date.

    NULL ts lands in the NULL-date partition. An existing ``path`` is an
    error, never replaced.
    """
    events.select(*EVENT_COLUMNS).withColumn("event_date", utc_date("ts")).write.mode(
        "errorifexists"
    ).partitionBy("event_date").parquet(path)


def read_dated_events(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(EVENTS_SCHEMA.fields + [T.StructField("event_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(path)


def merge_into_dated_events(spark: SparkSession, path: str, new: DataFrame) -> DataFrame:
    """Merge new events into a date-partitioned event table, rewriting only touched dates.

    Keys (ts, node_id) live in the date of their ts, so only the dates of
    the new keys can change. Those dates (one per calendar day, a small
    list) become a literal partition filter: only their folders are read,
    merged with :func:`upsert_events` and written back with dynamic
    partition overwrite; every other date stays as it is. New rows with a
    NULL key are returned for setting aside.
    """
    new = new.select(*EVENT_COLUMNS)
    keyed = new.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
    dates = [r[0] for r in keyed.select(utc_date("ts").alias("d")).distinct().collect()]
    if dates:
        touched = read_dated_events(spark, path).where(F.col("event_date").isin(dates)).drop("event_date")
        merged = ops.upsert_events(touched, keyed).withColumn("event_date", utc_date("ts"))
        with staged(merged) as rows:
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("event_date")
                .parquet(path)
            )
    return ops.unmergeable_events(new)


# --- event folder split by date -----------------------------------------------------


def _marker(folder: str, batch_id: str) -> str:
    return f"{folder.rstrip('/')}/_batches/{batch_id}"


def batch_written(spark: SparkSession, folder: str, batch_id: str) -> bool:
    """True when ``batch_id`` has been fully written to ``folder``."""
    try:
        spark.read.text(_marker(folder, batch_id)).schema
        return True
    except AnalysisException:
        return False


def content_id(log: DataFrame) -> str:
    """An id for a batch of rows: their number and two sums of row hashes, whatever their order."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *log.columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return "log-" + hashlib.sha1(repr(tuple(log.agg(F.count(F.lit(1)), *sums).first())).encode()).hexdigest()[:20]


def append_batch(spark: SparkSession, folder: str, events: DataFrame, batch_id: str) -> bool:
    """Add one batch of events to ``folder``, split by UTC event date.

    Files land in ``event_date=<d>/batch_id=<id>/``, written with dynamic
    partition overwrite: a rerun of the same batch (also after a stop
    midway) replaces exactly that batch's files and never touches other
    batches, so nothing is written twice or lost. A marker under
    ``_batches/`` records finished batches so a rerun can skip them.
    Returns False when the batch was already written.
    """
    if batch_written(spark, folder, batch_id):
        return False
    # Each date's rows come together first, so a date gets few files; large dates are split.
    out = events.select(*EVENT_COLUMNS).withColumn("event_date", utc_date("ts")).withColumn(
        "batch_id", F.lit(batch_id)
    )
    (
        out.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date", "batch_id")
        .parquet(folder)
    )
    spark.createDataFrame([(batch_id,)], "batch_id string").coalesce(1).write.mode("overwrite").text(
        _marker(folder, batch_id)
    )
    return True


def read_event_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the event folder: the five event columns and ``event_date``."""
    df = spark.read.schema(_FOLDER_SCHEMA).parquet(folder)
    return df.select(*EVENT_COLUMNS, "event_date")


def events_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append today's events to a folder split by event date, once per batch.

    The folder starts as the stored events (batch ``stored``); today's log is
    one batch whose id comes from its rows, so rerunning the day adds nothing
    and another day's log at the same path is a batch of its own.
    """
    tables = InputTables(spark, data_dir)
    store = TableStore.for_inputs(spark, data_dir, "events_partitioned_append")
    folder = store.path(EVENT_FOLDER)
    append_batch(spark, folder, tables.stored_events(), "stored")
    log = tables.query_log()
    append_batch(spark, folder, event_ops.access_events(log), content_id(log))
    return read_event_folder(spark, folder)
