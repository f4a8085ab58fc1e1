"""Jobs that follow data over time: what statements write, who reads what, and how tables change.

Logs and catalogs are read from ``<folder>/<table>.parquet``; results that later
runs extend are kept in the table store.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.timestamps import parse_log_timestamp, utc_date
from accesslens.operators import lineage, privacy, sessions, usage, versions
from accesslens.operators.catalog import catalog_snapshot, with_node_id
from accesslens.operators.coverage import schema_drift
from accesslens.operators.events import access_events
from accesslens.plans.core import EVENTS_TABLE
from accesslens.schemas import EVENTS_SCHEMA
from accesslens.sources.days import DayTable
from accesslens.sources.files import InputTables
from accesslens.sources.store import TableStore

HISTORY_TABLE = "catalog_history"
SKETCH_TABLE = "node_clients_by_day"
SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("node_id", T.StringType()),
        T.StructField("clients", T.BinaryType()),
    ]
)
# Session setting that may hold the secret for pseudonyms, as text.
PSEUDONYM_KEY_CONF = "spark.accesslens.pseudonymKey"
PERSONAL_NAMES = ["address", "birthday", "email", "gender", "phone_number"]
PERIODS = [
    (dt.date(2026, 9, 14), dt.date(2026, 10, 11)),
    (dt.date(2026, 10, 5), dt.date(2026, 11, 1)),
    (dt.date(2026, 11, 2), dt.date(2026, 11, 8)),
]


def table_reads_and_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that statements read, insert into, update or delete from, joins included."""
    return lineage.table_reads_and_writes(InputTables(spark, data_dir).query_log())


def column_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that statements copy from one table into another."""
    return lineage.column_copy_lineage(InputTables(spark, data_dir).query_log())


def copied_data_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that each table's data may have reached through chains of copies."""
    return lineage.copied_data_reach(InputTables(spark, data_dir).query_log())


def personal_data_access(
    spark: SparkSession, data_dir: str, names: list[str] = PERSONAL_NAMES
) -> DataFrame:
    """Which clients read which kinds of personal data, from which tables and when."""
    tables = InputTables(spark, data_dir)
    return privacy.personal_data_access(access_events(tables.query_log()), tables.catalog(), names)


def shareable_query_log(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The query log with pseudonyms for clients and without literals and comments.

    The secret ``key`` is the caller's, given here or as the session setting
    ``spark.accesslens.pseudonymKey``. Without one a random key is drawn, whose
    pseudonyms can't be matched with those of any other run.
    """
    if key is None:
        text = spark.conf.get(PSEUDONYM_KEY_CONF, None)
        key = text.encode() if text else secrets.token_bytes(32)
    return privacy.shareable_log(InputTables(spark, data_dir).query_log(), key)


def _history_on(tables: InputTables, run_date: dt.date, history: DataFrame | None = None) -> DataFrame:
    today = versions.node_versions(with_node_id(tables.catalog()).select("node_id", "col_name"))
    start = versions.history_start(tables.stored_snapshot()) if history is None else history
    return versions.apply_day(start, today, run_date)


def catalog_history(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 11, 9)) -> DataFrame:
    """Every table's column lists with their dates of validity, extended by today's catalog.

    The history is stored as ``catalog_history``. The first run starts it from
    the stored snapshot; a rerun of a day changes nothing.
    """
    store = TableStore.for_inputs(spark, data_dir, "catalog_history")
    known = store.read(HISTORY_TABLE) if store.exists(HISTORY_TABLE) else None
    store.overwrite(HISTORY_TABLE, _history_on(InputTables(spark, data_dir), run_date, known))
    return store.read(HISTORY_TABLE)


def events_with_valid_columns(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 11, 5)
) -> DataFrame:
    """Each access event checked against the columns its table had on that day.

    The history is the stored snapshot with today's catalog applied on ``run_date``.
    """
    tables = InputTables(spark, data_dir)
    return versions.events_with_valid_columns(access_events(tables.query_log()), _history_on(tables, run_date))


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that read columns or tables which the catalog has lost, in both logs."""
    tables = InputTables(spark, data_dir)
    drift = schema_drift(catalog_snapshot(tables.catalog()), tables.stored_snapshot())
    return versions.schema_change_impact(access_events(tables.query_log().union(tables.gateway_log())), drift)


def backfill_event_days(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2026, 11, 2)) -> DataFrame:
    """Stored events with every day from ``start`` on rebuilt from the query log; stored as dynamic_data.

    Days the log doesn't have get empty. Each day is replaced whole or not at
    all, so a run that stopped midway is completed by running it again.
    """
    tables = InputTables(spark, data_dir)
    table = DayTable(
        spark, TableStore.for_inputs(spark, data_dir, "backfill_event_days").path(EVENTS_TABLE), EVENTS_SCHEMA
    )
    if not table.exists():
        table.replace(tables.stored_events(), utc_date("ts"))
    new = access_events(tables.query_log()).where(utc_date("ts") >= F.lit(start))
    table.replace(new, utc_date("ts"), since=start.isoformat())
    return table.read()


def node_clients_any_period(spark: SparkSession, data_dir: str, periods: list[tuple] = PERIODS) -> DataFrame:
    """About how many distinct clients read each table in each period, answered from stored daily summaries.

    The gateway log's days are summed up in ``node_clients_by_day``; days that
    other logs brought stay as they are.
    """
    store = TableStore.for_inputs(spark, data_dir, "node_clients_any_period")
    table = DayTable(spark, store.path(SKETCH_TABLE), SKETCH_SCHEMA)
    events = access_events(InputTables(spark, data_dir).gateway_log())
    table.replace(usage.daily_client_sketches(events), F.col("event_date"))
    return usage.clients_in_periods(table.read(), periods)


def server_peak_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions open at once on each database server at its peak, and when."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    log = InputTables(spark, data_dir).query_log()
    return sessions.peak_sessions(log.withColumn("ts", parse_log_timestamp("timestamp")), 1800)


def client_volume_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a client's share of the gateway log's statements changed for good."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return usage.client_volume_breaks(access_events(InputTables(spark, data_dir).gateway_log()))
