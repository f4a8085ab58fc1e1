"""The daily jobs: table snapshot, access events, and the core step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.keys import node_key
from accesslens.functions.statements import column_refs as column_ref_list
from accesslens.functions.statements import statement_refs as statement_refs_expr
from accesslens.functions.statements import table_ref
from accesslens.operators import catalog as catalog_ops
from accesslens.operators import events as event_ops
from accesslens.schemas import EVENTS_SCHEMA, LOG_COLUMNS, SNAPSHOT_SCHEMA
from accesslens.sources.files import InputTables
from accesslens.sources.store import TableStore

SNAPSHOT_TABLE = "static_data"
EVENTS_TABLE = "dynamic_data"
QUARANTINE_TABLE = "quarantine"


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column catalog files read under the catalog's fixed schema."""
    return InputTables(spark, data_dir).catalog()


def scan_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query log files read under the log's fixed schema."""
    return InputTables(spark, data_dir).query_log()


def preview(df: DataFrame, n: int = 5, order_by: list | None = None, show: bool = False) -> DataFrame:
    """Up to ``n`` rows, the first ``n`` of ``order_by`` when given.

    With ``show=True`` the rows are also printed untruncated. Without an
    order Spark stops reading as soon as it has the rows; with one, each task
    keeps only its top ``n`` rows, so only ``n`` rows per task are moved.
    """
    rows = (df.orderBy(*order_by) if order_by else df).limit(n)
    if show:
        rows.show(n, truncate=False)
    return rows


def preview_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five query-log rows, all six columns untouched."""
    return preview(InputTables(spark, data_dir).query_log(), 5)


def statement_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log row: the database, table and ordered column list the statement reads."""
    return event_ops.statement_refs_table(InputTables(spark, data_dir).query_log())


def log_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log row: the time text and the parsed UTC timestamp (NULL if bad)."""
    return event_ops.log_timestamps(InputTables(spark, data_dir).query_log())


def catalog_node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with their node key (``host:::port:::db:::table``, NULL if a part is NULL)."""
    catalog = InputTables(spark, data_dir).catalog()
    return catalog.select(*catalog.columns, node_key("host", "port", "db_name", "tab_name").alias("node_id"))


def table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log row: the database and table its statement reads (NULL when unreadable)."""
    log = InputTables(spark, data_dir).query_log()
    ref = table_ref("cmd")
    return log.select("cmd", ref["db_name"].alias("db_name"), ref["tab_name"].alias("tab_name"))


def column_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log row: the select list of its statement in order (NULL when unreadable)."""
    log = InputTables(spark, data_dir).query_log()
    return log.select("cmd", column_ref_list("cmd").alias("col_name_list"))


def catalog_columns_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row as ``node_id, col_name``: the projection the snapshot is grouped from."""
    catalog = InputTables(spark, data_dir).catalog()
    return catalog.select(node_key("host", "port", "db_name", "tab_name").alias("node_id"), "col_name")


def log_with_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row with its statement references lifted to top-level columns.

    ``timestamp, orig_h, orig_p, resp_h, resp_p, db_name, tab_name,
    col_name_list``: the statement text replaced by what it reads.
    """
    log = InputTables(spark, data_dir).query_log()
    refs = log.select(*LOG_COLUMNS, statement_refs_expr("cmd").alias("_refs"))
    return refs.select(
        "timestamp", "orig_h", "orig_p", "resp_h", "resp_p", "_refs.*"
    ).drop("malformed")


def collect_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names collected per node key (sorted, repeats kept), without storing them."""
    return catalog_ops.catalog_snapshot(InputTables(spark, data_dir).catalog())


def build_snapshot(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Roll the catalog up by node and overwrite ``static_data``."""
    snapshot = catalog_ops.catalog_snapshot(InputTables(spark, data_dir).catalog())
    store.overwrite(SNAPSHOT_TABLE, snapshot)
    return store.read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column catalog → one row per node with its sorted column names, stored as static_data."""
    return build_snapshot(spark, data_dir, TableStore.for_inputs(spark, data_dir, "catalog_snapshot"))


def build_events(
    spark: SparkSession, data_dir: str, store: TableStore, strict: bool = False, log: DataFrame | None = None
) -> DataFrame:
    """Query log (or another ``log``) → access events, overwriting ``dynamic_data``.

    With ``strict=True`` every statement is checked first, in a pass that
    reads only ``cmd``; one malformed statement raises and leaves the stored
    table untouched.
    """
    log = InputTables(spark, data_dir).query_log() if log is None else log
    if strict:
        event_ops.check_statements(log)
    store.overwrite(EVENTS_TABLE, event_ops.access_events(log))
    return store.read(EVENTS_TABLE, EVENTS_SCHEMA)


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access events stored as dynamic_data; a malformed statement fails the job."""
    return build_events(spark, data_dir, TableStore.for_inputs(spark, data_dir, "access_events"), strict=True)


def gateway_access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access events of the gateway log, stored as dynamic_data; a malformed statement fails the job."""
    store = TableStore.for_inputs(spark, data_dir, "gateway_access_events")
    return build_events(spark, data_dir, store, strict=True, log=InputTables(spark, data_dir).gateway_log())


def access_events_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access events stored as dynamic_data; malformed statements give NULL node and list."""
    return build_events(spark, data_dir, TableStore.for_inputs(spark, data_dir, "access_events_lenient"))


def access_events_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access events with times cut to the whole second."""
    return event_ops.access_events(InputTables(spark, data_dir).query_log(), precision="seconds")


def access_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable access events stored as dynamic_data; other raw rows quarantined with a reason."""
    store = TableStore.for_inputs(spark, data_dir, "access_events_quarantine")
    events, quarantined = event_ops.quarantine_split(InputTables(spark, data_dir).query_log())
    store.overwrite(QUARANTINE_TABLE, quarantined)
    store.overwrite(EVENTS_TABLE, events)
    return store.read(EVENTS_TABLE, EVENTS_SCHEMA)


def quarantined_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log rows that cannot become usable events, with the reason; stored as quarantine.

    The same split as :func:`access_events_quarantine`: 'malformed_cmd',
    else 'bad_timestamp', else 'missing_server'.
    """
    store = TableStore.for_inputs(spark, data_dir, "quarantined_log_rows")
    _, quarantined = event_ops.quarantine_split(InputTables(spark, data_dir).query_log())
    store.overwrite(QUARANTINE_TABLE, quarantined)
    return store.read(QUARANTINE_TABLE).select(*LOG_COLUMNS, "reason")


def dedup_access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access events with capture retries (identical log rows) counted once."""
    return event_ops.dedup_access_events(InputTables(spark, data_dir).query_log())


def core_step(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """The core step: both stored tables in, the events out unchanged.

    The snapshot is loaded so the step has both tables at hand, but it does
    not change the result.
    """
    return events.select(*[F.col(f.name) for f in EVENTS_SCHEMA.fields])


def core_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored snapshot and events and return the events unchanged."""
    tables = InputTables(spark, data_dir)
    return core_step(tables.stored_snapshot(), tables.stored_events())


def daily_access_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: store the snapshot and the events, then the core step over them.

    Each step raises on failure, so the core step only ever reads tables that
    this run has just written. A rerun of the same day overwrites both tables
    with the same content.
    """
    store = TableStore.for_inputs(spark, data_dir, "daily_access_run")
    snapshot = build_snapshot(spark, data_dir, store)
    events = build_events(spark, data_dir, store)
    return core_step(snapshot, events)
