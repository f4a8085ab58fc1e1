"""Report jobs over the query log, the catalog and the stored history.

"Events" are the lenient access events of the query log (one per log row,
malformed statements kept with NULLs), or of the gateway log where a job says so; "snapshot" is the catalog rolled up by
node. Both are recomputed from the inputs, so each report is self-contained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import catalog as catalog_ops
from accesslens.operators import coverage, history, quality, usage
from accesslens.operators import events as event_ops
from accesslens.schemas import EVENT_COLUMNS
from accesslens.sources.files import InputTables
from accesslens.sources.store import TableStore


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.access_events(InputTables(spark, data_dir).query_log())


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.parse_log(InputTables(spark, data_dir).query_log())


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.catalog_snapshot(InputTables(spark, data_dir).catalog())


# --- log and catalog quality -------------------------------------------------


def malformed_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unreadable statements with the reason and how often they occur."""
    return quality.malformed_statements(InputTables(spark, data_dir).query_log())


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The query log's row counts by data-quality problem."""
    return quality.log_quality_report(InputTables(spark, data_dir).query_log())


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows captured more than once, with their number of copies."""
    return quality.duplicate_log_rows(InputTables(spark, data_dir).query_log())


def node_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node keys that stand for more than one table because names hold ':::'."""
    return catalog_ops.node_key_collisions(InputTables(spark, data_dir).catalog())


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column catalog's row counts by data-quality problem."""
    return catalog_ops.catalog_quality_report(InputTables(spark, data_dir).catalog())


def catalog_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of one table listed under names differing only in case or blanks."""
    return catalog_ops.catalog_case_conflicts(InputTables(spark, data_dir).catalog())


def stored_events_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (ts, node_id) keys held by more than one row."""
    return history.stored_events_key_conflicts(InputTables(spark, data_dir).stored_events())


# --- usage --------------------------------------------------------------------


def table_access_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and UTC day: statements, distinct clients, distinct columns."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return usage.table_access_daily(_events(spark, data_dir))


def top_tables_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-read tables of each day."""
    return usage.top_tables_per_day(_events(spark, data_dir), 10)


def client_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per client host."""
    return usage.client_access_summary(_parsed(spark, data_dir))


def client_table_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which client read which table, how often, how widely, and when."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return usage.client_table_matrix(_events(spark, data_dir))


def server_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per database server."""
    return usage.server_access_summary(_parsed(spark, data_dir))


def server_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements, clients, tables and unreadable statements per server and UTC hour."""
    return usage.server_hourly_load(_parsed(spark, data_dir))


def access_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement counts rolled up table → database → server → total."""
    return usage.access_rollup(_parsed(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client activity split into sessions by more than 30 minutes of silence."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return usage.client_sessions(_events(spark, data_dir), 1800)


def rolling_7day_node_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and day: statements that day and over the trailing seven days."""
    return usage.rolling_node_access(_events(spark, data_dir), 7)


def client_day_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-days more than three deviations from the client's mean daily volume in the gateway log."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    events = event_ops.access_events(InputTables(spark, data_dir).gateway_log())
    return usage.client_day_volume_outliers(events, 3.0)


def statement_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements grouped by shape, literals masked and comments removed."""
    return usage.statement_templates(InputTables(spark, data_dir).query_log())


def approx_distinct_clients_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: estimated number of distinct client hosts."""
    return usage.approx_distinct_clients_per_node(_events(spark, data_dir))


def approx_list_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: approximate median, p90 and p99 of columns read per statement."""
    return usage.approx_list_length_quantiles(_events(spark, data_dir))


def heavy_hitter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-table pairs holding at least 0.1% of all access."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return usage.heavy_hitter_pairs(_events(spark, data_dir), 0.001)


def sampled_access_events(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A 1% sample of access events, reproducible for a given seed."""
    log = InputTables(spark, data_dir).query_log(with_position=True)
    sampled = usage.sample_rows(log, 0.01, seed, ["_file", "_row"])
    return event_ops.access_events(sampled.drop("_file", "_row"))


# --- catalog against the log ----------------------------------------------------


def access_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events marked with known_table and the listed columns the catalog lacks."""
    return coverage.access_events_enriched(_events(spark, data_dir), _snapshot(spark, data_dir))


def unknown_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables read but not catalogued."""
    return coverage.unknown_table_access(_events(spark, data_dir), _snapshot(spark, data_dir))


def unknown_column_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names read from catalogued tables that the catalog does not list."""
    return coverage.unknown_column_access(_events(spark, data_dir), _snapshot(spark, data_dir))


def column_access_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column name read: statements, clients, first and last time."""
    return coverage.column_access_counts(_events(spark, data_dir))


def unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued columns that no statement read."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return coverage.unused_columns(_events(spark, data_dir), _snapshot(spark, data_dir))


def unused_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued tables that no statement read."""
    return coverage.unused_tables(_events(spark, data_dir), _snapshot(spark, data_dir))


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued table: the share of its columns that statements read."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return coverage.column_coverage(_events(spark, data_dir), _snapshot(spark, data_dir))


def star_select_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events reading '*' with the star replaced by the catalogued columns."""
    return coverage.star_select_expansion(_events(spark, data_dir), _snapshot(spark, data_dir))


def column_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued column: the client hosts that read it."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    return coverage.column_readers(_events(spark, data_dir), _snapshot(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables new, dropped or changed between today's snapshot and the stored one."""
    tables = InputTables(spark, data_dir)
    return coverage.schema_drift(_snapshot(spark, data_dir), tables.stored_snapshot())


def column_access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column read, a column-level access fact table."""
    return coverage.column_access_events(_events(spark, data_dir))


def unknown_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers that receive statements but have no catalogued table."""
    tables = InputTables(spark, data_dir)
    return coverage.unknown_servers(tables.query_log(), tables.catalog())


# --- history --------------------------------------------------------------------


def new_client_node_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-table pairs read today that the stored history never had."""
    tables = InputTables(spark, data_dir)
    return history.new_client_node_pairs(_events(spark, data_dir), tables.stored_events())


def dormant_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued tables not read in the 14 days before the log's latest event."""
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()
    tables = InputTables(spark, data_dir)
    return history.dormant_tables(
        _events(spark, data_dir), tables.stored_events(), _snapshot(spark, data_dir), 14
    )


def key_collisions_by_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events sharing (ts, node_id) at millisecond versus whole-second time."""
    return history.key_collisions_by_precision(_events(spark, data_dir))


def already_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's events that the stored event table already holds."""
    tables = InputTables(spark, data_dir)
    return history.already_stored_events(
        _events(spark, data_dir), tables.stored_events().select(*EVENT_COLUMNS)
    )
