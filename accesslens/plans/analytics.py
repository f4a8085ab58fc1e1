"""Graph, mining, model and arrival-order jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import arrival, graph, mining, models
from accesslens.operators import catalog as catalog_ops
from accesslens.operators import events as event_ops
from accesslens.sources.files import InputTables
from accesslens.sources.store import TableStore


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_ops.access_events(InputTables(spark, data_dir).query_log())


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_ops.catalog_snapshot(InputTables(spark, data_dir).catalog())


def _with_checkpoints(spark: SparkSession, data_dir: str) -> None:
    TableStore.for_inputs(spark, data_dir).checkpoint_dir()


def client_node_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and tables grouped into connected components of the access graph."""
    _with_checkpoints(spark, data_dir)
    return graph.client_node_components(_events(spark, data_dir))


def node_coaccess_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of tables in the graph of tables read by the same clients."""
    _with_checkpoints(spark, data_dir)
    return graph.node_coaccess_rank(_events(spark, data_dir))


def frequent_column_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of 2 or 3 columns read together by at least 5% of a table's statements."""
    _with_checkpoints(spark, data_dir)
    return mining.frequent_column_sets(_events(spark, data_dir), 0.05, 100)


def similar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalogued tables with Jaccard similarity of at least 0.9."""
    return mining.similar_tables(_snapshot(spark, data_dir), 0.9, 5)


def unknown_column_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each uncatalogued column read, the nearest catalogued column of its table."""
    _with_checkpoints(spark, data_dir)
    return mining.unknown_column_suggestions(_events(spark, data_dir), _snapshot(spark, data_dir))


def client_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client hosts clustered by the tables and columns they read."""
    _with_checkpoints(spark, data_dir)
    return models.client_profile_clusters(_events(spark, data_dir), _snapshot(spark, data_dir))


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-days of the log scored against each client's stored history."""
    _with_checkpoints(spark, data_dir)
    tables = InputTables(spark, data_dir)
    return models.access_anomaly_scores(_events(spark, data_dir), tables.stored_events())


def access_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day statement count per table from stored history and the log."""
    tables = InputTables(spark, data_dir)
    return models.access_volume_forecast(_events(spark, data_dir), tables.stored_events())


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows that arrived an hour or more after their event time, per server and hour."""
    log = InputTables(spark, data_dir).query_log(with_position=True)
    return arrival.late_row_report(log, 1)
