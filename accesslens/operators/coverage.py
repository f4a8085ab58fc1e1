"""Access events checked against the table snapshot.

The snapshot side (one row per node) is much smaller than the events, but it
still grows with the number of tables, so joins are left to Spark: adaptive
execution turns them into broadcast joins when the snapshot side measures
under the broadcast threshold at run time, and splits skewed partitions (a
hot node) when they stay shuffle joins. Event-side aggregates run before joins
wherever the result allows, so joins see one row per key, not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAR = "*"


def catalog_nodes(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with a node key: ``node_id, col_name_list``."""
    return snapshot.where(F.col("node_id").isNotNull())


def catalog_columns(snapshot: DataFrame) -> DataFrame:
    """Distinct (node_id, col_name) pairs of the snapshot, names non-NULL."""
    return (
        catalog_nodes(snapshot)
        .select("node_id", F.explode("col_name_list").alias("col_name"))
        .where(F.col("col_name").isNotNull())
        .distinct()
    )


def list_shapes(events: DataFrame) -> DataFrame:
    """Events with a node, collapsed to distinct (node, client, list) with their count ``_n``.

    Reports that look at the lists in several ways read this one aggregate,
    far smaller than the log; it is written once as a reliable checkpoint so
    the log is scanned and parsed once. It has the event columns those
    reports use, so it stands in for the events there. Needs the session's
    checkpoint folder.
    """
    return (
        events.where(F.col("node_id").isNotNull())
        .groupBy("node_id", "orig_h", "col_name_list")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )


def _listed(events: DataFrame) -> DataFrame:
    return events.where(F.col("node_id").isNotNull() & F.col("col_name_list").isNotNull())


def read_columns(events: DataFrame) -> DataFrame:
    """Distinct (node_id, col_name) that some event lists, '*' included."""
    lists = _listed(events).select("node_id", "col_name_list").distinct()
    return lists.select("node_id", F.explode("col_name_list").alias("col_name")).distinct()


def star_nodes(events: DataFrame) -> DataFrame:
    """Nodes that some event reads whole with '*'."""
    return (
        _listed(events)
        .where(F.array_contains("col_name_list", STAR))
        .select("node_id")
        .distinct()
    )


def access_events_enriched(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events plus ``known_table`` and the listed names the catalog lacks for the node."""
    known = catalog_nodes(snapshot).select(
        "node_id", F.col("col_name_list").alias("_catalog"), F.lit(True).alias("_known")
    )
    joined = events.join(known, "node_id", "left")
    unknown = F.when(
        F.col("_known") & F.col("col_name_list").isNotNull(),
        F.filter(
            "col_name_list",
            lambda x: (x != F.lit(STAR)) & ~F.array_contains(F.col("_catalog"), x),
        ),
    )
    return joined.select(
        "ts",
        "node_id",
        "orig_h",
        "orig_p",
        "col_name_list",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_table"),
        unknown.alias("unknown_columns"),
    )


def unknown_table_access(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Nodes read but not catalogued: events, clients, first and last time."""
    per_node = (
        events.where(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.countDistinct("orig_h").alias("n_clients"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return per_node.join(catalog_nodes(snapshot).select("node_id"), "node_id", "left_anti")


def _element_reads(events: DataFrame) -> DataFrame:
    """One row per (event, distinct element of its list): node_id, col_name, orig_h, ts."""
    return _listed(events).select(
        "node_id", "orig_h", "ts", F.explode(F.array_distinct("col_name_list")).alias("col_name")
    )


def unknown_column_access(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(node, name) pairs read from catalogued nodes though the catalog lacks the name.

    Each event's list meets the node's catalogued names as a whole, so only
    unknown names, a small part of all reads, become rows and are counted.
    """
    catalog = (
        catalog_nodes(snapshot)
        .groupBy("node_id")
        .agg(F.flatten(F.collect_list("col_name_list")).alias("_catalog"))
    )
    unknown = F.array_except("col_name_list", F.concat("_catalog", F.array(F.lit(STAR))))
    per_client = (
        _listed(events)
        .select("node_id", "orig_h", "col_name_list")
        .join(catalog, "node_id")
        .select("node_id", "orig_h", F.explode(unknown).alias("col_name"))
        .where(F.col("col_name").isNotNull())
        .groupBy("node_id", "col_name", "orig_h")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_client.groupBy("node_id", "col_name").agg(
        F.sum("_n").alias("n_events"), F.count("orig_h").alias("n_clients")
    )


def unknown_columns(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (node, name) read from catalogued nodes that the catalog lacks."""
    reads = _element_reads(events).where(F.col("col_name") != STAR).select("node_id", "col_name").distinct()
    known = reads.join(catalog_nodes(snapshot).select("node_id"), "node_id", "left_semi")
    return known.join(catalog_columns(snapshot), ["node_id", "col_name"], "left_anti")


def column_access_counts(events: DataFrame) -> DataFrame:
    """Per (node, listed name): events, distinct clients, first and last time."""
    return _element_reads(events).groupBy("node_id", "col_name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.countDistinct("orig_h").alias("n_clients"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def unused_columns(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Catalogued (node, column) pairs that no event reads, '*' reading every column."""
    shapes = list_shapes(events)
    return (
        catalog_columns(snapshot)
        .join(read_columns(shapes), ["node_id", "col_name"], "left_anti")
        .join(star_nodes(shapes), "node_id", "left_anti")
    )


def unused_tables(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Catalogued nodes that no event reads, with their list length."""
    read = events.where(F.col("node_id").isNotNull()).select("node_id").distinct()
    return (
        catalog_nodes(snapshot)
        .join(read, "node_id", "left_anti")
        .select("node_id", F.size("col_name_list").cast("bigint").alias("n_columns"))
    )


def column_coverage(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per catalogued node: the share of its distinct columns that events read."""
    shapes = list_shapes(events)
    columns = catalog_columns(snapshot)
    n_columns = columns.groupBy("node_id").agg(F.count(F.lit(1)).alias("_n_columns"))
    n_read_direct = (
        columns.join(read_columns(shapes), ["node_id", "col_name"], "left_semi")
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("_n_direct"))
    )
    n_events = shapes.groupBy("node_id").agg(F.sum("_n").alias("_n_events"))
    stars = star_nodes(shapes).withColumn("_star", F.lit(True))
    nodes = catalog_nodes(snapshot).select("node_id").distinct()
    joined = (
        nodes.join(n_columns, "node_id", "left")
        .join(n_read_direct, "node_id", "left")
        .join(n_events, "node_id", "left")
        .join(stars, "node_id", "left")
    )
    n_col = F.coalesce(F.col("_n_columns"), F.lit(0))
    n_read = F.when(F.col("_star"), n_col).otherwise(F.coalesce(F.col("_n_direct"), F.lit(0)))
    return joined.select(
        "node_id",
        n_col.cast("bigint").alias("n_columns"),
        n_read.cast("bigint").alias("n_read"),
        F.when(n_col > 0, n_read / n_col).cast("double").alias("coverage"),
        F.coalesce(F.col("_n_events"), F.lit(0)).cast("bigint").alias("n_events"),
    )


def star_select_expansion(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Events reading '*', with each '*' replaced by the node's sorted distinct columns.

    Events of nodes that the catalog lacks (or with no node key) keep '*'.
    """
    stars = events.where(F.col("col_name_list").isNotNull() & F.array_contains("col_name_list", STAR))
    expansion = catalog_nodes(snapshot).select(
        "node_id",
        F.sort_array(F.array_distinct(F.filter("col_name_list", lambda x: x.isNotNull()))).alias("_cols"),
    )
    # A node key held by several stored rows would multiply events; keep one.
    expansion = expansion.dropDuplicates(["node_id"])
    joined = stars.join(expansion, "node_id", "left")
    expanded = F.flatten(
        F.transform(
            "col_name_list",
            lambda x: F.when((x == F.lit(STAR)) & F.col("_cols").isNotNull(), F.col("_cols")).otherwise(
                F.array(x)
            ),
        )
    )
    return joined.select("ts", "node_id", "orig_h", "orig_p", expanded.alias("expanded_list"))


def column_readers(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per catalogued (node, column): the sorted distinct client hosts that read it.

    A client reads a column by naming it or by reading '*'. Direct readers
    are collected per column; '*' readers once per node, and each column's
    list is the union of the two. Star reads are never expanded into one
    row per (column, client) before the shuffle, which for a wide table read
    whole by many clients would multiply the data moved.
    """
    shapes = list_shapes(events)
    columns = catalog_columns(snapshot)
    empty = F.array().cast("array<string>")
    direct = (
        shapes.where(F.col("orig_h").isNotNull() & F.col("col_name_list").isNotNull())
        .select("node_id", "orig_h", F.explode("col_name_list").alias("col_name"))
        .distinct()
        .join(columns, ["node_id", "col_name"], "left_semi")
        .groupBy("node_id", "col_name")
        .agg(F.collect_list("orig_h").alias("_direct"))
    )
    star = (
        _listed(shapes)
        .where(F.array_contains("col_name_list", STAR) & F.col("orig_h").isNotNull())
        .select("node_id", "orig_h")
        .distinct()
        .join(catalog_nodes(snapshot).select("node_id").distinct(), "node_id", "left_semi")
        .groupBy("node_id")
        .agg(F.collect_list("orig_h").alias("_star"))
    )
    readers = F.sort_array(F.array_union(F.coalesce("_direct", empty), F.coalesce("_star", empty)))
    return (
        columns.join(direct, ["node_id", "col_name"], "left")
        .join(star, "node_id", "left")
        .select("node_id", "col_name", readers.alias("readers"))
        .withColumn("n_readers", F.size("readers").cast("bigint"))
    )


def schema_drift(today: DataFrame, stored: DataFrame) -> DataFrame:
    """Nodes whose column sets differ between two snapshots: new, dropped or changed."""
    today_cols = catalog_columns(today)
    stored_cols = catalog_columns(stored)
    today_nodes = catalog_nodes(today).select("node_id").distinct().withColumn("_t", F.lit(True))
    stored_nodes = catalog_nodes(stored).select("node_id").distinct().withColumn("_s", F.lit(True))
    empty = F.array().cast("array<string>")

    def diff(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
        return (
            a.join(b, ["node_id", "col_name"], "left_anti")
            .groupBy("node_id")
            .agg(F.sort_array(F.collect_list("col_name")).alias(name))
        )

    nodes = today_nodes.join(stored_nodes, "node_id", "full")
    status = (
        F.when(F.col("_t") & F.col("_s"), F.lit("changed"))
        .when(F.col("_t"), F.lit("new"))
        .otherwise(F.lit("dropped"))
    )
    joined = (
        nodes.join(diff(today_cols, stored_cols, "_added"), "node_id", "left")
        .join(diff(stored_cols, today_cols, "_removed"), "node_id", "left")
        .select(
            "node_id",
            status.alias("status"),
            F.coalesce("_added", empty).alias("added_columns"),
            F.coalesce("_removed", empty).alias("removed_columns"),
        )
    )
    return joined.where(
        (F.col("status") != "changed")
        | (F.size("added_columns") > 0)
        | (F.size("removed_columns") > 0)
    )


def column_access_events(events: DataFrame) -> DataFrame:
    """One row per element of each event's list, with its position from 0."""
    return events.where(F.col("col_name_list").isNotNull()).select(
        "ts",
        "node_id",
        "orig_h",
        "orig_p",
        F.posexplode("col_name_list").alias("position", "col_name"),
    )


def unknown_servers(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Servers that receive statements but have no catalogued table."""
    per_server = (
        log.where(F.col("resp_h").isNotNull() & F.col("resp_p").isNotNull())
        .groupBy("resp_h", "resp_p")
        .agg(F.count(F.lit(1)).alias("n_statements"), F.countDistinct("orig_h").alias("n_clients"))
    )
    servers = (
        catalog.where(F.col("host").isNotNull() & F.col("port").isNotNull())
        .select(F.col("host").alias("resp_h"), F.col("port").alias("resp_p"))
        .distinct()
    )
    return per_server.join(servers, ["resp_h", "resp_p"], "left_anti")
