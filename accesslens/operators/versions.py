"""The catalog's history: which columns a table had, and from when to when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.timestamps import utc_date
from accesslens.schemas import EVENT_COLUMNS

HISTORY_COLUMNS = ["node_id", "col_name_list", "valid_from", "valid_to"]


def node_versions(columns: DataFrame) -> DataFrame:
    """``node_id`` and its distinct column names, sorted, from rows of ``node_id, col_name``."""
    named = columns.where(F.col("node_id").isNotNull())
    return named.groupBy("node_id").agg(F.sort_array(F.collect_set("col_name")).alias("col_name_list"))


def history_start(snapshot: DataFrame) -> DataFrame:
    """A history that knows one snapshot: valid since an unknown date, and still."""
    columns = snapshot.select("node_id", F.explode_outer("col_name_list").alias("col_name"))
    unknown = F.lit(None).cast("date")
    return node_versions(columns).select("*", unknown.alias("valid_from"), unknown.alias("valid_to"))


def apply_day(history: DataFrame, today: DataFrame, run_date: dt.date) -> DataFrame:
    """The history after a day's versions (``node_id, col_name_list``) are applied. Days come in order.

    Unchanged tables keep their row. A changed or vanished table's row ends on
    ``run_date``, and a changed or new one begins a row then. Applying a day
    again changes nothing; applying it with other columns corrects it.
    """
    day = F.lit(run_date)
    past = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    held = history.where(F.col("valid_to").isNull()).select(
        "node_id", F.col("col_name_list").alias("_held"), "valid_from", F.lit(True).alias("_was")
    )
    both = held.join(today.select("node_id", "col_name_list", F.lit(True).alias("_is")), "node_id", "full")
    same = F.coalesce(F.col("_held") == F.col("col_name_list"), F.lit(False))

    def row(names: str, since, until):
        return F.struct(
            F.col("node_id"), F.col(names).alias("col_name_list"), since.alias("valid_from"), until.cast("date").alias("valid_to")
        )

    # A row that began on this very day was never valid in its old form.
    lasted = F.coalesce(F.col("valid_from") < day, F.lit(True))
    rows = F.array(
        F.when(same, row("_held", F.col("valid_from"), F.lit(None))),
        F.when(F.col("_was") & ~same & lasted, row("_held", F.col("valid_from"), day)),
        F.when(F.col("_is") & ~same, row("col_name_list", day, F.lit(None))),
    )
    return past.unionByName(both.select(F.inline(F.array_compact(rows))))


def events_with_valid_columns(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each event with the version its table had on the event's UTC date, and the columns that version lacks.

    One row per event. A table's versions travel as one list, so the join is an
    ordinary one on ``node_id``, which adaptive execution splits for a table
    that many events read.
    """
    versions = history.groupBy("node_id").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "col_name_list")).alias("_versions")
    )
    date = utc_date("ts")

    def valid(v):
        return (v["valid_from"].isNull() | (v["valid_from"] <= date)) & (v["valid_to"].isNull() | (v["valid_to"] > date))

    version = F.when(F.col("ts").isNotNull(), F.get(F.filter("_versions", valid), 0))
    joined = events.join(versions, "node_id", "left").select(*EVENT_COLUMNS, version.alias("_v"))
    # The distinct missing names are few; the list is then gone through for their order and repeats.
    unknown = F.array_except("col_name_list", F.col("_v.col_name_list"))
    return joined.select(
        *EVENT_COLUMNS,
        F.col("_v").isNotNull().alias("has_version"),
        F.col("_v.valid_from").alias("valid_from"),
        F.when(
            F.col("_v").isNotNull(),
            F.filter("col_name_list", lambda c: (c != "*") & F.array_contains(unknown, c)),
        ).alias("missing_columns"),
    )


def schema_change_impact(events: DataFrame, drift: DataFrame) -> DataFrame:
    """Clients that read columns which the catalog has lost.

    ``drift`` names each table's removed columns and status. Events are added up
    per client and column list before they meet the lost columns.
    """
    lost = drift.where(F.size("removed_columns") > 0).select(
        "node_id", "removed_columns", (F.col("status") == "dropped").alias("table_dropped")
    )
    read = (
        events.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull() & F.col("col_name_list").isNotNull())
        .groupBy("node_id", "orig_h", F.array_distinct("col_name_list").alias("_read"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_last"))
    )
    hit = F.when(F.array_contains("_read", "*"), F.col("removed_columns")).otherwise(
        F.array_intersect("removed_columns", "_read")
    )
    return (
        read.join(lost, "node_id")
        .select("node_id", F.explode(hit).alias("col_name"), "orig_h", "table_dropped", "_n", "_last")
        .groupBy("node_id", "col_name", "orig_h", "table_dropped")
        .agg(F.sum("_n").alias("n_events"), F.max("_last").alias("last_ts"))
    )
