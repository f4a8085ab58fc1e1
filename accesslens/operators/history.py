"""Today's events compared with the stored event history."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.timestamps import truncate_to_second
from accesslens.schemas import EVENT_COLUMNS


def _pairs(df: DataFrame) -> DataFrame:
    return df.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())


def new_client_node_pairs(events: DataFrame, stored: DataFrame) -> DataFrame:
    """(client, node) pairs among today's events that the stored history never had."""
    today = _pairs(events).groupBy("orig_h", "node_id").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_events")
    )
    seen = _pairs(stored).select("orig_h", "node_id").distinct()
    return today.join(seen, ["orig_h", "node_id"], "left_anti")


def dormant_tables(events: DataFrame, stored: DataFrame, snapshot: DataFrame, days: int = 14) -> DataFrame:
    """Catalogued nodes with no access in the ``days`` before the log's latest event.

    Needs the session's checkpoint folder.
    """
    def last_by_node(df: DataFrame) -> DataFrame:
        return (
            df.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
            .groupBy("node_id")
            .agg(F.max("ts").alias("last_ts"))
        )

    # Today's last access per node is small and feeds both the as-of time and
    # the result: checkpoint it so the log is read once.
    today = last_by_node(events).checkpoint(eager=True)
    last = today.unionByName(last_by_node(stored)).groupBy("node_id").agg(F.max("last_ts").alias("last_ts"))
    as_of = today.select(F.max(F.unix_micros("last_ts"))).scalar()
    nodes = snapshot.where(F.col("node_id").isNotNull()).select("node_id").distinct()
    # Whole days of 24 hours in UTC, whatever the session time zone.
    cut = F.timestamp_micros(as_of - F.lit(int(days) * 86_400_000_000))
    return nodes.join(last, "node_id", "left").where(
        F.col("last_ts").isNull() | (F.col("last_ts") < cut)
    )


def key_collisions_by_precision(events: DataFrame) -> DataFrame:
    """How many events share (ts, node_id) at millisecond versus whole-second time."""
    keyed = events.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
    # Both precisions come from one pass over the events.
    both = keyed.select(
        "node_id",
        F.inline(
            F.array(
                F.struct(F.lit("millis").alias("time_precision"), F.col("ts").alias("_t")),
                F.struct(F.lit("seconds").alias("time_precision"), truncate_to_second("ts").alias("_t")),
            )
        ),
    )
    per_key = both.groupBy("time_precision", "_t", "node_id").agg(F.count(F.lit(1)).alias("_n"))
    shared = F.col("_n") >= 2
    return per_key.groupBy("time_precision").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(shared, 1)).alias("n_shared_keys"),
        F.coalesce(F.sum(F.when(shared, F.col("_n"))), F.lit(0)).alias("n_events_in_shared"),
    )


def already_stored_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct event values of today that the stored table already holds, with both counts.

    Both sides are reduced to distinct values with counts before the join,
    which matches all five columns with NULL equal to NULL.
    """
    today = events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_today"))
    held = stored.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_stored"))
    held = held.select(*[F.col(c).alias(f"_s_{c}") for c in EVENT_COLUMNS], "n_stored")
    cond = [today[c].eqNullSafe(held[f"_s_{c}"]) for c in EVENT_COLUMNS]
    return today.join(held, cond).select(*EVENT_COLUMNS, "n_today", "n_stored")


def stored_events_key_conflicts(stored: DataFrame) -> DataFrame:
    """Stored (ts, node_id) keys held by two or more rows, and how many distinct rows."""
    keyed = stored.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
    per_row = keyed.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("ts", "node_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") >= 2)
    )


