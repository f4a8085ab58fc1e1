"""Sessionization that stays parallel when one key holds a large share of rows.

A key's timeline is cut into buckets as long as the gap that ends a session. Two
times in one bucket are never further apart than that, so no session ends
inside a bucket and its rows needn't be ordered: they are added up. Only the
buckets' summaries are ordered per key, one for each bucket with any activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame, key: str = "orig_h", ts: str = "ts", gap_seconds: int = 1800, distinct_col: str = "node_id"
) -> DataFrame:
    """One row per session: ``key, session_start, session_end, n_events, n_nodes``.

    A session ends when the next time of the same key is more than
    ``gap_seconds`` later; exactly ``gap_seconds`` continues it, and equal
    times share a session. ``n_nodes`` counts distinct non-NULL
    ``distinct_col`` values of the session. Needs the session's checkpoint
    folder.
    """
    gap = gap_seconds * 1_000_000
    us = F.unix_micros(ts)
    # Two branches read this (the cells and their buckets), so it is written once.
    cells = (
        events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(key, F.floor(us / F.lit(gap)).alias("_b"), distinct_col)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(us).alias("_first"), F.max(us).alias("_last"))
        .checkpoint(eager=True)
    )
    per_key = Window.partitionBy(key).orderBy("_b")
    buckets = cells.groupBy(key, "_b").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    before = F.lag("_last").over(per_key)
    opens = F.when(before.isNull() | (F.col("_first") - before > gap), F.col("_first"))
    buckets = buckets.withColumn("_opens", opens).select(
        key, "_b", F.last("_opens", ignorenulls=True).over(per_key).alias("_start")
    )
    return (
        cells.join(buckets, [key, "_b"])
        .groupBy(key, F.timestamp_micros("_start").alias("session_start"))
        .agg(
            F.timestamp_micros(F.max("_last")).alias("session_end"),
            F.sum("_n").cast("bigint").alias("n_events"),
            F.countDistinct(distinct_col).cast("bigint").alias("n_nodes"),
        )
    )


def peak_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The most sessions open at once on each server, and the earliest time with that many.

    ``events`` has ``orig_h, resp_h, resp_p, ts``. A session is one client's
    activity on one server and is open from its first to its last time, both
    included. Openings and closings are added up per server and hour; an hour
    starts from the sum of all earlier ones, so its times are ordered apart
    from the rest. Needs the session's checkpoint folder.
    """
    server = ["resp_h", "resp_p"]
    whole = [F.col(c).isNotNull() for c in ("orig_h", *server, "ts")]
    keyed = events.where(whole[0] & whole[1] & whole[2] & whole[3]).select(
        F.struct("orig_h", *server).alias("_key"), "ts", F.lit(0).alias("_one")
    )
    sessions = sessionize(keyed, "_key", "ts", gap_seconds, "_one").select("_key.*", "session_start", "session_end")

    def point(time: str, opened: int):
        return F.struct(F.col(time).alias("_t"), F.lit(opened).alias("_o"), F.lit(1 - opened).alias("_c"))

    points = (
        sessions.select(*server, F.inline(F.array(point("session_start", 1), point("session_end", 0))))
        .groupBy(*server, F.unix_micros("_t").alias("_t"))
        .agg(F.sum("_o").alias("_o"), F.sum("_c").alias("_c"))
        .withColumn("_hour", F.floor(F.col("_t") / F.lit(3_600_000_000)))
        .checkpoint(eager=True)
    )
    hours = points.groupBy(*server, "_hour").agg(F.sum(F.col("_o") - F.col("_c")).alias("_net"))
    earlier = Window.partitionBy(*server).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*server, "_hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*server, "_hour").orderBy("_t")
    # A session that ends now is still open now.
    open_now = (
        F.col("_base")
        + F.sum("_o").over(inside)
        - F.coalesce(F.sum("_c").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    swept = points.join(hours, [*server, "_hour"]).select(*server, "_t", "_o", open_now.alias("_open"))
    peak = F.max(F.struct(F.col("_open").alias("n"), (-F.col("_t")).alias("t")))
    return swept.groupBy(*server).agg(F.sum("_o").alias("n_sessions"), peak.alias("_peak")).select(
        *server, "n_sessions", F.col("_peak.n").alias("peak_sessions"), F.timestamp_micros(-F.col("_peak.t")).alias("peak_ts")
    )
