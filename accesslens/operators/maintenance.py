"""Keeping the stored tables in shape: merges, compaction and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.schemas import EVENT_COLUMNS, SNAPSHOT_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def upsert_snapshot(stored: DataFrame, today: DataFrame) -> DataFrame:
    """Stored snapshot merged with today's by node key.

    Every node of today gets exactly today's row; stored rows of other nodes
    stay unchanged, repeats and NULL keys included. Merging twice is the same
    as merging once.
    """
    fresh = today.where(F.col("node_id").isNotNull()).dropDuplicates(["node_id"]).select(*SNAPSHOT_COLUMNS)
    kept = stored.join(fresh.select("node_id"), "node_id", "left_anti").select(*SNAPSHOT_COLUMNS)
    return kept.unionByName(fresh)


def upsert_events(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored events merged with new ones by (ts, node_id), new rows winning.

    New rows with a NULL key are left out (see :func:`unmergeable_events`).
    One new row is kept per key.

    Only stored rows whose ``ts`` lies within the new keys' time range can
    share a key with them, so only that slice goes through the anti-join;
    the rest of the stored table passes through without a shuffle. The range
    is computed first (one small action) and applied as literal bounds, so a
    Parquet scan of the stored table skips row groups outside it.
    """
    merged = (
        new.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
        .dropDuplicates(["ts", "node_id"])
        .select(*EVENT_COLUMNS)
    )
    lo, hi = new.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull()).agg(
        F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))
    ).first()
    stored = stored.select(*EVENT_COLUMNS)
    if lo is None:
        return stored.unionByName(merged)
    in_range = F.col("ts").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi))) & F.col(
        "node_id"
    ).isNotNull()
    untouched = stored.where(~F.coalesce(in_range, F.lit(False)))
    candidates = stored.where(in_range)
    kept = candidates.join(merged.select("ts", "node_id"), ["ts", "node_id"], "left_anti")
    return untouched.unionByName(kept).unionByName(merged)


def unmergeable_events(new: DataFrame) -> DataFrame:
    """New events that cannot be merged by key: NULL ts or NULL node_id."""
    return new.where(F.col("ts").isNull() | F.col("node_id").isNull()).select(*EVENT_COLUMNS)


def compact_events(stored: DataFrame) -> DataFrame:
    """One row per stored (ts, node_id); rows with a NULL key part are dropped."""
    return (
        stored.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
        .dropDuplicates(["ts", "node_id"])
        .select(*EVENT_COLUMNS)
    )


def purge_events(stored: DataFrame, retention_days: int = 30) -> DataFrame:
    """Rows with ts at or after (latest ts - ``retention_days``); NULL ts removed.

    The latest time is read first (one small action, answered from Parquet
    statistics where possible) so the cut is a literal that the scan can use
    to skip whole row groups of old events.
    """
    latest = stored.select(F.unix_micros(F.max("ts"))).first()[0]
    if latest is None:
        return stored.where(F.lit(False)).select(*EVENT_COLUMNS)
    cut = latest - int(retention_days) * _MICROS_PER_DAY
    return stored.where(F.col("ts") >= F.timestamp_micros(F.lit(cut))).select(*EVENT_COLUMNS)
