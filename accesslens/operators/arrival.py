"""Arrival order of the query log: rows that arrived long after their event time.

The log is stored in arrival order, so a row's position in its file is its
arrival rank. The arrival clock tells how far event time had come when a row
arrived: the greatest median event time of the chunks of rows before its own. A
median doesn't move with a few late rows or wrong times. The running maximum is
taken within blocks of chunks and over one row per block, so no task orders rows
of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.timestamps import parse_log_timestamp

_MICROS_PER_HOUR = 3_600_000_000
_CHUNKS_PER_BLOCK = 10_000


def arrival_lateness(log_with_position: DataFrame, chunk_rows: int = 100) -> DataFrame:
    """Log rows with ``ts`` and ``lateness_us`` (0 when not late; NULL when ts is NULL).

    ``log_with_position`` carries ``_file`` and ``_row`` (see ``with_position``
    on the scans); files are taken in name order. Lateness is measured from the
    clock before the row's chunk of ``chunk_rows`` rows, so the first chunk has none.
    """
    rows = log_with_position.withColumn("ts", parse_log_timestamp("timestamp")).withColumn(
        "_chunk", F.floor(F.col("_row") / F.lit(chunk_rows))
    )
    medians = rows.groupBy("_file", "_chunk").agg(F.percentile_approx("ts", 0.5).alias("_median"))
    medians = medians.withColumn("_block", F.floor(F.col("_chunk") / F.lit(_CHUNKS_PER_BLOCK)))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = medians.groupBy("_file", "_block").agg(F.max("_median").alias("_latest"))
    blocks = blocks.select("_file", "_block", F.max("_latest").over(earlier).alias("_carry"))
    within = Window.partitionBy("_file", "_block").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    clock = medians.withColumn("_before", F.max("_median").over(within)).join(blocks, ["_file", "_block"])
    clock = clock.select("_file", "_chunk", F.greatest("_before", "_carry").alias("_clock"))
    # A chunk has one clock row: those are looked up, so that no task sorts rows of the log.
    clock = clock.hint("shuffle_hash")
    late = F.greatest(F.unix_micros("_clock") - F.unix_micros("ts"), F.lit(0))
    return rows.join(clock, ["_file", "_chunk"]).withColumn("lateness_us", F.when(F.col("ts").isNotNull(), late))


def late_row_report(log_with_position: DataFrame, min_hours: int = 1) -> DataFrame:
    """Per server and whole hour of lateness: rows at least ``min_hours`` late.

    Returns ``resp_h, resp_p, lateness_hours, n_rows, n_clients,
    earliest_ts, latest_ts``.
    """
    late = arrival_lateness(log_with_position).where(
        F.col("lateness_us") >= F.lit(min_hours * _MICROS_PER_HOUR)
    )
    return late.groupBy(
        "resp_h", "resp_p", F.floor(F.col("lateness_us") / F.lit(_MICROS_PER_HOUR)).cast("int").alias("lateness_hours")
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("orig_h").alias("n_clients"),
        F.min("ts").alias("earliest_ts"),
        F.max("ts").alias("latest_ts"),
    )
