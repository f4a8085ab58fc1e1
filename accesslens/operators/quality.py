"""Query-log checks: repeated rows, unreadable statements, data-quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.statements import malformed_reason
from accesslens.functions.timestamps import parse_log_timestamp
from accesslens.schemas import LOG_COLUMNS


def _grouped_rows(log: DataFrame) -> DataFrame:
    """Identical log rows (NULL equal to NULL) with their count ``_n``."""
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Log rows captured more than once: the six columns and ``copies``."""
    return (
        _grouped_rows(log)
        .where(F.col("_n") >= 2)
        .select(*LOG_COLUMNS, F.col("_n").alias("copies"))
    )


def malformed_statements(log: DataFrame) -> DataFrame:
    """Distinct unreadable statements: ``cmd, reason, n_rows, n_clients``.

    Rows are counted per (cmd, client) map-side first, so a statement sent
    by every client a million times still moves only one row per client.
    """
    bad = log.select("cmd", "orig_h").where(malformed_reason("cmd").isNotNull())
    per_client = bad.groupBy("cmd", "orig_h").agg(F.count(F.lit(1)).alias("_n"))
    per_cmd = per_client.groupBy("cmd").agg(
        F.sum("_n").alias("n_rows"), F.count("orig_h").alias("n_clients")
    )
    return per_cmd.select(
        "cmd", malformed_reason("cmd").alias("reason"), "n_rows", "n_clients"
    )


def log_quality_report(log: DataFrame) -> DataFrame:
    """Row counts of the log by data-quality problem: seven rows.

    rows, repeated_rows, null_timestamp, bad_timestamp, malformed_cmd,
    null_server, null_client. A row may match several checks.
    """
    grouped = _grouped_rows(log)
    n = F.col("_n")

    def weigh(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    ts_text = F.col("timestamp")
    totals = grouped.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_rows"),
        weigh(ts_text.isNull()).alias("null_timestamp"),
        weigh(ts_text.isNotNull() & parse_log_timestamp(ts_text).isNull()).alias("bad_timestamp"),
        weigh(malformed_reason("cmd").isNotNull()).alias("malformed_cmd"),
        weigh(F.col("resp_h").isNull() | F.col("resp_p").isNull()).alias("null_server"),
        weigh(F.col("orig_h").isNull() | F.col("orig_p").isNull()).alias("null_client"),
    )
    names = [
        "rows",
        "repeated_rows",
        "null_timestamp",
        "bad_timestamp",
        "malformed_cmd",
        "null_server",
        "null_client",
    ]
    return totals.unpivot([], names, "check_name", "n_rows").select(
        "check_name", F.col("n_rows").cast("bigint").alias("n_rows")
    )
