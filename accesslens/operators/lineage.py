"""Which tables statements write, and where copied data can get to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.scanner import copy_target, table_actions
from accesslens.functions.timestamps import parse_log_timestamp, utc_date
from accesslens.operators.events import parse_log
from accesslens.schemas import NODE_KEY_DELIMITER
from accesslens.sources.store import stage


def _use(df: DataFrame, keys: list[str]) -> DataFrame:
    """Statements, distinct clients and times per key.

    Rows are added up per client first, so that counting clients never moves
    the log's rows.
    """
    per_client = df.groupBy(*keys, "orig_h").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    return per_client.groupBy(*keys).agg(
        F.sum("_n").alias("n_statements"),
        F.count("orig_h").alias("n_clients"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def table_reads_and_writes(log: DataFrame) -> DataFrame:
    """Every table that statements read, insert into, update or delete from, per server.

    ``resp_h, resp_p, table_name, action, n_statements, n_clients, first_ts,
    last_ts``; a statement counts once per table and action. See
    :func:`accesslens.functions.scanner.table_actions` for the rules.
    """
    done = log.select(
        "resp_h", "resp_p", "orig_h", parse_log_timestamp("timestamp").alias("ts"), F.inline(table_actions("cmd"))
    )
    return _use(done, ["resp_h", "resp_p", "table_name", "action"])


def copies(log: DataFrame) -> DataFrame:
    """Log rows that copy data from one table into another: ``source_id, target_id, orig_h, ts, col_name_list``.

    A copy is an INSERT INTO whose select is readable. Both tables are node
    keys on the row's server; rows without a server are left out.
    """
    sep = NODE_KEY_DELIMITER
    target = copy_target("cmd")
    rows = parse_log(log.where(target.isNotNull())).where(F.col("node_id").isNotNull())
    path = F.regexp_replace(target, r"\A([^.]*)\.", f"$1{sep}")
    return rows.select(
        F.col("node_id").alias("source_id"),
        F.concat("resp_h", F.lit(sep), F.col("resp_p").cast("string"), F.lit(sep), path).alias("target_id"),
        "orig_h",
        "ts",
        "col_name_list",
    )


def column_copy_lineage(log: DataFrame) -> DataFrame:
    """Per source table, target table and column copied: statements, clients and the last time."""
    columns = copies(log).select(
        "source_id", "target_id", "orig_h", "ts", F.explode(F.array_distinct("col_name_list")).alias("col_name")
    )
    return _use(columns, ["source_id", "target_id", "col_name"]).drop("first_ts")


def copied_data_reach(log: DataFrame) -> DataFrame:
    """Tables that a table's data may have reached through copies run one after the other.

    ``source_id, reached_id, first_ts, n_copies``: the earliest arrival, and
    the fewest copies of any chain. Each turn adds one copy to the chains found
    so far. Only the earliest arrival of each length matters, and only if it is
    earlier than those of all shorter chains, so cycles die out. A pair of
    tables keeps its copies' times in one list a day, from which the next time
    after an arrival is taken; rows don't grow with the number of copies.
    """
    times = (
        copies(log)
        .where(F.col("ts").isNotNull() & (F.col("source_id") != F.col("target_id")))
        .groupBy("source_id", "target_id", utc_date("ts").alias("day"))
        .agg(F.collect_set("ts").alias("times"))
    )
    edges = stage(times.withColumnsRenamed({"source_id": "via", "target_id": "reached_id"}))
    latest = edges.groupBy(F.col("via").alias("source_id"), "reached_id").agg(F.min(F.array_min("times")).alias("first_ts"))
    reach = latest = stage(latest.withColumn("n_copies", F.lit(1).cast("bigint")))
    turn = 1
    while not latest.isEmpty():
        turn += 1
        arrived = latest.select("source_id", F.col("reached_id").alias("via"), F.col("first_ts").alias("_at"))
        later = F.array_min(F.filter("times", lambda t: t > F.col("_at")))
        onward = (
            arrived.join(edges, "via")
            .where((F.col("day") >= utc_date("_at")) & (F.col("reached_id") != F.col("source_id")))
            .groupBy("source_id", "reached_id")
            .agg(F.min(later).alias("_new_ts"))
            .where(F.col("_new_ts").isNotNull())
        )
        found = stage(
            onward.join(reach, ["source_id", "reached_id"], "full").select(
                "source_id",
                "reached_id",
                F.least("first_ts", "_new_ts").alias("first_ts"),
                F.coalesce("n_copies", F.lit(turn)).cast("bigint").alias("n_copies"),
                F.coalesce(F.col("_new_ts") < F.col("first_ts"), F.col("first_ts").isNull()).alias("_moved"),
            )
        )
        reach, latest = found.drop("_moved"), found.where("_moved").select("source_id", "reached_id", "first_ts")
    return reach
