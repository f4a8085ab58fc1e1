"""Query log → access events.

An access event says which client (``orig_h``, ``orig_p``) read which columns
(``col_name_list``) of which table (``node_id``) and when (``ts``). One log row
gives one event; rows are never deduplicated unless a job asks for it. All of it
is a chain of projections: no shuffle by key and no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.keys import node_key
from accesslens.functions.statements import malformed_reason, statement_refs
from accesslens.functions.timestamps import parse_log_timestamp
from accesslens.schemas import EVENT_COLUMNS, LOG_COLUMNS


class MalformedStatementError(ValueError):
    """The log holds a statement that the text rules cannot read."""


def parse_log(log: DataFrame, precision: str = "millis", on_error: str = "null") -> DataFrame:
    """The log's six columns plus ``ts``, the statement references and ``node_id``.

    The parsed values are computed in one projection, where shared splits
    are evaluated once, and come out of a one-row ``inline``. Filters
    that later jobs put on them (``ts IS NOT NULL``, ``node_id IS NOT
    NULL``, ...) then stay above the parse instead of being pushed beneath
    it, where they would run the whole parse a second time.
    """
    refs = statement_refs("cmd", on_error=on_error)
    parsed = F.struct(
        parse_log_timestamp("timestamp", precision).alias("ts"),
        refs["db_name"].alias("db_name"),
        refs["tab_name"].alias("tab_name"),
        refs["col_name_list"].alias("col_name_list"),
        refs["malformed"].alias("malformed"),
    )
    return (
        log.select(*LOG_COLUMNS)
        .select(*LOG_COLUMNS, parsed.alias("_parsed"))
        .select(*LOG_COLUMNS, F.inline(F.array("_parsed")))
        .withColumn("node_id", node_key("resp_h", "resp_p", "db_name", "tab_name"))
    )


def access_events(log: DataFrame, precision: str = "millis", on_error: str = "null") -> DataFrame:
    """One event per log row: ``ts, node_id, orig_h, orig_p, col_name_list``.

    A malformed statement gives NULL ``node_id`` and ``col_name_list``
    (``on_error="null"``) or fails the job when the plan runs (``"fail"``).
    A bad time text gives NULL ``ts``. ``precision="seconds"`` cuts ``ts`` to
    the whole second.
    """
    return parse_log(log, precision, on_error).select(*EVENT_COLUMNS)


def statement_refs_table(log: DataFrame) -> DataFrame:
    """Per log row: ``cmd, db_name, tab_name, col_name_list, malformed``."""
    refs = log.select("cmd", statement_refs("cmd").alias("_refs"))
    return refs.select(
        "cmd",
        F.col("_refs.db_name").alias("db_name"),
        F.col("_refs.tab_name").alias("tab_name"),
        F.col("_refs.col_name_list").alias("col_name_list"),
        F.col("_refs.malformed").alias("malformed"),
    )


def log_timestamps(log: DataFrame) -> DataFrame:
    """Per log row: the raw ``timestamp`` text and its parsed ``ts`` (NULL if bad)."""
    return log.select("timestamp", parse_log_timestamp("timestamp").alias("ts"))


def first_malformed_statement(log: DataFrame):
    """One malformed statement of the log as ``(found, cmd)``; ``(False, None)`` if none.

    Only ``cmd`` is scanned, and the scan stops at the first hit.
    """
    hit = (
        log.select("cmd")
        .where(malformed_reason("cmd").isNotNull())
        .limit(1)
        .collect()
    )
    return (True, hit[0]["cmd"]) if hit else (False, None)


def check_statements(log: DataFrame) -> None:
    """Raise :class:`MalformedStatementError` when any statement is malformed."""
    found, cmd = first_malformed_statement(log)
    if found:
        shown = "NULL" if cmd is None else repr(cmd)
        raise MalformedStatementError(f"malformed statement in the query log: {shown}")


def quarantine_split(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the log into usable events and quarantined raw rows with a reason.

    A row is usable when its ``ts``, ``node_id`` and ``col_name_list`` are all
    non-NULL. Other rows keep their six raw columns plus ``reason``:
    'malformed_cmd', else 'bad_timestamp', else 'missing_server'.
    """
    parsed = parse_log(log)
    usable = (
        F.col("ts").isNotNull()
        & F.col("node_id").isNotNull()
        & F.col("col_name_list").isNotNull()
    )
    events = parsed.where(usable).select(*EVENT_COLUMNS)
    reason = (
        F.when(F.col("malformed"), F.lit("malformed_cmd"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("missing_server"))
    )
    quarantined = parsed.where(~usable).select(*LOG_COLUMNS, reason.alias("reason"))
    return events, quarantined


def distinct_log_rows(log: DataFrame) -> DataFrame:
    """One row per group of identical log rows (NULL equal to NULL).

    The aggregate combines map-side first, so a group holding a large share of
    the log shrinks to one row per task before the shuffle.
    """
    return log.select(*LOG_COLUMNS).dropDuplicates(LOG_COLUMNS)


def dedup_access_events(log: DataFrame) -> DataFrame:
    """Access events with capture retries removed: identical log rows count once."""
    return access_events(distinct_log_rows(log))
