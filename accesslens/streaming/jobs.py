"""Streaming access jobs: the query log read as a stream of arriving files.

Every job keeps its progress and state in a checkpoint folder under its
``root`` and writes its output under the same root, so a stopped job resumes
where it stopped: the file source records which files it consumed, the
Parquet sink commits each batch once, and batch writes made through
``foreachBatch`` go to a folder named by the batch id and replace it on a
replay, so a replayed batch never adds rows twice.

Output of jobs in update or complete mode is a change log (one folder per
batch); the ``read_*`` functions turn it into the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.events import access_events
from accesslens.schemas import EVENT_COLUMNS, LOG_COLUMNS, QUERY_LOG_SCHEMA

# Rows may arrive up to 48 hours late; state is kept for 3 days of event time.
ALLOWED_LATENESS = "3 days"
SESSION_GAP = "30 minutes"


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The query log as a stream of files under its fixed six-column schema.

    ``source`` is a folder or a glob of Parquet files.
    """
    reader = spark.readStream.schema(QUERY_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source).select(*LOG_COLUMNS)


def _start(writer, root: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", _path(root, "_checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _changelog_writer(root: str):
    """foreachBatch sink: each batch's rows replace the folder of that batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_path(root, "changes", f"batch_id={batch_id}"))

    return write


def _latest(spark: SparkSession, root: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value per key: the row of the latest batch that emitted the key."""
    changes = spark.read.parquet(_path(root, "changes"))
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- access events ------------------------------------------------------------------


def stream_access_events(
    spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append one access event per arriving log row to ``<root>/dynamic_data``."""
    events = access_events(log_stream(spark, source, max_files_per_trigger))
    writer = events.writeStream.format("parquet").outputMode("append").option("path", _path(root, "dynamic_data"))
    return _start(writer, root, available_now)


def read_stream_events(spark: SparkSession, root: str) -> DataFrame:
    """Events committed by :func:`stream_access_events` (or the dedup job)."""
    return spark.read.parquet(_path(root, "dynamic_data")).select(*EVENT_COLUMNS)


# --- hourly counts -----------------------------------------------------------------------


def stream_hourly_node_counts(
    spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Events per node and UTC hour of event time, updated as rows arrive.

    Late rows count as long as they are within the allowed lateness; older
    windows are dropped from state, so state stays bounded.
    """
    events = access_events(log_stream(spark, source, max_files_per_trigger)).where(
        F.col("ts").isNotNull() & F.col("node_id").isNotNull()
    )
    counts = (
        events.withWatermark("ts", ALLOWED_LATENESS)
        .groupBy("node_id", F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(
            "node_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_events",
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(root))
    return _start(writer, root, available_now)


def read_hourly_node_counts(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root, ["node_id", "window_start"], ["window_end", "n_events"])


# --- deduplication ---------------------------------------------------------------------


def stream_dedup_events(
    spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Drop capture retries (identical log rows) before turning rows into events.

    Retries arrive soon after the first copy, whatever time the row names, so
    rows are placed by their arrival: none is ever too late, and a key leaves
    the state once it is older than the allowed lateness.
    """
    log = log_stream(spark, source, max_files_per_trigger).withColumn("_arrived", F.current_timestamp())
    unique = log.withWatermark("_arrived", ALLOWED_LATENESS).dropDuplicatesWithinWatermark(LOG_COLUMNS)
    events = access_events(unique.select(*LOG_COLUMNS))
    writer = events.writeStream.format("parquet").outputMode("append").option("path", _path(root, "dynamic_data"))
    return _start(writer, root, available_now)


# --- sessions -------------------------------------------------------------------------------


def stream_client_sessions(
    spark: SparkSession,
    source: str,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    mode: str = "complete",
) -> StreamingQuery:
    """Client activity sessions (gap 30 minutes), kept current as rows arrive.

    Session windows merge when a late row bridges two sessions. In
    ``mode="complete"`` each batch writes the whole current session table and
    the latest batch holds the answer, open sessions included; state grows
    with the number of sessions, which suits runs over a bounded log. For a
    stream that runs indefinitely use ``mode="append"``: a session is written
    once, when the watermark (allowed lateness) has passed its end, and its
    state is dropped then, so state stays bounded; read it with
    :func:`read_closed_sessions`.
    """
    events = access_events(log_stream(spark, source, max_files_per_trigger)).where(
        F.col("ts").isNotNull() & F.col("orig_h").isNotNull()
    )
    sessions = (
        events.withWatermark("ts", ALLOWED_LATENESS)
        .groupBy("orig_h", F.session_window("ts", SESSION_GAP).alias("s"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.max("ts").alias("session_end"),
            F.collect_set("node_id").alias("_nodes"),
        )
        .select(
            "orig_h",
            F.col("s.start").alias("session_start"),
            "session_end",
            "n_events",
            F.size("_nodes").cast("bigint").alias("n_nodes"),
        )
    )
    if mode == "append":
        writer = sessions.writeStream.format("parquet").outputMode("append").option(
            "path", _path(root, "sessions")
        )
    elif mode == "complete":
        writer = sessions.writeStream.outputMode("complete").foreachBatch(_changelog_writer(root))
    else:
        raise ValueError(f"mode must be 'complete' or 'append', not {mode!r}")
    return _start(writer, root, available_now)


def read_closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions written by ``stream_client_sessions(mode="append")``."""
    return spark.read.parquet(_path(root, "sessions")).select(
        "orig_h", "session_start", "session_end", "n_events", "n_nodes"
    )


def read_client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session table as of the latest committed batch."""
    changes = spark.read.parquet(_path(root, "changes"))
    last = changes.select(F.max("batch_id")).scalar()
    return changes.where(F.col("batch_id") == last).select(
        "orig_h", "session_start", "session_end", "n_events", "n_nodes"
    )


# --- new pair alerts ----------------------------------------------------------------------


def stream_new_pair_alerts(
    spark: SparkSession,
    source: str,
    history: DataFrame,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """One alert per (client, node) pair that the stored history never had.

    Pairs of the history are joined as a static table. Each pair keeps its
    alert time in state (the earliest event time seen): a pair first seen
    without a readable time gets its time filled in when a timed event
    arrives, so the alert table holds one row per new pair. A batch writes a
    pair again only when its alert time has changed.
    """
    # A stream-static join reads its static side again in every batch: read
    # the history once, keep only its distinct pairs in the job's folder, and
    # join against that much smaller table.
    pairs_path = _path(root, "history_pairs")
    (
        history.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())
        .select("orig_h", "node_id")
        .distinct()
        .write.mode("overwrite")
        .parquet(pairs_path)
    )
    seen = spark.read.parquet(pairs_path)
    events = access_events(log_stream(spark, source, max_files_per_trigger)).where(
        F.col("orig_h").isNotNull() & F.col("node_id").isNotNull()
    )
    alerts = (
        events.join(seen, ["orig_h", "node_id"], "left_anti")
        .groupBy("orig_h", "node_id")
        .agg(F.min("ts").alias("alert_ts"))
    )
    write = _changelog_writer(root)

    def write_news(batch: DataFrame, batch_id: int) -> None:
        # The stream emits every pair active in a batch; only what no earlier batch said is an alert.
        if batch_id > 0:
            written = batch.sparkSession.read.schema(
                "orig_h string, node_id string, alert_ts timestamp, batch_id long"
            ).parquet(_path(root, "changes"))
            said = written.where(F.col("batch_id") < batch_id).select(*[F.col(c).alias(f"_{c}") for c in batch.columns])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in batch.columns]
            batch = batch.join(said, same, "left_anti")
        write(batch, batch_id)

    writer = alerts.writeStream.outputMode("update").foreachBatch(write_news)
    return _start(writer, root, available_now)


def read_new_pair_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root, ["orig_h", "node_id"], ["alert_ts"])
