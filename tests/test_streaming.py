"""Streaming jobs: final results equal the batch jobs, and restarts add nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from accesslens.operators import events as event_ops
from accesslens.operators import history
from accesslens.operators.usage import client_sessions
from accesslens.schemas import EVENTS_SCHEMA, QUERY_LOG_SCHEMA
from accesslens.sources.files import InputTables
from accesslens.streaming import jobs


def _rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def split_log(data_root):
    """The sf0.01 query log cut into three files that arrive one after another."""
    table = pq.read_table(f"{data_root}/sf0.01/query_log.parquet")
    folder = tempfile.mkdtemp(prefix="accesslens-stream-parts-")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    parts = []
    for i in range(3):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        parts.append(path)
    return parts


def _arrive(parts, upto, folder):
    for path in parts[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            with open(path, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())


def _run_in_steps(spark, parts, start, read):
    """Run a stream as files arrive, stopping after each, then once more with nothing new."""
    inbox = tempfile.mkdtemp(prefix="accesslens-inbox-")
    root = tempfile.mkdtemp(prefix="accesslens-stream-")
    for upto in (1, 3, 3):
        _arrive(parts, upto, inbox)
        start(spark, inbox, root).awaitTermination()
    return read(spark, root)


def test_access_events_restart(spark, data_root, split_log):
    got = _run_in_steps(
        spark,
        split_log,
        lambda s, src, root: jobs.stream_access_events(s, src, root, max_files_per_trigger=1),
        jobs.read_stream_events,
    )
    want = event_ops.access_events(InputTables(spark, f"{data_root}/sf0.01").query_log())
    assert _rows(got) == _rows(want)


def test_dedup_restart(spark, data_root, split_log):
    got = _run_in_steps(spark, split_log, jobs.stream_dedup_events, jobs.read_stream_events)
    want = event_ops.dedup_access_events(InputTables(spark, f"{data_root}/sf0.01").query_log())
    assert _rows(got) == _rows(want)


def test_rows_of_any_time_are_kept_once(spark, tmp_path):
    # Made-up log: times around the clock, far behind and ahead of it, and unreadable, sent again in a second run.
    source, root = tmp_path / "log", str(tmp_path / "out")
    source.mkdir()
    now = dt.datetime.now(dt.timezone.utc)
    ahead = [now + dt.timedelta(hours=h, seconds=25) for h in (-2000, -1, 0, 1, 2, 2000)]
    times = [t.strftime("%Y-%m-%d/%H:%M:%S.000") for t in ahead] + ["-", None]
    table = pa.table(
        [pa.array(times), *(pa.array([v] * len(times), t) for v, t in (("c", pa.string()), (1, pa.int32()), ("s", pa.string()), (2, pa.int32())))]
        + [pa.array(["SELECT a FROM b.c;"] * len(times))],
        ["timestamp", "orig_h", "orig_p", "resp_h", "resp_p", "cmd"],
    )
    for run in "12":
        pq.write_table(table, source / f"{run}.parquet")
        jobs.stream_dedup_events(spark, str(source), root).awaitTermination()
    assert jobs.read_stream_events(spark, root).count() == len(times)


def test_sessions_restart(spark, data_root, split_log):
    got = _run_in_steps(spark, split_log, jobs.stream_client_sessions, jobs.read_client_sessions)
    events = event_ops.access_events(InputTables(spark, f"{data_root}/sf0.01").query_log())
    assert _rows(got) == _rows(client_sessions(events))


def test_new_pair_alerts_restart(spark, data_root, split_log):
    tables = InputTables(spark, f"{data_root}/sf0.01")
    got = _run_in_steps(
        spark,
        split_log,
        lambda s, src, root: jobs.stream_new_pair_alerts(s, src, tables.stored_events(), root),
        jobs.read_new_pair_alerts,
    )
    want = history.new_client_node_pairs(event_ops.access_events(tables.query_log()), tables.stored_events())
    assert _rows(got) == _rows(want.select("orig_h", "node_id", "first_ts"))


def test_a_pair_active_in_every_run_is_alerted_once(spark):
    # Made-up log rows: one client reads one table on three days.
    inbox, root = tempfile.mkdtemp(prefix="accesslens-inbox-"), tempfile.mkdtemp(prefix="accesslens-stream-")
    for day in (1, 2, 3):
        row = (f"2026-05-0{day}/10:00:00.000", "client", 1, "server", 2, "SELECT a FROM d.t;")
        spark.createDataFrame([row], QUERY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        history = spark.createDataFrame([], EVENTS_SCHEMA)
        jobs.stream_new_pair_alerts(spark, inbox, history, root).awaitTermination()
    written = spark.read.parquet(f"{root}/changes").collect()
    assert [(r.orig_h, r.alert_ts.day) for r in written] == [("client", 1)]


def test_hourly_counts_restart(spark, data_root, split_log):
    from pyspark.sql import functions as F

    from accesslens.functions.timestamps import hour_start

    got = _run_in_steps(spark, split_log, jobs.stream_hourly_node_counts, jobs.read_hourly_node_counts)
    events = event_ops.access_events(InputTables(spark, f"{data_root}/sf0.01").query_log())
    want = (
        events.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
        .groupBy("node_id", hour_start("ts").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    got = got.select("node_id", "window_start", "n_events")
    assert _rows(got) == _rows(want)


def test_sessions_append_mode_emits_only_closed_sessions(spark, data_root, split_log):
    got = _run_in_steps(
        spark,
        split_log,
        lambda s, src, root: jobs.stream_client_sessions(s, src, root, mode="append"),
        jobs.read_closed_sessions,
    )
    events = event_ops.access_events(InputTables(spark, f"{data_root}/sf0.01").query_log())
    every = _rows(client_sessions(events))
    closed = _rows(got)
    # Each emitted session is final; sessions within the lateness of the end stay open.
    assert closed and not closed - every and sum(closed.values()) < sum(every.values())
