"""End-to-end jobs: golden samples, failure behaviour, stored-table laws, plan shape."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.operators import events as event_ops
from accesslens.operators import maintenance as ops
from accesslens.operators.catalog import catalog_snapshot
from accesslens.plans import core, maintenance
from accesslens.schemas import CATALOG_SCHEMA, EVENTS_SCHEMA, QUERY_LOG_SCHEMA
from accesslens.sources.store import TableStore

# A small catalog and log, made up for the test.
CATALOG_SAMPLE = [
    ("db-north", 5432, "shop", "Orders", c) for c in ["total", "order_no", "placed_on", "order_no"]
] + [("db-north", 6432, "shop", "Orders", "order_no"), ("db-south", 3306, "zoo", "animals", "species")]
LOG_SAMPLE = [
    ("2031-07-01/23:59:59.999", "app-a", 50001, "db-north", 5432, "SELECT total, order_no FROM shop.Orders;"),
    ("2031-07-02/00:00:00.000", "app-b", 50002, "db-south", 3306, "SELECT * FROM zoo.animals"),
    ("2031-07-02/00:00:00.000", "app-b", 50002, "db-south", 3306, "SELECT * FROM zoo.animals"),
]


def _folder(spark, catalog=CATALOG_SAMPLE, log=LOG_SAMPLE, stored=None):
    folder = tempfile.mkdtemp(prefix="accesslens-inputs-")
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(os.path.join(folder, "column_catalog.parquet"))
    spark.createDataFrame(log, QUERY_LOG_SCHEMA).write.parquet(os.path.join(folder, "query_log.parquet"))
    spark.createDataFrame(stored or [], EVENTS_SCHEMA).write.parquet(os.path.join(folder, "stored_events.parquet"))
    spark.createDataFrame([], "node_id string, col_name_list array<string>").write.parquet(
        os.path.join(folder, "stored_snapshot.parquet")
    )
    return folder


def test_catalog_sample(spark):
    got = {r.node_id: r.col_name_list for r in core.catalog_snapshot(spark, _folder(spark)).collect()}
    assert got == {
        "db-north:::5432:::shop:::Orders": ["order_no", "order_no", "placed_on", "total"],
        "db-north:::6432:::shop:::Orders": ["order_no"],
        "db-south:::3306:::zoo:::animals": ["species"],
    }


def test_log_sample(spark):
    rows = sorted(core.access_events(spark, _folder(spark)).collect(), key=lambda r: r.ts)
    midnight = dt.datetime(2031, 7, 2)
    assert [(r.ts, r.node_id, r.orig_h, r.orig_p, r.col_name_list) for r in rows] == [
        (midnight - dt.timedelta(milliseconds=1), "db-north:::5432:::shop:::Orders", "app-a", 50001, ["total", "order_no"]),
        (midnight, "db-south:::3306:::zoo:::animals", "app-b", 50002, ["*"]),
        (midnight, "db-south:::3306:::zoo:::animals", "app-b", 50002, ["*"]),
    ]


def test_each_days_log_is_appended_once(spark):
    folder = _folder(spark)
    path = os.path.join(folder, "query_log.parquet")
    assert maintenance.events_partitioned_append(spark, folder).count() == 3
    assert maintenance.events_partitioned_append(spark, folder).count() == 3
    later = [("2031-07-03/08:00:00.000", "app-a", n, "db-north", 5432, "SELECT total FROM shop.Orders;") for n in range(5)]
    spark.createDataFrame(later, QUERY_LOG_SCHEMA).write.mode("overwrite").parquet(path)
    assert maintenance.events_partitioned_append(spark, folder).count() == 8
    assert maintenance.events_partitioned_append(spark, folder).count() == 8


def test_collect_columns_edge_cases(spark):
    catalog = [("h", 1, "d", "t", n) for n in ["y", "x", "x", None]] + [("h", 1, "d", "u", None)]
    catalog += [(None, 1, "d", "t", "a"), ("h", None, "d", "t", "b")]
    got = {r.node_id: r.col_name_list for r in catalog_snapshot(spark.createDataFrame(catalog, CATALOG_SCHEMA)).collect()}
    assert got == {"h:::1:::d:::t": ["x", "x", "y"], "h:::1:::d:::u": [], None: ["a", "b"]}


def test_node_key_delimiter_collision(spark):
    catalog = [("h", 1, "a:::b", "c", "x"), ("h", 1, "a", "b:::c", "y")]
    got = catalog_snapshot(spark.createDataFrame(catalog, CATALOG_SCHEMA)).collect()
    assert [(r.node_id, r.col_name_list) for r in got] == [("h:::1:::a:::b:::c", ["x", "y"])]


def test_timestamps(spark):
    texts = [
        "2020-03-14/00:41:00.6",
        "bad",
        "2020-03-14/00:41:00",
        "2020-02-30/00:41:00.663",
        "2020-03-14/00:41:00.663Z",
        "2026-11-02T10:00:00.123Z",
        "-",
        None,
    ]
    df = spark.createDataFrame([(t, "h", 1, "s", 2, "SELECT a FROM d.t;") for t in texts], QUERY_LOG_SCHEMA)
    got = [r.ts for r in event_ops.log_timestamps(df).collect()]
    assert got[0] == dt.datetime(2020, 3, 14, 0, 41, 0, 600000)
    assert got[1:] == [None] * 7


def test_strict_job_fails_and_keeps_stored_table(spark):
    log = LOG_SAMPLE + [("2020-03-14/00:45:00.000", "h", 1, "s", 2, "select a from d.t;")]
    folder = _folder(spark, log=log)
    store = TableStore.for_inputs(spark, folder, "access_events")
    before = core.build_events(spark, _folder(spark), store).count()
    with pytest.raises(event_ops.MalformedStatementError, match="select a from d.t"):
        core.access_events(spark, folder)
    assert store.read(core.EVENTS_TABLE).count() == before
    assert core.access_events_lenient(spark, folder).count() == len(log)


def test_quarantine_law(spark, sf001):
    events = core.access_events_quarantine(spark, sf001)
    quarantined = core.quarantined_log_rows(spark, sf001)
    total = spark.read.parquet(f"{sf001}/query_log.parquet").count()
    assert events.count() + quarantined.count() == total
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"malformed_cmd", "bad_timestamp", "missing_server"}


def test_daily_run_matches_lenient_and_reruns(spark, sf001):
    first = Counter(tuple(map(str, r)) for r in core.daily_access_run(spark, sf001).collect())
    again = Counter(tuple(map(str, r)) for r in core.daily_access_run(spark, sf001).collect())
    lenient = Counter(tuple(map(str, r)) for r in core.access_events_lenient(spark, sf001).collect())
    assert first == again == lenient


def _bag(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


def test_event_upsert_laws(spark, sf001):
    result = maintenance.events_upsert(spark, sf001)
    keys = result.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
    stored = spark.read.parquet(f"{sf001}/stored_events.parquet")
    new = event_ops.access_events(spark.read.parquet(f"{sf001}/query_log.parquet"))
    new_keys = new.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull()).select("ts", "node_id").distinct()
    # Each new key is held exactly once.
    assert keys.join(new_keys, ["ts", "node_id"], "left_semi").groupBy("ts", "node_id").count().where("count > 1").count() == 0
    assert result.join(new_keys, ["ts", "node_id"], "left_semi").count() == new_keys.count()
    # Untouched stored rows stay, repeats and NULL keys included.
    untouched = stored.join(new_keys, ["ts", "node_id"], "left_anti")
    assert not _bag(untouched) - _bag(result)
    # Merging the same batch again changes nothing.
    again = ops.upsert_events(result, new)
    assert again.count() == result.count()


def test_snapshot_upsert_idempotent(spark, sf001):
    result = maintenance.snapshot_upsert(spark, sf001)
    today = catalog_snapshot(spark.read.parquet(f"{sf001}/column_catalog.parquet"))
    assert _bag(ops.upsert_snapshot(result, today)) == _bag(result)


def test_partitioned_append_rerun_adds_nothing(spark, sf001):
    first = _bag(maintenance.events_partitioned_append(spark, sf001))
    second = _bag(maintenance.events_partitioned_append(spark, sf001))
    assert first == second
    stored = spark.read.parquet(f"{sf001}/stored_events.parquet").count()
    logged = spark.read.parquet(f"{sf001}/query_log.parquet").count()
    assert sum(first.values()) == stored + logged


def test_append_batch_replaces_a_half_written_batch(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="accesslens-folder-"), "events")
    rows = [(dt.datetime(2026, 11, d, 1), "n", "c", 1, ["a"]) for d in (2, 3, 4)] + [(None, "n", "c", 1, None)]
    df = spark.createDataFrame(rows, EVENTS_SCHEMA)
    # A stop after part of a batch: only the first date was written, no marker.
    df.limit(1).withColumn("event_date", F.to_date("ts")).withColumn("batch_id", F.lit("b1")).write.partitionBy(
        "event_date", "batch_id"
    ).parquet(folder)
    assert maintenance.append_batch(spark, folder, df, "b1")
    assert not maintenance.append_batch(spark, folder, df, "b1")
    assert maintenance.read_event_folder(spark, folder).count() == 4


def test_retention_and_compaction(spark, sf001):
    purged = maintenance.events_retention_purge(spark, sf001)
    latest = spark.read.parquet(f"{sf001}/stored_events.parquet").agg(F.max("ts")).first()[0]
    assert purged.where(F.col("ts") < F.lit(latest - dt.timedelta(days=30))).count() == 0
    compacted = maintenance.stored_events_compaction(spark, sf001)
    assert compacted.groupBy("ts", "node_id").count().where("count > 1").count() == 0
    assert compacted.where(F.col("ts").isNull() | F.col("node_id").isNull()).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_events_plan_is_one_stage_without_python(spark, sf001):
    df = event_ops.access_events(spark.read.parquet(f"{sf001}/query_log.parquet"))
    plan = _plan(df)
    # No shuffle of any kind: the scan, compiled projections, and nothing else.
    assert "Exchange" not in plan and "*(" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_statement_refs_scan_reads_only_cmd(spark, sf001):
    from accesslens.sources.files import InputTables

    df = event_ops.statement_refs_table(InputTables(spark, sf001).query_log())
    plan = _plan(df)
    assert "ReadSchema: struct<cmd:string>" in plan


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_event_upsert_brute_force(spark, data_root, scale):
    from accesslens.sources.files import InputTables

    folder = f"{data_root}/{scale}"
    tables = InputTables(spark, folder)

    def norm(r):
        return tuple(tuple(x) if isinstance(x, list) else x for x in r)

    stored = [norm(r) for r in tables.stored_events().collect()]
    new = [norm(r) for r in event_ops.access_events(tables.query_log()).collect()]
    new_keys = {(r[0], r[1]) for r in new if r[0] is not None and r[1] is not None}
    got = Counter(norm(r) for r in maintenance.events_upsert(spark, folder).collect())
    kept = Counter(r for r in stored if (r[0], r[1]) not in new_keys)
    assert not kept - got
    rest = got - kept
    assert sorted((r[0], r[1]) for r in rest.elements()) == sorted(new_keys)
    assert set(rest) <= set(new)


def test_volume_outliers_brute_force(spark):
    import math

    from accesslens.operators.usage import client_day_volume_outliers

    # Made-up activity: client "a" is steady for 20 days with one spike; "b" is
    # busy on one day only; "c" never varies; "d" is steady but absent one day,
    # which makes that absent day its outlier.
    base = dt.datetime(2026, 11, 1, 12)
    rows = []
    for day in range(20):
        rows += [("a", base + dt.timedelta(days=day))] * (60 if day == 7 else 2)
        rows += [("c", base + dt.timedelta(days=day))]
        if day != 11:
            rows += [("d", base + dt.timedelta(days=day))] * 10
    rows += [("b", base + dt.timedelta(days=3))] * 5
    events = spark.createDataFrame(
        [(ts, "n", h, 1, ["x"]) for h, ts in rows], EVENTS_SCHEMA
    )
    got = {(r.orig_h, r.event_date): (r.n_events, r.z) for r in client_day_volume_outliers(events).collect()}
    dates = sorted({ts.date() for _, ts in rows})
    want = {}
    for client in "abcd":
        counts = [sum(1 for h, ts in rows if h == client and ts.date() == d) for d in dates]
        mean = sum(counts) / len(counts)
        sd = math.sqrt(sum((c - mean) ** 2 for c in counts) / len(counts))
        for d, c in zip(dates, counts):
            if sd > 0 and abs((c - mean) / sd) > 3:
                want[(client, d)] = (c, (c - mean) / sd)
    assert got.keys() == want.keys() and ("d", dates[11]) in want
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9)


def test_dated_merge_matches_whole_table_merge(spark, data_root):
    from accesslens.sources.files import InputTables

    folder = f"{data_root}/sf0.01"
    tables = InputTables(spark, folder)
    path = os.path.join(tempfile.mkdtemp(prefix="accesslens-dated-"), "dynamic_data")
    maintenance.write_dated_events(tables.stored_events(), path)
    before = {r.event_date: r["count"] for r in maintenance.read_dated_events(spark, path).groupBy("event_date").count().collect()}
    new = event_ops.access_events(tables.query_log())
    set_aside = maintenance.merge_into_dated_events(spark, path, new)
    after = maintenance.read_dated_events(spark, path)
    whole = ops.upsert_events(tables.stored_events(), new)
    keyed = lambda df: Counter((r.ts, r.node_id) for r in df.select("ts", "node_id").collect())
    assert keyed(after) == keyed(whole)
    assert after.count() == whole.count()
    assert set_aside.count() == new.where(F.col("ts").isNull() | F.col("node_id").isNull()).count()
    # Dates without new keys were not rewritten: their row counts are unchanged.
    new_dates = {r[0] for r in new.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull()).select(F.to_date("ts")).distinct().collect()}
    counts = {r.event_date: r["count"] for r in after.groupBy("event_date").count().collect()}
    assert all(counts[d] == n for d, n in before.items() if d not in new_dates)


def test_preview_first_rows_of_a_total_order(spark, sf001):
    from accesslens.schemas import LOG_COLUMNS
    from accesslens.sources.files import InputTables

    log = InputTables(spark, sf001).query_log()
    order = [F.col(c).asc_nulls_first() for c in LOG_COLUMNS]
    got = [tuple(r) for r in core.preview(log, 5, order_by=order).collect()]
    want = [tuple(r) for r in log.orderBy(*order).collect()[:5]]
    assert got == want
    unordered = core.preview_query_log(spark, sf001).collect()
    assert len(unordered) == 5
    longest = log.agg(F.max(F.length("cmd"))).first()[0]
    assert core.preview(log.orderBy(F.desc(F.length("cmd"))), 1).first()["cmd"].__len__() == longest


def test_in_place_store_merges(spark, sf001):
    from accesslens.schemas import SNAPSHOT_SCHEMA
    from accesslens.sources.files import InputTables

    tables = InputTables(spark, sf001)
    store = TableStore(spark, tempfile.mkdtemp(prefix="accesslens-store-"))
    store.overwrite(core.SNAPSHOT_TABLE, tables.stored_snapshot())
    store.overwrite(core.EVENTS_TABLE, tables.stored_events())
    today = catalog_snapshot(tables.catalog())
    new = event_ops.access_events(tables.query_log())
    maintenance.merge_snapshot_in_store(store, today)
    maintenance.merge_events_in_store(store, new)
    assert _bag(store.read(core.SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)) == _bag(
        ops.upsert_snapshot(tables.stored_snapshot(), today)
    )
    merged = store.read(core.EVENTS_TABLE, EVENTS_SCHEMA)
    assert merged.count() == ops.upsert_events(tables.stored_events(), new).count()
    assert store.read(maintenance.UNMERGED_TABLE).count() == ops.unmergeable_events(new).count()
