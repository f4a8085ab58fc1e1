"""Model jobs checked on small made-up inputs with known answers."""

from __future__ import annotations

import datetime as dt
import math

from accesslens.operators.models import access_anomaly_scores, access_volume_forecast, client_profile_clusters
from accesslens.operators.usage import daily_volume_outliers
from accesslens.schemas import EVENTS_SCHEMA, SNAPSHOT_SCHEMA

BASE = dt.datetime(2026, 11, 1, 9)


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS_SCHEMA)


def test_forecast_is_weighted_mean_with_zero_days(spark):
    # Made-up history: node "n" is read 4 times a day except on two absent days.
    history = []
    for day in range(20):
        if day not in (5, 6):
            history += [(BASE + dt.timedelta(days=day), "n", "c", 1, ["x"])] * 4
    today = [(BASE + dt.timedelta(days=20), "n", "c", 1, ["x"])] * 10
    got = access_volume_forecast(_events(spark, today), _events(spark, history), 7.0).collect()
    decay = 0.5 ** (1 / 7)
    counts = {20: 10, **{d: 4 for d in range(20) if d not in (5, 6)}}
    want = sum(c * decay ** (20 - d) for d, c in counts.items()) / sum(decay**a for a in range(21))
    assert len(got) == 1
    row = got[0]
    assert math.isclose(row.forecast, want, rel_tol=1e-9)
    assert row.forecast_date == (BASE + dt.timedelta(days=21)).date()
    assert row.last_day_events == 10 and row.active_days == 19


def test_old_history_counts_in_the_forecast(spark):
    today = [(BASE, "n", "c", 1, ["x"])]
    old = [(BASE - dt.timedelta(days=60), "n", "c", 1, ["x"])]
    few, many = (access_volume_forecast(_events(spark, today), _events(spark, old * n)).first() for n in (1, 9))
    assert many.forecast > few.forecast


def test_outliers_of_very_busy_clients(spark):
    days = [dt.date(2026, 11, d) for d in range(1, 21)]
    rows = [("busy", d, 10_000_000_000 * (50 if d == days[7] else 1)) for d in days]
    found = daily_volume_outliers(spark.createDataFrame(rows, "orig_h string, event_date date, n_events long")).collect()
    assert [r.event_date for r in found] == [days[7]] and math.isclose(found[0].z, math.sqrt(19), rel_tol=1e-9)


def test_anomaly_score_flags_spike_and_new_tables(spark):
    # Made-up history: "steady" reads 5 statements from node "n" every day.
    history = [(BASE + dt.timedelta(days=d, minutes=m), "n", "steady", 1, ["x"]) for d in range(14) for m in range(5)]
    history += [(BASE + dt.timedelta(days=d), "n", "other", 1, ["x"]) for d in range(14)]
    today_day = BASE + dt.timedelta(days=14)
    today = [(today_day + dt.timedelta(minutes=m), "n", "steady", 1, ["x"]) for m in range(5)]
    today += [(today_day + dt.timedelta(minutes=m), "n", "other", 1, ["x"]) for m in range(200)]
    today += [(today_day, f"new{i}", "fresh", 1, ["x"]) for i in range(3)]
    got = {r.orig_h: r for r in access_anomaly_scores(_events(spark, today), _events(spark, history)).collect()}
    assert not got["steady"].is_anomaly and got["steady"].score < 1
    assert got["other"].is_anomaly and got["other"].z_events > 100
    assert got["fresh"].history_days == 0 and got["fresh"].n_new_nodes == 3 and math.isclose(got["fresh"].score, 3.0)


def test_clusters_group_clients_of_one_application(spark):
    # Made-up clients: two applications reading disjoint tables.
    rows = []
    for i in range(6):
        rows += [(BASE, f"billing:::{t}", f"10.0.0.{i}", 1, ["amount"]) for t in ("invoice", "payment", "refund")]
        rows += [(BASE, f"hr:::{t}", f"10.0.1.{i}", 1, ["name"]) for t in ("staff", "salary", "leave")]
    snapshot = spark.createDataFrame(
        [(f"billing:::{t}", ["amount"]) for t in ("invoice", "payment", "refund")]
        + [(f"hr:::{t}", ["name"]) for t in ("staff", "salary", "leave")],
        SNAPSHOT_SCHEMA,
    )
    got = {r.orig_h: r.cluster for r in client_profile_clusters(_events(spark, rows), snapshot, k=2).collect()}
    billing = {got[f"10.0.0.{i}"] for i in range(6)}
    hr = {got[f"10.0.1.{i}"] for i in range(6)}
    assert len(billing) == 1 and len(hr) == 1 and billing != hr


def test_client_profiles_count_tables_and_columns_without_repeats(spark):
    rows = [(BASE, "a", "h1", 1, ["x", "y", "x"]), (BASE, "a", "h1", 2, ["x", "other"]), (BASE, "b", "h1", 1, ["*"])]
    rows += [(BASE, "c", "h2", 1, None)]
    snapshot = spark.createDataFrame([("a", ["x", "y"]), ("b", ["p", "q", "q"])], SNAPSHOT_SCHEMA)
    profiles = client_profile_clusters(_events(spark, rows), snapshot, k=2)
    got = {r.orig_h: (r.n_events, r.n_nodes, r.n_columns) for r in profiles.collect()}
    assert got == {"h1": (3, 2, 4), "h2": (1, 1, 0)}
    # The counts come with the profile; only the number of events is joined to it.
    assert profiles._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
