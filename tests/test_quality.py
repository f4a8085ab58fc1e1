"""Quality reports on small hand-built tables with known answers."""

from __future__ import annotations

from accesslens.operators.catalog import catalog_case_conflicts, catalog_quality_report, node_key_collisions
from accesslens.operators.quality import duplicate_log_rows, log_quality_report, malformed_statements
from accesslens.schemas import CATALOG_SCHEMA, QUERY_LOG_SCHEMA

# Made-up catalog rows: a repeat, a padded name, case variants, NULL parts and a
# key collision through names that hold the ':::' delimiter.
CATALOG = [
    ("h", 1, "d", "t", "id"),
    ("h", 1, "d", "t", "id"),
    ("h", 1, "d", "t", " email"),
    ("h", 1, "d", "t", "Email"),
    ("h", 1, "d", "t", "email"),
    (None, 1, "d", "t", "x"),
    ("h", 1, "d", "t", None),
    ("h", 1, "a:::b", "c", "p"),
    ("h", 1, "a", "b:::c", "q"),
]

# Made-up log rows: a retry, an unreadable statement twice, a bad time, NULL server and client.
LOG = [
    ("2026-11-02/10:00:00.000", "c1", 1, "s", 5432, "SELECT a FROM d.t;"),
    ("2026-11-02/10:00:00.000", "c1", 1, "s", 5432, "SELECT a FROM d.t;"),
    ("2026-11-02/10:00:01.000", "c1", 1, "s", 5432, "select a from d.t;"),
    ("2026-11-02/10:00:02.000", "c2", 2, "s", 5432, "select a from d.t;"),
    ("2026-11-02T10:00:03Z", "c1", 1, "s", 5432, "SELECT b FROM d.t;"),
    (None, "c1", 1, None, 5432, "SELECT b FROM d.t;"),
    ("2026-11-02/10:00:04.000", None, 3, "s", None, None),
]


def _dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_catalog_quality_counts(spark):
    got = _dict(catalog_quality_report(spark.createDataFrame(CATALOG, CATALOG_SCHEMA)))
    assert got == {
        "rows": 9,
        "repeated_rows": 1,
        "null_key_part": 1,
        "null_col_name": 1,
        "padded_col_name": 1,
        # "Email" and "email" differ only in case; " email" lower-cases to itself with its blank.
        "case_variant": 2,
    }


def test_case_conflicts_and_key_collisions(spark):
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    conflicts = [(r.norm_name, r.variants, r.n_rows) for r in catalog_case_conflicts(catalog).collect()]
    assert conflicts == [("email", [" email", "Email", "email"], 3)]
    collisions = [(r.node_id, r.n_tuples, r.n_rows) for r in node_key_collisions(catalog).collect()]
    assert collisions == [("h:::1:::a:::b:::c", 2, 2)]


def test_log_quality_counts(spark):
    log = spark.createDataFrame(LOG, QUERY_LOG_SCHEMA)
    assert _dict(log_quality_report(log)) == {
        "rows": 7,
        "repeated_rows": 1,
        "null_timestamp": 1,
        "bad_timestamp": 1,
        "malformed_cmd": 3,
        "null_server": 2,
        "null_client": 1,
    }
    dups = duplicate_log_rows(log).collect()
    assert len(dups) == 1 and dups[0].copies == 2
    bad = {r.cmd: (r.reason, r.n_rows, r.n_clients) for r in malformed_statements(log).collect()}
    assert bad == {"select a from d.t;": ("no_target", 2, 2), None: ("null_cmd", 1, 0)}


def test_top_tables_ties_and_rolling_gaps(spark):
    import datetime as dt

    from accesslens.operators.usage import rolling_node_access, top_tables_per_day
    from accesslens.schemas import EVENTS_SCHEMA

    day = dt.datetime(2026, 11, 2, 12)
    # Made-up events: twelve nodes on one day, "n00" and "n01" tied at the top;
    # node "g" read on days 0, 1 and 8 (a gap longer than the 7-day window).
    rows = [(day, "n00", "c", 1, ["x"])] * 5 + [(day, "n01", "c", 1, ["x"])] * 5
    rows += [(day, f"n{i:02d}", "c", 1, ["x"]) for i in range(2, 12)]
    rows += [(day + dt.timedelta(days=d), "g", "c", 1, ["x"]) for d in (0, 1, 8)]
    events = spark.createDataFrame(rows, EVENTS_SCHEMA)
    top = [
        (r["rank"], r.node_id, r.n_events)
        for r in top_tables_per_day(events).where(f"event_date = '{day.date()}'").orderBy("rank").collect()
    ]
    assert top[:2] == [(1, "n00", 5), (2, "n01", 5)] and len(top) == 10
    assert [r[1] for r in top[2:]] == ["g"] + [f"n{i:02d}" for i in range(2, 9)]
    rolling = {r.event_date: (r.n_day, r.n_7d) for r in rolling_node_access(events).where("node_id = 'g'").collect()}
    assert rolling == {
        day.date(): (1, 1),
        (day + dt.timedelta(days=1)).date(): (1, 2),
        (day + dt.timedelta(days=8)).date(): (1, 1),
    }


def test_session_edges(spark):
    import datetime as dt

    from accesslens.operators.usage import client_sessions
    from accesslens.schemas import EVENTS_SCHEMA

    t0 = dt.datetime(2026, 11, 2, 9, 0, 0, 5000)
    gap = dt.timedelta(minutes=30)
    ms = dt.timedelta(milliseconds=1)
    # Made-up events of client "c": one long session with an event every 20
    # minutes for 4 hours (many buckets), an exact 30-minute gap (continues),
    # then a gap of 30 minutes and 1 ms (splits); equal times count twice.
    times = [t0 + dt.timedelta(minutes=20 * i) for i in range(13)]
    times += [times[-1] + gap]
    times += [times[-1] + gap + ms, times[-1] + gap + ms]
    rows = [(t, f"n{i % 3}", "c", 1, ["x"]) for i, t in enumerate(times)]
    rows += [(t0, "n0", None, 1, ["x"])]
    sessions = sorted(
        (r.session_start, r.session_end, r.n_events, r.n_nodes)
        for r in client_sessions(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()
    )
    assert sessions == [
        (times[0], times[13], 14, 3),
        (times[14], times[14], 2, 2),
    ]


def test_enriched_events_semantics(spark):
    from accesslens.operators.coverage import access_events_enriched
    from accesslens.schemas import EVENTS_SCHEMA, SNAPSHOT_SCHEMA

    # Made-up snapshot and events.
    snapshot = spark.createDataFrame([("k", ["email", "id"]), (None, ["zz"])], SNAPSHOT_SCHEMA)
    events = spark.createDataFrame(
        [
            (None, "k", "c", 1, ["Email", "*", "id", "Email", "x"]),
            (None, "k", "c", 2, ["id"]),
            (None, "k", "c", 3, None),
            (None, "other", "c", 4, ["id"]),
            (None, None, "c", 5, None),
        ],
        EVENTS_SCHEMA,
    )
    got = {r.orig_p: (r.known_table, r.unknown_columns) for r in access_events_enriched(events, snapshot).collect()}
    assert got == {
        1: (True, ["Email", "Email", "x"]),
        2: (True, []),
        3: (True, None),
        4: (False, None),
        5: (False, None),
    }
