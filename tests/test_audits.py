"""Writes, copies, versions, privacy and change points against plain versions, on rows made up here."""

import datetime as dt
import hashlib
import hmac
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from accesslens.operators import lineage, sessions, usage, versions
from accesslens.plans import audits
from accesslens.schemas import EVENTS_SCHEMA
from accesslens.sources.days import DayTable

_START = dt.datetime(2026, 11, 2)


@pytest.fixture
def checkpoints(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))


def _actions(cmd):
    """Goes through a statement character by character."""
    words, word, i = [], "", 0  # None stands for punctuation
    while i <= len(cmd):
        c = cmd[i] if i < len(cmd) else " "
        end = cmd.find("*/", i + 2) + 2 if cmd.startswith("/*", i) else cmd.find("'", i + 1) + 1 if c == "'" else 0
        if end > 1 and (c == "'" or end > 2):
            c, i = " ", end - 1
        if c <= " " or c in "(),;":
            if word:
                words.append(word)
            word = ""
            if c in "(),;":
                words.append(None)
        else:
            word += c
        i += 1
    low = [w and re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    found, skip = set(), -1
    for action, head in (("insert", ["insert", "into"]), ("update", ["update"]), ("delete", ["delete", "from"])):
        if low[: len(head)] == head:
            skip = len(head) - 1
            if len(words) > len(head) and words[len(head)]:
                found.add((action, words[len(head)]))
    for n, w in enumerate(low[:-1]):
        if w in ("from", "join") and n != skip and words[n + 1]:
            found.add(("read", words[n + 1]))
    return found


def _masked(cmd):
    out, i = "", 0
    while i < len(cmd):
        if cmd.startswith("/*", i):
            end = cmd.find("*/", i + 2)
            i, out = (len(cmd) if end < 0 else end + 2), out + " "
        elif cmd.startswith("--", i):
            end = cmd.find("\n", i)
            i, out = (len(cmd) if end < 0 else end), out + " "
        elif cmd[i] == "'":
            i += 1
            while i < len(cmd) and (cmd[i] != "'" or cmd.startswith("''", i)):
                i += 2 if cmd[i] == "'" else 1
            i, out = i + 1, out + "?"
        else:
            out, i = out + cmd[i], i + 1
    return re.sub(r"(?<![^\W])[0-9]+(?![^\W])", "?", out)


def _copy(n, source, target, second):
    time = (_START + dt.timedelta(seconds=second)).strftime("%Y-%m-%d/%H:%M:%S.000")
    return (time, f"c{n % 3}", 1, "h", 1, f"/* x */ insert into d.{target} (a) SELECT a FROM d.{source};")


def test_reach_equals_a_search_over_all_chains(spark, checkpoints):
    draw = random.Random(3)
    for turn in range(3):
        edges = [(draw.choice("abcdef"), draw.choice("abcdef"), draw.randint(0, 12) * 20_000) for _ in range(14)]
        log = spark.createDataFrame(
            [_copy(n, *e) for n, e in enumerate(edges + edges[:3])],
            "timestamp string, orig_h string, orig_p int, resp_h string, resp_p int, cmd string",
        )
        best = {}
        chains = [(s, t, at, 1) for s, t, at in edges]
        while chains:
            for s, t, at, n in chains:
                if s != t:
                    first, fewest = best.get((s, t), (at, n))
                    best[s, t] = min(first, at), min(fewest, n)
            chains = {(s, v, later, n + 1) for s, t, at, n in chains for u, v, later in edges if u == t and later > at}
        got = {(r.source_id[-1], r.reached_id[-1]): (r.first_ts, r.n_copies) for r in lineage.copied_data_reach(log).collect()}
        assert got == {k: (_START + dt.timedelta(seconds=at), n) for k, (at, n) in best.items()}


def _history(rows):
    return sorted(((r.node_id, tuple(r.col_name_list), r.valid_from, r.valid_to) for r in rows), key=str)


def test_history_grows_by_changes_only(spark):
    days = [dt.date(2026, 11, d) for d in (9, 10, 11)]
    made = lambda rows: spark.createDataFrame(rows, "node_id string, col_name_list array<string>")
    start = versions.history_start(made([("a", ["y", "x", "x", None]), ("a", ["z"]), ("b", []), ("gone", ["q"]), (None, ["n"])]))
    one = versions.apply_day(start, made([("a", ["x", "y", "z"]), ("b", ["new"]), ("c", ["c"])]), days[0])
    expected = [("a", ("x", "y", "z"), None, None), ("b", (), None, days[0]), ("b", ("new",), days[0], None),
                ("c", ("c",), days[0], None), ("gone", ("q",), None, days[0])]
    assert _history(one.collect()) == sorted(expected, key=str)
    same_day = versions.apply_day(one, made([("a", ["x", "y", "z"]), ("b", ["new"]), ("c", ["c"])]), days[0])
    assert _history(same_day.collect()) == sorted(expected, key=str)
    two = versions.apply_day(one, made([("a", ["x"]), ("b", ["new"]), ("gone", ["q"])]), days[1]).collect()
    assert ("gone", ("q",), days[1], None) in _history(two) and ("c", ("c",), days[0], days[1]) in _history(two)
    assert max(Counter(r.node_id for r in two if r.valid_to is None).values()) == 1


def test_stored_history_is_extended_and_reruns_change_nothing(spark, sf0001, tmp_path):
    spark.conf.set("spark.accesslens.store", str(tmp_path / "store"))
    try:
        first = _history(audits.catalog_history(spark, sf0001).collect())
        assert _history(audits.catalog_history(spark, sf0001).collect()) == first
        assert _history(audits.catalog_history(spark, sf0001, dt.date(2026, 11, 10)).collect()) == first
    finally:
        spark.conf.unset("spark.accesslens.store")


def test_days_are_replaced_whole_even_after_a_stop(spark, tmp_path, monkeypatch):
    from accesslens.sources import days

    rows = lambda *items: spark.createDataFrame(
        [(None if d is None else _START + dt.timedelta(days=d), n, "c", 1, ["x"]) for d, n in items], EVENTS_SCHEMA
    )
    date = F.to_date("ts")
    table = DayTable(spark, str(tmp_path / "t"), EVENTS_SCHEMA)
    assert not table.exists() and table.read().count() == 0
    table.replace(rows((None, "none"), (-1, "old"), (0, "old"), (1, "old"), (2, "old"), (2, "old")), date)
    new = rows((0, "new"), (1, "new"), (1, "new"))
    marked = []

    def stop_midway(spark, path):
        if marked:
            raise RuntimeError("stopped")
        marked.append(path)
        mark(spark, path)

    mark = days.mark_file
    monkeypatch.setattr(days, "mark_file", stop_midway)
    with pytest.raises(RuntimeError):
        table.replace(new, date, since="2026-11-02")
    per_day = defaultdict(set)
    for r in table.read().collect():
        per_day[r.ts].add(r.node_id)
    assert all(len(v) == 1 for v in per_day.values()) and {"new"} in per_day.values()
    monkeypatch.setattr(days, "mark_file", mark)
    for _ in range(2):
        table.replace(new, date, since="2026-11-02")
        assert Counter(r.node_id for r in table.read().collect()) == {"none": 1, "old": 1, "new": 3}


def test_peak_equals_counting_at_every_start(spark, checkpoints):
    draw = random.Random(4)
    events = [(f"c{draw.randint(0, 8)}", draw.choice(["s", "t"]), 1, _START + dt.timedelta(seconds=draw.randint(0, 60) * 450)) for _ in range(160)]
    events += events[:20] + [(None, "s", 1, _START), ("c1", "s", None, _START), ("c1", "s", 1, None)]
    df = spark.createDataFrame(events, "orig_h string, resp_h string, resp_p int, ts timestamp")
    expected = {}
    for server in ("s", "t"):
        spans = []
        for client in {e[0] for e in events if e[0]}:
            times = sorted({e[3] for e in events if e[:3] == (client, server, 1) and e[3]})
            for t in times:
                if spans and spans[-1][0] == client and t - spans[-1][2] <= dt.timedelta(minutes=30):
                    spans[-1][2] = t
                else:
                    spans.append([client, t, t])
        most = max(sum(a <= t <= b for _, a, b in spans) for _, t, _ in spans)
        expected[server] = len(spans), most, min(t for _, t, _ in spans if sum(a <= t <= b for _, a, b in spans) == most)
    got = {r.resp_h: (r.n_sessions, r.peak_sessions, r.peak_ts) for r in sessions.peak_sessions(df).collect()}
    assert got == expected


def test_breaks_equal_trying_all_splits(spark, checkpoints):
    draw, days, counts = random.Random(5), 8, {}
    for client in "abcd":
        level = draw.randint(1, 30)
        for d in range(days):
            level = draw.randint(0, 60) if draw.random() < 0.25 else level
            counts[client, d] = max(0, level + draw.randint(-1, 1))
    rows = [(_START + dt.timedelta(days=d), c) for (c, d), n in counts.items() for _ in range(n)]
    total = [sum(counts[c, d] for c in "abcd") for d in range(days)]
    expected = []
    for c in "abcd":
        def cost(a, b):
            n, t = sum(counts[c, d] for d in range(a, b)), sum(total[a:b])
            return 10 - (n * math.log(n / t) if n else 0)

        splits = [(0, *cut, days) for k in range(days) for cut in itertools.combinations(range(1, days), k)]
        best = min(splits, key=lambda s: sum(cost(a, b) for a, b in zip(s, s[1:])))
        share = lambda a, b: sum(counts[c, d] for d in range(a, b)) / sum(total[a:b])
        for a, b, e in zip(best, best[1:], best[2:]):
            expected.append((c, (_START + dt.timedelta(days=b)).date(), share(a, b), share(b, e)))
    got = sorted(map(tuple, usage.client_volume_breaks(spark.createDataFrame(rows, "ts timestamp, orig_h string")).collect()))
    assert expected and [g[:2] for g in got] == [e[:2] for e in expected]
    assert [x for g in got for x in g[2:]] == pytest.approx([x for e in expected for x in e[2:]])


def test_sketches_answer_any_period(spark):
    draw = random.Random(6)
    rows = [(_START + dt.timedelta(days=draw.randint(0, 9)), draw.choice(["n", "m"]), f"c{draw.randint(0, 3_000)}") for _ in range(9_000)]
    rows += [(_START, "few", f"c{n}") for n in range(12)] * 2
    sketches = usage.daily_client_sketches(spark.createDataFrame(rows, "ts timestamp, node_id string, orig_h string"))
    periods = [(dt.date(2026, 11, 2), dt.date(2026, 11, 4)), (dt.date(2026, 11, 3), dt.date(2026, 11, 11)), (dt.date(2025, 1, 1), dt.date(2025, 1, 2))]
    got = {(r.period_start, r.node_id): r.approx_clients for r in usage.clients_in_periods(sketches, periods).collect()}
    exact = {(a, n): len({c for t, m, c in rows if m == n and a <= t.date() <= b}) for a, b in periods for n in ("n", "m", "few")}
    assert set(got) == {k for k, n in exact.items() if n}
    assert all(abs(got[k] - exact[k]) <= max(2, 0.1 * exact[k]) if exact[k] < 20 else abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)
