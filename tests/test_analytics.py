"""Graph, mining and approximate jobs checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.operators import events as event_ops
from accesslens.operators import coverage, graph, mining, usage
from accesslens.operators.catalog import catalog_snapshot
from accesslens.plans import analytics, reports
from accesslens.sources.files import InputTables

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    out = {}
    for scale in SCALES:
        folder = f"{data_root}/{scale}"
        tables = InputTables(spark, folder)
        events = [tuple(r) for r in event_ops.access_events(tables.query_log()).collect()]
        snapshot = [tuple(r) for r in catalog_snapshot(tables.catalog()).collect()]
        out[scale] = (folder, events, snapshot)
    return out


def _edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


@pytest.mark.parametrize("scale", SCALES)
def test_components(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ts, node, client, port, cols in events:
        if client is None or node is None:
            continue
        for v in (("client", client), ("node", node)):
            parent.setdefault(v, v)
        a, b = find(("client", client)), find(("node", node))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {}
    for members in groups.values():
        least = min(name for kind, name in members if kind == "client")
        for kind, name in members:
            want[(kind, name)] = (least, len(members))
    got = {
        (r["kind"], r["name"]): (r["component"], r["component_size"])
        for r in analytics.client_node_components(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_coaccess_rank(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    pairs = {(c, n) for _, n, c, _, _ in events if c is not None and n is not None}
    nodes = sorted({n for _, n in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    by_client = defaultdict(set)
    for c, n in pairs:
        by_client[c].add(index[n])
    size = len(nodes)
    w = np.zeros((size, size))
    for members in by_client.values():
        m = sorted(members)
        for a in m:
            for b in m:
                if a != b:
                    w[a, b] += 1
    total = w.sum(axis=1)
    rank = np.full(size, 1.0 / size)
    for _ in range(2000):
        flow = np.zeros(size)
        live = total > 0
        flow += (rank[live] / total[live]) @ w[live]
        dangling = rank[~live].sum()
        new = 0.15 / size + 0.85 * (flow + dangling / size)
        if np.max(np.abs(new - rank) / new) < 1e-13:
            rank = new
            break
        rank = new
    got = {r["node_id"]: r["rank"] for r in analytics.node_coaccess_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n, i in index.items():
        assert abs(got[n] - rank[i]) <= 1e-3 * rank[i], n


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_column_sets(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    per_node = defaultdict(list)
    for _, node, _, _, cols in events:
        if node is not None and cols is not None:
            per_node[node].append(frozenset(cols))
    want = {}
    for node, sets in per_node.items():
        n = len(sets)
        if n < 100:
            continue
        counts = Counter()
        for s in sets:
            items = sorted(s)
            for k in (2, 3):
                counts.update(itertools.combinations(items, k))
        for combo, c in counts.items():
            if c * 20 >= n:
                want[(node, combo)] = (c, c / n)
    got = {
        (r["node_id"], tuple(r["items"])): (r["n_events"], r["support"])
        for r in analytics.frequent_column_sets(spark, folder).collect()
    }
    assert set(got) == set(want)
    for key, (c, s) in want.items():
        assert got[key][0] == c and math.isclose(got[key][1], s)


@pytest.mark.parametrize("scale", SCALES)
def test_similar_tables(spark, inputs, scale):
    folder, _, snapshot = inputs[scale]
    sets = defaultdict(set)
    for node, cols in snapshot:
        if node is not None:
            sets[node] |= {c for c in cols if c is not None}
    big = {n: s for n, s in sets.items() if len(s) >= 5}
    want = {}
    for a, b in itertools.combinations(sorted(big), 2):
        inter = len(big[a] & big[b])
        union = len(big[a] | big[b])
        if inter * 10 >= union * 9:
            want[(a, b)] = (inter, inter / union)
    got = {(r["node_a"], r["node_b"]): (r["shared"], r["jaccard"]) for r in analytics.similar_tables(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1])


@pytest.mark.parametrize("scale", SCALES)
def test_unknown_column_suggestions(spark, inputs, scale):
    folder, events, snapshot = inputs[scale]
    catalog = defaultdict(set)
    for node, cols in snapshot:
        if node is not None:
            catalog[node] |= {c for c in cols if c is not None}
    unknown = set()
    for _, node, _, _, cols in events:
        if node in catalog and cols is not None:
            unknown |= {(node, c) for c in cols if c != "*" and c not in catalog[node]}
    want = {}
    for node, name in unknown:
        best = None
        for c in catalog[node]:
            d = _edit_distance(_strip(name).lower(), _strip(c).lower())
            if best is None or (d, c) < best:
                best = (d, c)
        if best is not None and best[0] <= 2:
            want[(node, name)] = (best[1], best[0])
    got = {
        (r["node_id"], r["col_name"]): (r["suggestion"], r["distance"])
        for r in analytics.unknown_column_suggestions(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_clients(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    exact = defaultdict(set)
    for _, node, client, _, _ in events:
        if node is not None and client is not None:
            exact[node].add(client)
    got = {r["node_id"]: r["approx_clients"] for r in reports.approx_distinct_clients_per_node(spark, folder).collect()}
    assert set(got) == set(exact)
    for node, clients in exact.items():
        n = len(clients)
        assert abs(got[node] - n) <= (2 if n < 20 else 0.1 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    lens = defaultdict(list)
    for _, node, _, _, cols in events:
        if node is not None and cols is not None:
            lens[node].append(len(cols))
    got = {r["node_id"]: r for r in reports.approx_list_length_quantiles(spark, folder).collect()}
    assert set(got) == set(lens)
    for node, values in lens.items():
        values.sort()
        n = len(values)
        row = got[node]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    counts = Counter((c, n) for _, n, c, _, _ in events if c is not None and n is not None)
    total = sum(counts.values())
    got = {(r["orig_h"], r["node_id"]): r["est_events"] for r in reports.heavy_hitter_pairs(spark, folder).collect()}
    for pair, c in counts.items():
        if c >= 0.001 * total:
            assert pair in got
        if c < 0.0005 * total:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - counts[pair]) <= 0.0005 * total


@pytest.mark.parametrize("scale", SCALES)
def test_sample(spark, inputs, scale):
    folder, events, _ = inputs[scale]
    def rows(df):
        return [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()]

    first = rows(reports.sampled_access_events(spark, folder, seed=3))
    again = rows(reports.sampled_access_events(spark, folder, seed=3))
    assert Counter(first) == Counter(again)
    population = Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in events)
    assert not Counter(first) - population
    n, p = len(events), 0.01
    sd = math.sqrt(n * p * (1 - p))
    assert abs(len(first) - n * p) <= 3.3 * sd + 1


def test_late_rows_brute_force(spark, data_root):
    import pyarrow.parquet as pq

    from accesslens.operators.arrival import arrival_lateness

    folder = f"{data_root}/sf0.01"
    table = pq.read_table(f"{folder}/query_log.parquet").to_pylist()
    log = InputTables(spark, folder).query_log(with_position=True)
    rows = arrival_lateness(log, chunk_rows=2).select("_row", "ts", "lateness_us").collect()
    rows.sort(key=lambda r: r["_row"])
    assert [r["_row"] for r in rows] == list(range(len(table)))
    clock = None
    for i in range(0, len(rows), 2):
        for r in rows[i : i + 2]:
            late = clock is not None and r["ts"] is not None and r["ts"] < clock
            want = (clock - r["ts"]) // dt.timedelta(microseconds=1) if late else 0
            assert r["lateness_us"] == (None if r["ts"] is None else want), r
        times = sorted(r["ts"] for r in rows[i : i + 2] if r["ts"])
        if times:  # the lower median
            clock = max(filter(None, [clock, times[(len(times) - 1) // 2]]))


def test_one_wrong_future_time_makes_no_row_late(spark):
    from accesslens.operators.arrival import late_row_report

    # Made-up log in arrival order, a row a minute, with one time far ahead and one row five hours late.
    times = [dt.datetime(2026, 11, 2) + dt.timedelta(minutes=i) for i in range(1000)]
    times[150] = dt.datetime(2099, 1, 1)
    times[900] -= dt.timedelta(hours=5)
    rows = [(t.strftime("%Y-%m-%d/%H:%M:%S.000"), "c", "s", 1, "f", i) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows, "timestamp string, orig_h string, resp_h string, resp_p int, _file string, _row long")
    assert [(r["lateness_hours"], r["n_rows"]) for r in late_row_report(log).collect()] == [(4, 1)]


def test_components_long_chain_and_hub(spark):
    from accesslens.operators.graph import client_node_components
    from accesslens.schemas import EVENTS_SCHEMA

    # Made-up access graph: a chain c00 - n00 - c01 - n01 - ... and a hub node read by 50 clients.
    chain = []
    for i in range(40):
        chain.append((f"c{i:02d}", f"n{i:02d}"))
        chain.append((f"c{i + 1:02d}", f"n{i:02d}"))
    hub = [(f"h{i:02d}", "hub") for i in range(50)]
    rows = [(None, node, client, 1, ["x"]) for client, node in chain + hub]
    got = {(r.kind, r.name): (r.component, r.component_size) for r in client_node_components(
        spark.createDataFrame(rows, EVENTS_SCHEMA)
    ).collect()}
    assert got[("client", "c40")] == ("c00", 81) and got[("node", "n39")] == ("c00", 81)
    assert got[("node", "hub")] == ("h00", 51) and got[("client", "h49")] == ("h00", 51)
    assert len(got) == 81 + 51


def test_suggestions_for_a_very_long_item(spark):
    from accesslens.operators.mining import unknown_column_suggestions
    from accesslens.schemas import EVENTS_SCHEMA, SNAPSHOT_SCHEMA

    events = [(None, "n", "c", 1, ["emial", "x" * 100_000])]
    snapshot = spark.createDataFrame([("n", ["email", "id"])], SNAPSHOT_SCHEMA)
    found = unknown_column_suggestions(spark.createDataFrame(events, EVENTS_SCHEMA), snapshot).collect()
    assert [(r.col_name, r.suggestion, r.distance) for r in found] == [("emial", "email", 2)]


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_similar_tables_equal_brute_force_with_copies_and_near_copies(spark):
    rng = random.Random(5)
    names = [f"c{i}" for i in range(60)]
    lists = [rng.sample(names, rng.choice([4, 5, 9, 10, 11, 19, 20, 21, 40])) for _ in range(40)]
    for base in lists[:25]:
        lists += [base, base[1:], base + ["extra"], base[2:] + ["other"]]
    nodes = [(f"n{i:03}", cols) for i, cols in enumerate(lists)]
    want = set()
    for (x, a), (y, b) in itertools.combinations(nodes, 2):
        a, b = set(a), set(b)
        if min(len(a), len(b)) >= 5 and len(a & b) * 10 >= len(a | b) * 9:
            want.add((x, y, len(a & b)))
    snapshot = spark.createDataFrame(nodes, "node_id string, col_name_list array<string>")
    pairs = mining.similar_tables(snapshot)
    got = [(r.node_a, r.node_b, r.shared) for r in pairs.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    # Node pairs are results only: none are gathered to be told apart.
    assert "Aggregate [node_a" not in _plan(pairs)


def test_similar_tables_pair_all_blocks_of_a_common_column_set(spark, monkeypatch):
    monkeypatch.setattr(mining, "_NODES_PER_BLOCK", 7)
    nodes = [(f"n{i:03}", list("abcdef")) for i in range(50)]
    snapshot = spark.createDataFrame(nodes, "node_id string, col_name_list array<string>")
    got = [(r.node_a, r.node_b) for r in mining.similar_tables(snapshot).collect()]
    assert sorted(got) == list(itertools.combinations([n for n, _ in nodes], 2))


def test_client_table_matrix_moves_events_once(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [
        (day, "n1", "h1", 1, ["a", "b", "a"]),
        (day + dt.timedelta(hours=1), "n1", "h1", 2, ["b", None]),
        (None, "n1", "h1", 3, None),
        (None, "n2", "h1", 1, []),
        (day, None, "h1", 1, ["a"]),
        (day, "n1", None, 1, ["a"]),
    ]
    events = spark.createDataFrame(
        rows, "ts timestamp, node_id string, orig_h string, orig_p int, col_name_list array<string>"
    )
    matrix = usage.client_table_matrix(events)
    got = {(r.orig_h, r.node_id): (r.n_events, r.n_columns) for r in matrix.collect()}
    assert got == {("h1", "n1"): (3, 2), ("h1", "n2"): (1, 0)}
    assert matrix._jdf.queryExecution().sparkPlan().toString().count("Join") == 0


def test_client_estimates_use_sketches_that_start_small(spark):
    rows = [("n1", f"h{i}") for i in range(3000)] + [("n2", "h1"), ("n2", "h1"), ("n2", None), (None, "h1")]
    estimates = usage.approx_distinct_clients_per_node(spark.createDataFrame(rows, "node_id string, orig_h string"))
    got = {r.node_id: r.approx_clients for r in estimates.collect()}
    assert set(got) == {"n1", "n2"} and got["n2"] == 1 and abs(got["n1"] - 3000) < 300
    assert "hll_sketch_agg" in _plan(estimates)


def test_only_unknown_names_are_counted(spark):
    events = spark.createDataFrame(
        [("n1", "h1", ["a", "x", "x", "*"]), ("n1", None, ["x", None]), ("n2", "h1", ["a"]), ("n3", "h1", ["a"])],
        "node_id string, orig_h string, col_name_list array<string>",
    ).withColumn("ts", F.lit(None).cast("timestamp"))
    snapshot = spark.createDataFrame(
        [("n1", ["a"]), ("n1", ["b"]), ("n2", [])], "node_id string, col_name_list array<string>"
    )
    unknown = coverage.unknown_column_access(events, snapshot)
    assert sorted(map(tuple, unknown.collect())) == [("n1", "x", 2, 1), ("n2", "a", 1, 1)]
    assert "explode(array_except(" in _plan(unknown)


def test_frequent_triples_meet_on_the_transaction_alone(spark, sf0001):
    analytics._with_checkpoints(spark, sf0001)
    events = spark.createDataFrame(
        [("n", ["a", "b", "c"])] * 6 + [("n", ["a", "b", "rare"])] * 4 + [("few", ["a", "b"])],
        "node_id string, col_name_list array<string>",
    )
    sets = mining.frequent_column_sets(events, min_support=0.5, min_events=10)
    got = {tuple(r["items"]): r["n_events"] for r in sets.collect()}
    assert got == {("a", "b"): 10, ("a", "c"): 6, ("b", "c"): 6, ("a", "b", "c"): 6}
    assert not [line for line in _plan(sets).splitlines() if "Join" in line and "node_id#" in line and "_t#" in line]


def test_column_sets_move_whole_and_busy_tables_in_blocks(spark, sf0001, monkeypatch):
    analytics._with_checkpoints(spark, sf0001)
    monkeypatch.setattr(mining, "_EVENTS_PER_BLOCK", 3)
    lists = [["d", "c", "b", "a"]] * 5 + [["a", "b", "b", None]] * 4 + [["a", "c", "d", "x"], ["b", "c", "d"], [], [None]]
    rows = [("n", names) for names in lists] + [("n", None), (None, ["a", "b"]), ("few", ["a", "b"])]
    sets = mining.frequent_column_sets(
        spark.createDataFrame(rows, "node_id string, col_name_list array<string>"), min_support=0.4, min_events=13
    )
    counts = Counter()
    for names in lists:
        for k in (2, 3):
            counts.update(itertools.combinations(sorted(set(names) - {None}), k))
    want = {("n", items): (c, c / 13) for items, c in counts.items() if c >= 0.4 * 13}
    assert {(r.node_id, tuple(r["items"])): (r.n_events, r.support) for r in sets.collect()} == want
    assert len(_joins(sets)) == 1


def test_coaccess_rank_of_a_chain_needs_few_rounds(spark, sf0001):
    analytics._with_checkpoints(spark, sf0001)
    size = 8
    # Client i reads tables i and i + 1; one more table has a client of its own.
    reads = [(f"n{i + j}", f"h{i}") for i in range(size - 1) for j in (0, 1)] + [("alone", "h")]
    events = spark.createDataFrame(reads, "node_id string, orig_h string")
    got = {r.node_id: r["rank"] for r in graph.node_coaccess_rank(events, max_rounds=size).collect()}
    w = np.eye(size, k=1) + np.eye(size, k=-1)
    passed = np.zeros((size + 1, size + 1))
    passed[:size, :size] = w / w.sum(axis=0)
    passed[:, size] = 1 / (size + 1)
    want = np.linalg.solve(np.eye(size + 1) - 0.85 * passed, np.full(size + 1, 0.15 / (size + 1)))
    assert np.allclose([got[f"n{i}"] for i in range(size)] + [got["alone"]], want, rtol=1e-4, atol=0)


def _joins(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]


def test_late_rows_are_joined_to_their_clock_unsorted(spark):
    from accesslens.operators.arrival import arrival_lateness

    columns = "timestamp string, orig_h string, resp_h string, resp_p int, _file string, _row long"
    joins = _joins(arrival_lateness(spark.createDataFrame([], columns)))
    assert [j for j in joins if "_chunk" in j and "ShuffledHashJoin" in j]
    assert not [j for j in joins if "_chunk" in j and "SortMergeJoin" in j]


def test_suggestions_never_send_the_catalog_to_every_task(spark, sf0001):
    analytics._with_checkpoints(spark, sf0001)
    events = spark.createDataFrame([("n", "h", ["emial", "id"])], "node_id string, orig_h string, col_name_list array<string>")
    events = events.withColumn("ts", F.lit(None).cast("timestamp"))
    # A file's size is known, and this one is small enough for a broadcast.
    folder = f"{tempfile.mkdtemp(prefix='accesslens-test-')}/snapshot"
    spark.createDataFrame([("n", ["email", "id"])], "node_id string, col_name_list array<string>").write.parquet(folder)
    found = mining.unknown_column_suggestions(events, spark.read.parquet(folder))
    assert [tuple(r) for r in found.collect()] == [("n", "emial", "email", 2)]
    assert not [j for j in _joins(found) if "_v#" in j and "Broadcast" in j]
