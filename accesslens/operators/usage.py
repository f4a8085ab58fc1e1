"""Usage reports over access events: who read what, how much, and when.

Inputs are access events (``ts, node_id, orig_h, orig_p, col_name_list``) or the
parsed log, as built by :mod:`accesslens.operators.events`. Every count keeps
repeats: each log row is one event.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.text import statement_template
from accesslens.functions.timestamps import hour_start, utc_date
from accesslens.operators.sessions import sessionize


def _distinct_elements(shapes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per ``keys``: number of distinct list elements over non-NULL lists.

    ``shapes`` holds distinct (keys, ..., col_name_list) rows; statements
    repeat the same list, so only distinct lists are exploded.
    """
    lists = shapes.where(F.col("col_name_list").isNotNull()).select(*keys, "col_name_list").distinct()
    return (
        lists.select(*keys, F.explode("col_name_list").alias("_c"))
        .groupBy(*keys)
        .agg(F.countDistinct("_c").alias(name))
    )


def _shapes(events: DataFrame, keys: list[str]) -> DataFrame:
    """Events collapsed to distinct (keys, client, list) with count and time range.

    Both the counting and the column branch of a report read this one
    aggregate. It is far smaller than the log, so it is written once as a
    reliable checkpoint and the log is read and parsed once, not per branch.
    Needs the session's checkpoint folder.
    """
    return (
        events.groupBy(*keys, "orig_h", "col_name_list")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        .checkpoint(eager=True)
    )


def table_access_daily(events: DataFrame) -> DataFrame:
    """Per (node_id, event_date): events, distinct clients, distinct columns read."""
    keys = ["node_id", "event_date"]
    dated = events.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull()).withColumn(
        "event_date", utc_date("ts")
    )
    shapes = _shapes(dated, keys)
    counts = shapes.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("n_events"), F.countDistinct("orig_h").alias("n_clients")
    )
    columns = _distinct_elements(shapes, keys, "n_columns")
    return counts.join(columns, keys, "left").select(
        *keys, "n_events", "n_clients", F.coalesce("n_columns", F.lit(0)).alias("n_columns")
    )


def top_tables_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-read nodes of each UTC date, ties by node_id ascending.

    Spark limits each window group map-side before the shuffle, so only the
    top ``k`` per date and task move, not every node of the day.
    """
    counts = (
        events.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"), "node_id")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    order = Window.partitionBy("event_date").orderBy(F.desc("n_events"), F.asc("node_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", "node_id", "n_events")
    )


def client_access_summary(parsed: DataFrame) -> DataFrame:
    """One profile row per client host, from the parsed log.

    Rows collapse first to distinct (client, node, server) with their counts,
    times and unreadable counts, so the distinct counts expand those few
    rows rather than every log row, in a single aggregate.
    """
    base = (
        parsed.where(F.col("orig_h").isNotNull())
        .groupBy("orig_h", "node_id", "resp_h", "resp_p")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
            F.sum(F.col("malformed").cast("bigint")).alias("_m"),
        )
    )
    return base.groupBy("orig_h").agg(
        F.sum("_n").cast("bigint").alias("n_statements"),
        F.countDistinct("node_id").alias("n_nodes"),
        F.countDistinct("resp_h", "resp_p").alias("n_servers"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.sum("_m").cast("bigint").alias("n_malformed"),
    )


def client_table_matrix(events: DataFrame) -> DataFrame:
    """Per (client, node): events, distinct columns read, first and last time.

    Most pairs have few events, so combining them before the shuffle saves
    little: events move once, by pair, and all counting happens where they lie.
    """
    keys = ["orig_h", "node_id"]
    pairs = events.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())
    # Position 0 stands for the event itself, the others for the columns it read.
    names = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("col_name_list", F.array().cast("array<string>")))
    columns = (
        pairs.select(*keys, "ts", "col_name_list")
        .repartition(*keys)
        .select(*keys, "ts", F.posexplode(names).alias("_i", "_column"))
        .groupBy(*keys, "_column")
        .agg(F.count_if(F.col("_i") == 0).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    )
    return columns.groupBy(*keys).agg(
        F.sum("_n").alias("n_events"),
        F.count("_column").alias("n_columns"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def server_access_summary(parsed: DataFrame) -> DataFrame:
    """Per database server: statements, clients, databases, nodes, unreadable statements.

    Rows collapse first to distinct (server, client, database, node) with
    their counts; the distinct counts then expand only those rows.
    """
    base = (
        parsed.where(F.col("resp_h").isNotNull() & F.col("resp_p").isNotNull())
        .groupBy("resp_h", "resp_p", "orig_h", "db_name", "node_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("malformed").cast("bigint")).alias("_m"))
    )
    return base.groupBy("resp_h", "resp_p").agg(
        F.sum("_n").cast("bigint").alias("n_statements"),
        F.countDistinct("orig_h").alias("n_clients"),
        F.countDistinct("db_name").alias("n_dbs"),
        F.countDistinct("node_id").alias("n_nodes"),
        F.sum("_m").cast("bigint").alias("n_malformed"),
    )


def access_rollup(parsed: DataFrame) -> DataFrame:
    """Statement counts by table, database, server and in total (levels 4 to 1).

    Rows are counted at the finest level first; the grouping sets then expand
    and re-add those counts, not the raw log rows.
    """
    keys = ["resp_h", "resp_p", "db_name", "tab_name"]
    finest = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    grouped = finest.groupingSets(
        [
            ["resp_h", "resp_p", "db_name", "tab_name"],
            ["resp_h", "resp_p", "db_name"],
            ["resp_h", "resp_p"],
            [],
        ],
        "resp_h",
        "resp_p",
        "db_name",
        "tab_name",
    ).agg(
        F.sum("_n").cast("bigint").alias("n_statements"),
        F.grouping_id(*keys).alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 4).when(F.col("_gid") == 1, 3).when(F.col("_gid") == 3, 2).otherwise(1)
    )
    return grouped.select(
        level.cast("int").alias("level"), "resp_h", "resp_p", "db_name", "tab_name", "n_statements"
    )


def server_hourly_load(parsed: DataFrame) -> DataFrame:
    """Per database server and UTC hour of event time: statements, clients, tables, unreadable.

    Rows need a server and a readable time. ``n_statements`` counts log rows,
    repeats included; ``n_clients`` and ``n_nodes`` count distinct non-NULL
    client hosts and node keys; ``n_malformed`` counts unreadable statements.
    Rows collapse to distinct (server, hour, client, node) first.
    """
    keys = ["resp_h", "resp_p", "hour_start"]
    base = (
        parsed.where(F.col("resp_h").isNotNull() & F.col("resp_p").isNotNull() & F.col("ts").isNotNull())
        .groupBy("resp_h", "resp_p", hour_start("ts").alias("hour_start"), "orig_h", "node_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("malformed").cast("bigint")).alias("_m"))
    )
    return base.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("n_statements"),
        F.countDistinct("orig_h").alias("n_clients"),
        F.countDistinct("node_id").alias("n_nodes"),
        F.sum("_m").cast("bigint").alias("n_malformed"),
    )


def client_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each client's events split into sessions by more than ``gap_seconds`` of silence."""
    return sessionize(events, "orig_h", "ts", gap_seconds, "node_id")


def rolling_node_access(events: DataFrame, days: int = 7) -> DataFrame:
    """Per (node, date): events that date and over it and the ``days - 1`` dates before.

    The window runs over daily counts (one row per node and active date), so
    even the busiest node has only a handful of rows per partition.
    """
    daily = (
        events.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull())
        .groupBy("node_id", utc_date("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_day"))
        .withColumn("_d", F.unix_date("event_date"))
    )
    trailing = Window.partitionBy("node_id").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select("node_id", "event_date", "n_day", F.sum("n_day").over(trailing).alias("n_7d"))


def client_day_volume_outliers(events: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Client-days whose event count is more than ``threshold`` deviations from the client's mean.

    The mean and population deviation run over every date D on which any
    client was active, absent days counting 0. They come from exact integer
    sums per client (N = |D|, S1 = sum n, S2 = sum n^2):
    z = (N*n - S1) / sqrt(N*S2 - S1^2). Days a client was absent all share
    one z; they are emitted from the set of dates, which has one entry per
    calendar day and so stays small. Needs the session's checkpoint folder.
    """
    rows = events.where(F.col("ts").isNotNull() & F.col("orig_h").isNotNull())
    daily = rows.groupBy("orig_h", utc_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias("n_events"))
    return daily_volume_outliers(daily, threshold)


def daily_volume_outliers(daily: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Outliers among the daily counts ``orig_h, event_date, n_events``; see ``client_day_volume_outliers``."""
    # Read by every later step: cut it from the log's lineage once instead of
    # re-parsing the log per branch.
    daily = daily.checkpoint(eager=True)
    # One entry per calendar day on which anyone was active.
    all_dates = daily.agg(F.sort_array(F.collect_set("event_date"))).scalar()
    n_dates = F.size(all_dates)
    # Squares of daily counts pass 64 bits for very busy clients.
    n = F.col("n_events").cast("decimal(19,0)")
    stats = daily.groupBy("orig_h").agg(
        F.sum(n).alias("_s1"),
        F.sum(n * n).alias("_s2"),
        F.collect_list("event_date").alias("_active"),
    )
    spread = (n_dates * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    stats = stats.where(spread > 0).withColumn("_sd", F.sqrt(spread))

    def z_of(n):
        return (n_dates * n - F.col("_s1")).cast("double") / F.col("_sd")

    active = daily.join(stats.select("orig_h", "_s1", "_sd"), "orig_h").select(
        "orig_h", "event_date", "n_events", z_of(F.col("n_events")).alias("z")
    )
    absent = (
        stats.where(F.abs(z_of(F.lit(0))) > threshold)
        .select(
            "orig_h",
            F.explode(F.array_except(all_dates, F.col("_active"))).alias("event_date"),
            F.lit(0).cast("bigint").alias("n_events"),
            z_of(F.lit(0)).alias("z"),
        )
    )
    return active.where(F.abs("z") > threshold).unionByName(absent)


def statement_templates(log: DataFrame) -> DataFrame:
    """Statements grouped by shape (comment removed, literals masked)."""
    return (
        log.where(F.col("cmd").isNotNull())
        .groupBy(statement_template("cmd").alias("template"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("orig_h").alias("n_clients"))
    )


def approx_distinct_clients_per_node(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per node: HyperLogLog estimate of distinct client hosts, with relative deviation ``rsd`` at most.

    The sketches grow with a node's clients up to a fixed size, so the many
    nodes with few clients take little room.
    """
    log_size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (
        events.where(F.col("node_id").isNotNull() & F.col("orig_h").isNotNull())
        .groupBy("node_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("orig_h", log_size)).alias("approx_clients"))
    )


def approx_list_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per node: approximate p50, p90, p99 of the number of columns a statement reads."""
    lens = events.where(F.col("node_id").isNotNull() & F.col("col_name_list").isNotNull()).select(
        "node_id", F.size("col_name_list").alias("_len")
    )
    q = lens.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "node_id",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_hitter_pairs(events: DataFrame, share: float = 0.001) -> DataFrame:
    """(client, node) pairs holding at least ``share`` of all access.

    Counts are combined map-side, so the shuffle carries one row per pair and
    task; the pair counts are checkpointed once and the total is a scalar
    subquery over them, so the input is read once. Needs the session's
    checkpoint folder.
    """
    counts = (
        events.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())
        .groupBy("orig_h", "node_id")
        .agg(F.count(F.lit(1)).alias("est_events"))
        .checkpoint(eager=True)
    )
    total = counts.select(F.sum("est_events")).scalar()
    return counts.where(F.col("est_events") >= F.lit(share) * total)


def sample_rows(df: DataFrame, fraction: float, seed: int, row_id: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of ``seed`` and the row's stable id (its file and row
    position), so the same seed and input give the same sample however the
    input is split into tasks, and repeated rows are drawn independently.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))


def _split_by_cost(n: Column, total: Column, penalty: float) -> Column:
    """The cheapest split of days 1..D into stretches: the days before each stretch, the first (0) included.

    ``n`` and ``total`` hold D + 1 running sums, from 0 on. A stretch costs
    ``penalty - N * ln(N / T)``. The cheapest split of the first j days extends
    that of some shorter i by the stretch between them.
    """

    def stretch(i: Column, j: Column) -> Column:
        own, all_ = n[j] - n[i], total[j] - total[i]
        gain = F.when(own > 0, own * F.ln(own / all_)).otherwise(F.lit(0.0))
        return F.lit(float(penalty)) - gain

    def extend(best: Column, j: Column) -> Column:
        ways = F.transform(
            F.sequence(F.lit(0), j - 1),
            lambda i: F.struct(
                (best[i]["cost"] + stretch(i, j)).alias("cost"),
                F.array_append(best[i]["starts"], i).alias("starts"),
            ),
        )
        return F.array_append(best, F.array_min(ways))

    none = F.array(F.struct(F.lit(0.0).alias("cost"), F.array().cast("array<int>").alias("starts")))
    days = F.sequence(F.lit(1), F.size(n) - 1)
    return F.element_at(F.aggregate(days, none.cast("array<struct<cost:double,starts:array<int>>>"), extend), -1)["starts"]


def _running(values: Column) -> Column:
    """Running sums of an array of numbers, from 0 on."""
    start = F.array(F.lit(0).cast("bigint"))
    return F.aggregate(values, start, lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))


def client_volume_breaks(events: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Dates on which a client's usual share of all events changes: ``orig_h, break_date, share_before, share_after``.

    Each client's days are split into the stretches that explain its counts
    best, each stretch costing ``penalty`` (see :func:`_split_by_cost`).
    Shares, not counts, are compared, so that weekends and other cycles of
    all clients cancel out. A client is one row with a number for each day;
    the work for it grows with the square of the days. Needs the session's
    checkpoint folder.
    """
    rows = events.where(F.col("ts").isNotNull() & F.col("orig_h").isNotNull())
    daily = rows.groupBy("orig_h", utc_date("ts").alias("d")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    # One entry per calendar day.
    totals = daily.groupBy("d").agg(F.sum("n").alias("n")).agg(F.sort_array(F.collect_list(F.struct("d", "n")))).scalar()
    clients = daily.groupBy("orig_h").agg(F.map_from_entries(F.collect_list(F.struct("d", "n"))).alias("_own"))
    own = F.transform("_all.d", lambda d: F.coalesce(F.col("_own")[d], F.lit(0).cast("bigint")))
    sums = F.struct(F.col("_all.d").alias("_days"), _running(own).alias("_n"), _running(F.col("_all.n")).alias("_t"))
    # Values come out of one-row inlines, so that the many uses below don't compute them anew.
    clients = clients.select("*", totals.alias("_all")).select("orig_h", F.inline(F.array(sums)))
    starts = F.struct(_split_by_cost(F.col("_n"), F.col("_t"), penalty).alias("_starts"))
    split = clients.select("*", F.inline(F.array(starts))).where(F.size("_starts") > 1)
    edges = F.array_append("_starts", F.size("_days"))

    def share(i: Column) -> Column:
        begin, end = edges[i], edges[i + 1]
        return (F.col("_n")[end] - F.col("_n")[begin]) / (F.col("_t")[end] - F.col("_t")[begin])

    breaks = F.transform(
        F.sequence(F.lit(1), F.size("_starts") - 1),
        lambda i: F.struct(
            F.col("_days")[F.col("_starts")[i]].alias("break_date"), share(i - 1).alias("share_before"), share(i).alias("share_after")
        ),
    )
    return split.select("orig_h", F.inline(breaks))


def daily_client_sketches(events: DataFrame) -> DataFrame:
    """Per UTC date and node, a mergeable sketch of the clients that read it: ``event_date, node_id, clients``."""
    rows = events.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull() & F.col("orig_h").isNotNull())
    return rows.groupBy(utc_date("ts").alias("event_date"), "node_id").agg(F.hll_sketch_agg("orig_h", 12).alias("clients"))


def clients_in_periods(sketches: DataFrame, periods: list[tuple]) -> DataFrame:
    """About how many distinct clients read each node in each period, from daily sketches alone.

    ``periods`` lists first and last dates. Returns ``period_start, period_end,
    node_id, approx_clients``, with a standard error under 2 %.
    """
    spans = F.array(*[F.struct(F.lit(a).alias("period_start"), F.lit(b).alias("period_end")) for a, b in periods])
    inside = F.filter(spans, lambda p: F.col("event_date").between(p["period_start"], p["period_end"]))
    return (
        sketches.select("node_id", "clients", F.inline(inside))
        .groupBy("period_start", "period_end", "node_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"))
    )
