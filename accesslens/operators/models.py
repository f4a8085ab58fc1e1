"""Models over access history: client profiles, anomaly scores, volume forecasts.

All features are built with DataFrame aggregates; the models are Spark ML
estimators (distributed k-means) or closed-form statistics, so nothing is
pulled into the driver beyond fitted cluster centres.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.timestamps import utc_date
from accesslens.operators.coverage import catalog_columns


def client_profile_clusters(
    events: DataFrame, snapshot: DataFrame, k: int = 8, seed: int = 7, num_features: int = 1 << 16
) -> DataFrame:
    """Cluster client hosts by the tables and catalogued columns they read.

    A client's profile is a bag of tokens: each table it read, and each
    ``table/column`` it read that the catalog lists ('*' counts as every
    catalogued column). Tokens are hashed into a sparse vector, weighted by
    TF-IDF, scaled to unit length and clustered with k-means, so clients
    running the same application land together. Returns ``orig_h, cluster,
    n_events, n_nodes, n_columns``. Needs the session's checkpoint folder.
    """
    # Distinct (client, node, list) with counts: far fewer rows than events,
    # and every later step reads them, so they are cut from the log's
    # lineage once instead of re-parsing the log per branch.
    reads_by_shape = (
        events.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())
        .groupBy("orig_h", "node_id", "col_name_list")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    table_tokens = reads_by_shape.select(
        "orig_h", F.col("node_id").alias("token"), F.lit(1).alias("_table"), F.lit(0).alias("_column")
    )
    reads = reads_by_shape.where(F.col("col_name_list").isNotNull()).select(
        "orig_h", "node_id", F.explode(F.array_distinct("col_name_list")).alias("col_name")
    )
    columns = catalog_columns(snapshot)
    direct = reads.join(columns, ["node_id", "col_name"], "left_semi")
    star = (
        reads.where(F.col("col_name") == "*")
        .select("orig_h", "node_id")
        .distinct()
        .join(columns, "node_id")
    )
    column_tokens = direct.unionByName(star.select("orig_h", "node_id", "col_name")).select(
        "orig_h", F.concat_ws("/", "node_id", "col_name").alias("token"), F.lit(0).alias("_table"), F.lit(1).alias("_column")
    )
    # A profile records which tokens a client read, not how often: one busy
    # job must not outweigh what the application reads. Its tables and columns
    # are counted on the way, since expanding the lists again moves as much data.
    bags = (
        table_tokens.unionByName(column_tokens)
        .groupBy("orig_h", "token")
        .agg(F.max("_table").alias("_table"), F.max("_column").alias("_column"))
        .groupBy("orig_h")
        .agg(
            F.collect_list("token").alias("tokens"),
            F.sum("_table").alias("n_nodes"),
            F.sum("_column").alias("n_columns"),
        )
    )
    bags = bags.checkpoint(eager=True)
    tf = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=num_features, binary=True).transform(bags)
    idf = IDF(inputCol="_tf", outputCol="_tfidf").fit(tf).transform(tf)
    features = Normalizer(inputCol="_tfidf", outputCol="features").transform(idf).select(
        "orig_h", "n_nodes", "n_columns", "features"
    )
    # One row per client: cut the lineage once so the k-means passes read the
    # vectors instead of re-running the parse and joins behind them.
    features = features.checkpoint(eager=True)
    n_clients = features.count()
    model = KMeans(k=max(1, min(k, n_clients)), seed=seed, featuresCol="features").fit(features)
    assigned = model.transform(features).withColumn("cluster", F.col("prediction").cast("int"))
    n_events = reads_by_shape.groupBy("orig_h").agg(F.sum("_n").alias("n_events"))
    return assigned.join(n_events, "orig_h").select("orig_h", "cluster", "n_events", "n_nodes", "n_columns")


def _client_days(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("orig_h").isNotNull() & F.col("ts").isNotNull())
        .groupBy("orig_h", utc_date("ts").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("node_id").alias("n_nodes"))
    )


def access_anomaly_scores(events: DataFrame, history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Score each client-day of ``events`` against the client's stored history.

    The model per client is the mean and deviation of its daily event count
    and daily distinct-table count over the history's active days (a
    deviation below 1 is taken as 1, so a steady client is not flagged for
    tiny changes). A day scores the larger absolute z of the two plus 3 times
    the share of its tables the client never read in the history; clients
    without history score on that share alone. ``is_anomaly`` marks scores
    above ``threshold``. Needs the session's checkpoint folder.
    """
    # Today's events as (client, date, node) counts, small and read twice.
    today = (
        events.where(F.col("orig_h").isNotNull() & F.col("ts").isNotNull())
        .groupBy("orig_h", utc_date("ts").alias("event_date"), "node_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint(eager=True)
    )
    days = today.groupBy("orig_h", "event_date").agg(
        F.sum("_n").cast("bigint").alias("n_events"), F.countDistinct("node_id").alias("n_nodes")
    )
    past = _client_days(history)
    model = past.groupBy("orig_h").agg(
        F.count(F.lit(1)).alias("history_days"),
        F.avg("n_events").alias("_me"),
        F.stddev_pop("n_events").alias("_se"),
        F.avg("n_nodes").alias("_mn"),
        F.stddev_pop("n_nodes").alias("_sn"),
    )
    seen = (
        history.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())
        .select("orig_h", "node_id")
        .distinct()
    )
    today_nodes = today.where(F.col("node_id").isNotNull()).select("orig_h", "event_date", "node_id")
    new_nodes = (
        today_nodes.join(seen, ["orig_h", "node_id"], "left_anti")
        .groupBy("orig_h", "event_date")
        .agg(F.count(F.lit(1)).alias("n_new_nodes"))
    )
    scored = days.join(model, "orig_h", "left").join(new_nodes, ["orig_h", "event_date"], "left")
    z_events = (F.col("n_events") - F.col("_me")) / F.greatest(F.col("_se"), F.lit(1.0))
    z_nodes = (F.col("n_nodes") - F.col("_mn")) / F.greatest(F.col("_sn"), F.lit(1.0))
    new_share = F.when(F.col("n_nodes") > 0, F.coalesce("n_new_nodes", F.lit(0)) / F.col("n_nodes")).otherwise(0.0)
    score = F.coalesce(F.greatest(F.abs(z_events), F.abs(z_nodes)), F.lit(0.0)) + F.lit(3.0) * new_share
    return scored.select(
        "orig_h",
        "event_date",
        "n_events",
        "n_nodes",
        F.coalesce("n_new_nodes", F.lit(0)).cast("bigint").alias("n_new_nodes"),
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
        z_events.alias("z_events"),
        z_nodes.alias("z_nodes"),
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )


def access_volume_forecast(events: DataFrame, history: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Forecast each node's event count for the day after the latest event.

    An exponentially weighted mean of the node's daily counts over all its
    stored history and today's log, days without events counting 0. Zero days
    need no rows: they only add to the sum of all weights since the first day.
    Returns ``node_id, forecast_date, forecast, last_day_events,
    active_days``. Needs the session's checkpoint folder.
    """
    timed = [
        df.where(F.col("ts").isNotNull() & F.col("node_id").isNotNull()).select("node_id", "ts", F.lit(new).alias("_new"))
        for df, new in ((events, True), (history, False))
    ]
    # The last day and the forecast both read these counts; the log is parsed once.
    daily = (
        timed[0]
        .unionByName(timed[1])
        .groupBy("node_id", F.unix_date(utc_date("ts")).alias("_d"))
        .agg(F.count(F.lit(1)).alias("_n"), F.max("_new").alias("_new"))
        .checkpoint(eager=True)
    )
    first_day, last_day = daily.agg(F.min("_d"), F.max(F.when(F.col("_new"), F.col("_d")))).first()
    decay = 0.5 ** (1.0 / half_life_days)
    days = 1 if last_day is None else max(1, last_day - first_day + 1)
    weight_sum = (1 - decay**days) / (1 - decay)
    age = F.lit(last_day).cast("int") - F.col("_d")
    per_node = daily.where(age >= 0).groupBy("node_id").agg(
        (F.sum(F.col("_n") * F.pow(F.lit(decay), age)) / F.lit(weight_sum)).alias("forecast"),
        F.sum(F.when(age == 0, F.col("_n")).otherwise(0)).alias("last_day_events"),
        F.count(F.lit(1)).alias("active_days"),
    )
    return per_node.select(
        "node_id",
        F.date_from_unix_date(F.lit(last_day).cast("int") + 1).alias("forecast_date"),
        "forecast",
        F.col("last_day_events").cast("bigint").alias("last_day_events"),
        "active_days",
    )
