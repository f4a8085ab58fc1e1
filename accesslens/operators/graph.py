"""Graph jobs over the bipartite access graph (clients — tables).

Both jobs iterate DataFrame joins and aggregates until they converge. Each
round's small working table is kept in executor storage for the next round,
and every few rounds it is written as a reliable checkpoint in the session's
checkpoint folder, so plans stay short and a lost executor recomputes at most
a few rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rounds between reliable checkpoints; rounds in between stay in executor storage.
CHECKPOINT_EVERY = 5


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Hold a round's table for the next round; cut its lineage every few rounds."""
    if round_no % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def access_edges(events: DataFrame) -> DataFrame:
    """Distinct (client, node) pairs of events with both set."""
    return (
        events.where(F.col("orig_h").isNotNull() & F.col("node_id").isNotNull())
        .select(F.col("orig_h").alias("client"), F.col("node_id").alias("node"))
        .distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every vertex with the least client name of its connected component.

    Min-label propagation with pointer jumping: each round, a node takes the
    least label of its clients, a client the least label of its nodes, and
    then the label of its label (labels are client names of the same
    component), so the number of rounds grows with the logarithm of the
    longest path. Each step is an aggregate that Spark combines map-side, so
    a node read by a huge number of clients costs one row per task. Stops
    when no client label changes.
    Returns ``kind, name, component``.
    """
    edges = edges.checkpoint(eager=True)
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Edges are placed once, by client and by node, and joined where they lie.
    by_client = edges.repartition(parts, "client").persist(StorageLevel.MEMORY_AND_DISK)
    by_node = edges.repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    labels = edges.select("client").distinct().withColumn("label", F.col("client")).checkpoint(eager=True)
    for round_no in range(max_rounds):
        node_labels = by_client.join(labels, "client").groupBy("node").agg(F.min("label").alias("label"))
        hop = by_node.join(node_labels, "node").groupBy("client").agg(F.min("label").alias("label"))
        # A label is itself a client of the component: take its label too, so
        # labels travel twice as far each round (logarithmic rounds on long paths).
        parents = hop.select(F.col("client").alias("label"), F.col("label").alias("_parent"))
        jumped = hop.join(parents, "label", "left").select(
            "client", F.least(F.col("label"), F.coalesce(F.col("_parent"), F.col("label"))).alias("label")
        )
        fresh = _keep(jumped, round_no)
        changed = (
            fresh.join(labels.withColumnRenamed("label", "_old"), "client")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels.unpersist()
        labels = fresh
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    node_labels = by_client.join(labels, "client").groupBy("node").agg(F.min("label").alias("label"))
    vertices = labels.select(
        F.lit("client").alias("kind"), F.col("client").alias("name"), F.col("label").alias("component")
    ).unionByName(
        node_labels.select(
            F.lit("node").alias("kind"), F.col("node").alias("name"), F.col("label").alias("component")
        )
    )
    # One row per vertex: write it once and release the cached edges and labels.
    vertices = vertices.checkpoint(eager=True)
    for cached in (by_client, by_node, labels):
        cached.unpersist()
    return vertices


def client_node_components(events: DataFrame) -> DataFrame:
    """Clients and nodes grouped into connected components, with component sizes."""
    vertices = connected_components(access_edges(events))
    sizes = vertices.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return vertices.join(sizes, "component").select("kind", "name", "component", "component_size")


def node_coaccess_rank(
    events: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_rounds: int = 300
) -> DataFrame:
    """PageRank of nodes in the co-access graph, without building node pairs.

    The co-access weight w(a, b) counts clients that read both a and b, and
    W(b) = sum over x of w(b, x). Written per client c that reads node b:
    W(b) = sum over c of (deg(c) - 1), and what flows into a is the sum over
    clients c of a of (S_c - y(a)), with y = rank / W and S_c the sum of y over
    c's nodes. Each round is therefore two aggregates over the (client, node)
    edges, linear in their number, however many nodes a client reads.

    Nodes with W = 0 all have the same rank, known in advance, and so is what
    they pass on. The ranks of the others solve a symmetric system in y, by
    conjugate gradients: far fewer rounds than passing rank on until it
    settles. Stops when another round of passing on would change no rank by
    more than ``tol`` relative; the remaining error is at most about
    ``tol / (1 - damping)`` relative. Needs the session's checkpoint folder.
    """
    edges = access_edges(events).checkpoint(eager=True)
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Clients and nodes get numbers, so that rounds don't carry their names.
    number = F.monotonically_increasing_id()
    clients = edges.groupBy("client").agg(F.count(F.lit(1)).alias("_deg"))
    clients = clients.withColumn("_client", number).checkpoint(eager=True)
    named = edges.join(clients, "client").select("node", "_client", "_deg")
    named = named.repartition(parts, "node").persist(StorageLevel.MEMORY_AND_DISK)
    nodes = named.groupBy("node").agg(F.sum(F.col("_deg") - 1).alias("_w"), F.count(F.lit(1)).alias("_k"))
    nodes = nodes.withColumn("_node", number).checkpoint(eager=True)
    n, n_alone, total_w = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("_w") == 0), F.sum("_w")).first()
    if n == 0:
        named.unpersist()
        return nodes.select(F.col("node").alias("node_id"), F.lit(0.0).alias("rank")).limit(0)
    # The edges are placed once, by node and by client, and stay put: each
    # round joins them where they lie and shuffles only partial sums (one row
    # per client or node and task), never the edges themselves.
    pairs = named.join(nodes, "node").where(F.col("_w") > 0).select("_client", "_node")
    by_node = pairs.repartition(parts, "_node").persist(StorageLevel.MEMORY_AND_DISK)
    by_client = pairs.repartition(parts, "_client").persist(StorageLevel.MEMORY_AND_DISK)
    # What every node gets regardless of its neighbours; all that a node with W = 0 has.
    base = (1.0 - damping) / (n - damping * n_alone)
    # Start near the answer, with ranks in proportion to W. What is missing then follows without a round.
    start = (n - n_alone) * base / ((1.0 - damping) * total_w) if total_w else 0.0
    state = nodes.where(F.col("_w") > 0).select(
        "_node",
        "_w",
        "_k",
        F.lit(start).alias("_y"),
        (F.lit(base) - F.lit((1.0 - damping) * start) * F.col("_w")).alias("_missing"),
        F.lit(0.0).alias("_step"),
    )
    kept = last = None
    for round_no in range(max_rounds + 1):
        size, excess = state.agg(
            F.sum(F.col("_missing") * F.col("_missing") / F.col("_w")),
            F.max(F.abs("_missing") - F.lit(tol) * F.col("_w") * F.abs("_y")),
        ).first()
        if excess is None or excess <= 0:
            break
        if round_no == max_rounds:
            raise RuntimeError(f"ranks did not converge in {max_rounds} rounds")
        turn = F.lit(size / last if last else 0.0)
        state = state.withColumn("_step", F.col("_missing") / F.col("_w") + turn * F.col("_step"))
        per_client = by_node.join(state.select("_node", "_step"), "_node").groupBy("_client").agg(
            F.sum("_step").alias("_s")
        )
        inflow = by_client.join(per_client, "_client").groupBy("_node").agg(F.sum("_s").alias("_in"))
        effect = (F.col("_w") + F.lit(damping) * F.col("_k")) * F.col("_step") - F.lit(damping) * F.col("_in")
        previous, kept = kept, _keep(state.join(inflow, "_node").withColumn("_effect", effect).drop("_in"), round_no)
        length = F.lit(size / kept.agg(F.sum(F.col("_step") * F.col("_effect"))).first()[0])
        if previous:
            previous.unpersist()
        state = kept.select(
            "_node",
            "_w",
            "_k",
            (F.col("_y") + length * F.col("_step")).alias("_y"),
            (F.col("_missing") - length * F.col("_effect")).alias("_missing"),
            "_step",
        )
        last = size
    ranks = nodes.join(state.select("_node", (F.col("_w") * F.col("_y")).alias("rank")), "_node", "left")
    result = ranks.select(F.col("node").alias("node_id"), F.coalesce("rank", F.lit(base)).alias("rank"))
    result = result.checkpoint(eager=True)
    for cached in (named, by_node, by_client, kept):
        if cached:
            cached.unpersist()
    return result
