"""Pattern mining over catalog and access lists: item sets, similar tables, near names.

Each job finds its pairs through an index rather than by pairing everything in
a group: Apriori keeps only frequent items before pairing, similar column sets
meet on equal parts, and name suggestions on equal pieces of names.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import normalize_name
from accesslens.operators.coverage import catalog_columns, catalog_nodes, unknown_columns

_NODES_PER_BLOCK = 1000
_EVENTS_PER_BLOCK = 1_000_000


def _pairs_of(items):
    """All (x, y) with x before y in ``items`` (an array column)."""
    n = F.size(items)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), n - 2),
                lambda i: F.transform(
                    F.sequence(i + 1, n - 1), lambda j: F.struct(items[i].alias("a"), items[j].alias("b"))
                ),
            )
        ),
    ).otherwise(F.array().cast("array<struct<a:string,b:string>>"))


def frequent_column_sets(
    events: DataFrame, min_support: float = 0.05, min_events: int = 100
) -> DataFrame:
    """Sets of 2 or 3 columns read together by at least ``min_support`` of a node's events.

    Apriori over distinct column sets ("transactions", each weighted by how
    many events read exactly that set). Pairs are formed only from a
    transaction's frequent single columns. For triples, each column of a
    transaction meets the columns that it forms frequent pairs with, and those
    among the transaction's later columns are paired. So whole sets move, not
    their pairs, and no task holds a node's whole list of frequent sets. The
    sets of a busy node are dealt into blocks that meet its lists separately.
    Nodes with fewer than ``min_events`` events are skipped. Needs the
    session's checkpoint folder.
    """
    sets = events.where(F.col("node_id").isNotNull() & F.col("col_name_list").isNotNull()).select(
        "node_id", F.array_sort(F.array_distinct("col_name_list")).alias("items")
    )
    weighted = sets.groupBy("node_id", "items").agg(F.count(F.lit(1)).alias("_w"))
    totals = weighted.groupBy("node_id").agg(F.sum("_w").alias("_n")).where(F.col("_n") >= min_events)
    # Distinct sets with weights are far fewer than events and feed every
    # later step: cut them from the log's lineage once instead of re-reading
    # and re-parsing the log per branch.
    transactions = weighted.join(totals, "node_id").checkpoint(eager=True)
    # Support test in integers: count / n >= min_support.
    scale = 10_000
    need = F.lit(int(round(min_support * scale)))

    def frequent(count):
        return count * F.lit(scale) >= need * F.col("_n")

    items = transactions.select("node_id", "_n", "_w", F.explode("items").alias("item"))
    singles = (
        items.groupBy("node_id", "_n", "item")
        .agg(F.sum("_w").alias("_c"))
        .where(frequent(F.col("_c")))
    )
    blocks = F.ceil(F.col("_n") / F.lit(_EVENTS_PER_BLOCK)).cast("int")
    own_block = F.pmod(F.xxhash64("items"), blocks).cast("int").alias("_block")
    every_block = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_block")
    # Few columns of a node can be frequent: no more than its mean list length / min_support.
    kept_items = singles.groupBy("node_id", "_n").agg(F.collect_list("item").alias("_frequent"))
    reduced = (
        transactions.select("node_id", own_block, "_w", "items")
        .join(kept_items.select("*", every_block), ["node_id", "_block"])
        .select("node_id", "_n", "_w", F.array_intersect("items", "_frequent").alias("items"))
        .where(F.size("items") >= 2)
        .checkpoint(eager=True)
    )
    pair_counts = (
        reduced.select("node_id", "_n", "_w", F.explode(_pairs_of(F.col("items"))).alias("p"))
        .groupBy("node_id", "_n", F.col("p.a").alias("a"), F.col("p.b").alias("b"))
        .agg(F.sum("_w").alias("n_events"))
        .where(frequent(F.col("n_events")))
        .checkpoint(eager=True)
    )
    pairs_out = pair_counts.select(
        "node_id",
        F.array("a", "b").alias("items"),
        "n_events",
        (F.col("n_events") / F.col("_n")).alias("support"),
    )
    partners = pair_counts.groupBy("node_id", "_n", "a").agg(F.collect_list("b").alias("_partners"))
    # Each column but the last two, with the columns after it.
    heads = (
        reduced.where(F.size("items") >= 3)
        .select("node_id", own_block, "_w", "items", F.posexplode(F.slice("items", 1, F.size("items") - 2)).alias("_i", "a"))
        .select("node_id", "_block", "_w", "a", F.slice("items", F.col("_i") + 2, F.size("items")).alias("_later"))
    )
    triples = (
        heads.join(partners.select("*", every_block), ["node_id", "_block", "a"])
        .select("node_id", "_n", "_w", "a", F.explode(_pairs_of(F.array_intersect("_later", "_partners"))).alias("p"))
        .select("node_id", "_n", "_w", "a", F.col("p.a").alias("b"), F.col("p.b").alias("c"))
    )
    triples_out = (
        triples.groupBy("node_id", "_n", "a", "b", "c")
        .agg(F.sum("_w").alias("n_events"))
        .where(frequent(F.col("n_events")))
        .select(
            "node_id",
            F.array("a", "b", "c").alias("items"),
            "n_events",
            (F.col("n_events") / F.col("_n")).alias("support"),
        )
    )
    return pairs_out.unionByName(triples_out)


def similar_tables(snapshot: DataFrame, threshold: float = 0.9, min_columns: int = 5) -> DataFrame:
    """Pairs of nodes whose distinct column sets have Jaccard similarity >= ``threshold``.

    Each different column set is compared once, however many nodes have it.
    Sets so alike differ in few names. If the names are dealt by hash into one
    part more than may differ, at least one part is equal in both. So sets meet
    on equal parts, at the first one only, and then get an exact check. Nodes
    are paired in blocks of their sets' members, so no task pairs all nodes
    of a common set.
    """
    # Repeated node keys form one set: the union of their lists.
    nodes = (
        catalog_columns(snapshot)
        .groupBy("node_id")
        .agg(F.array_sort(F.collect_list("col_name")).alias("_cols"))
        .where(F.size("_cols") >= min_columns)
    )
    sets = nodes.groupBy("_cols").agg(F.min("node_id").alias("_set"), F.count(F.lit(1)).alias("_members"))
    sets = sets.withColumn("_blocks", F.ceil(F.col("_members") / F.lit(_NODES_PER_BLOCK)).cast("int"))
    block = F.pmod(F.xxhash64("node_id"), F.col("_blocks")).cast("int")
    blocks = (
        nodes.join(sets, "_cols")
        .groupBy("_set", block.alias("_block"))
        .agg(F.collect_list("node_id").alias("_nodes"))
    )
    t_num = int(round(threshold * 1000))
    # Sizes of similar sets lie in one grade or in neighbouring ones.
    step = max(-math.log(t_num / 1000), 0.01) * 1.0001
    grade = F.floor(F.log(F.size("_cols")) / step).cast("int")
    n_parts = F.floor(2 * F.exp((F.col("_upper") + 1) * step) * (1000 - t_num) / (1000 + t_num)).cast("int") + 1
    parts = F.transform(
        F.sequence(F.lit(0), F.col("_n_parts") - 1),
        lambda i: F.xxhash64(F.filter("_cols", lambda name: F.pmod(F.xxhash64(name), F.col("_n_parts")) == i)),
    )
    parted = (
        sets.withColumn("_grade", grade)
        .withColumn("_upper", F.explode(F.array(F.col("_grade"), F.col("_grade") + 1)))
        .withColumn("_n_parts", n_parts)
        .select("_set", "_members", "_grade", "_upper", parts.alias("_parts"))
        .select("*", F.posexplode("_parts").alias("_i", "_part"))
    )
    a = parted.withColumnsRenamed({"_set": "_set_a", "_grade": "_grade_a", "_parts": "_parts_a"})
    b = parted.where(F.col("_grade") == F.col("_upper")).select(
        F.col("_set").alias("_set_b"), F.col("_parts").alias("_parts_b"), "_upper", "_i", "_part"
    )
    once = (F.col("_grade_a") < F.col("_upper")) | (F.col("_set_a") < F.col("_set_b"))
    several = (F.col("_set_a") == F.col("_set_b")) & (F.col("_grade_a") == F.col("_upper")) & (F.col("_members") > 1)
    equal = F.zip_with("_parts_a", "_parts_b", lambda x, y: x == y)
    set_pairs = (
        a.join(b, ["_upper", "_i", "_part"])
        .where((once | several) & (F.array_position(equal, True) == F.col("_i") + 1))
        .select("_set_a", "_set_b")
    )
    for side in ("_a", "_b"):
        named = sets.select(*[F.col(c).alias(c + side) for c in ("_set", "_blocks", "_cols")])
        set_pairs = set_pairs.join(named, "_set" + side)
    set_pairs = set_pairs.select(
        "_set_a",
        "_set_b",
        "_blocks_a",
        "_blocks_b",
        F.size(F.array_intersect("_cols_a", "_cols_b")).alias("_s"),
        (F.size("_cols_a") + F.size("_cols_b")).alias("_both"),
    ).where(F.col("_s") * (1000 + t_num) >= F.col("_both") * t_num)
    same_set = F.col("_set_a") == F.col("_set_b")
    block_pairs = (
        set_pairs.withColumn("_block_a", F.explode(F.sequence(F.lit(0), F.col("_blocks_a") - 1)))
        .withColumn("_block_b", F.explode(F.sequence(F.lit(0), F.col("_blocks_b") - 1)))
        .where(~same_set | (F.col("_block_a") <= F.col("_block_b")))
        .select("_set_a", "_block_a", "_set_b", "_block_b", "_s", "_both")
    )
    for side in ("_a", "_b"):
        members = blocks.select(*[F.col(c).alias(c + side) for c in ("_set", "_block", "_nodes")])
        block_pairs = block_pairs.join(members, ["_set" + side, "_block" + side])
    same_block = same_set & (F.col("_block_a") == F.col("_block_b"))
    return (
        block_pairs.withColumn("_x", F.explode("_nodes_a"))
        .withColumn("_y", F.explode("_nodes_b"))
        .where(~same_block | (F.col("_x") < F.col("_y")))
        .select(
            F.least("_x", "_y").alias("node_a"),
            F.greatest("_x", "_y").alias("node_b"),
            F.col("_s").cast("bigint").alias("shared"),
            (F.col("_s") / (F.col("_both") - F.col("_s"))).alias("jaccard"),
        )
    )


def _third(n, i):
    """Start (from 0) and length of the ``i``-th of three pieces of a string of length ``n``."""
    start = F.floor(i * n / 3)
    return start.cast("int"), (F.floor((i + 1) * n / 3) - start).cast("int")


def unknown_column_suggestions(
    events: DataFrame, snapshot: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each unknown (node, name) read, the nearest catalogued name of the node.

    Names compare stripped and lower-cased; distance is the edit distance in
    code points. Of a catalogued name's three pieces, two edits leave one
    intact and shift it by two places at most, so candidates meet on pieces
    and only they get an exact distance. Names whose lengths differ by more
    than 2 never meet. Least distance wins, ties by name. Needs the session's
    checkpoint folder.
    """
    if max_distance != 2:
        raise ValueError("names are cut into three pieces, for distance 2")
    unknown = unknown_columns(events, snapshot).checkpoint(eager=True)
    catalog = (
        catalog_nodes(snapshot)
        .select("node_id", F.explode("col_name_list").alias("suggestion"))
        .where(F.col("suggestion").isNotNull())
        .distinct()
        .join(unknown.select("node_id").distinct(), "node_id", "left_semi")
    )
    piece = F.explode(F.array(*map(F.lit, range(3)))).alias("_i")
    right = catalog.select("node_id", "suggestion", normalize_name("suggestion").alias("_norm_b"))
    right = right.withColumn("_n", F.length("_norm_b"))
    lengths = right.select("node_id", "_n").distinct()
    start, size = _third(F.col("_n"), F.col("_i"))
    right = right.select("*", piece).withColumn("_v", F.substring("_norm_b", start + 1, size))
    near = F.sequence(F.greatest(F.length("_norm_a") - 2, F.lit(0)), F.length("_norm_a") + 2)
    at = start + F.col("_shift")
    left = (
        unknown.select("node_id", "col_name", normalize_name("col_name").alias("_norm_a"))
        .withColumn("_n", F.explode(near))
        .join(lengths.hint("shuffle_hash"), ["node_id", "_n"], "left_semi")
        .select("*", piece)
        .withColumn("_shift", F.explode(F.array(*map(F.lit, range(-2, 3)))))
        .where((at >= 0) & (at + size <= F.length("_norm_a")))
        .withColumn("_v", F.substring("_norm_a", at + 1, size))
    )
    # Lists of names hold far more than their size suggests: each task looks up its share, not the whole catalog.
    candidates = (
        left.join(right.hint("shuffle_hash"), ["node_id", "_n", "_i", "_v"])
        .select("node_id", "col_name", "suggestion", "_norm_a", "_norm_b")
        .dropDuplicates(["node_id", "col_name", "suggestion"])
    )
    scored = candidates.select(
        "node_id",
        "col_name",
        "suggestion",
        F.levenshtein("_norm_a", "_norm_b", max_distance).alias("distance"),
    ).where(F.col("distance") >= 0)
    best = scored.groupBy("node_id", "col_name").agg(F.min(F.struct("distance", "suggestion")).alias("_b"))
    return best.select(
        "node_id", "col_name", F.col("_b.suggestion").alias("suggestion"), F.col("_b.distance").cast("int").alias("distance")
    )


