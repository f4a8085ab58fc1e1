"""Column catalog → table snapshot, and catalog checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.keys import node_key
from accesslens.functions.text import normalize_name, strip_controls
from accesslens.schemas import CATALOG_COLUMNS


def with_node_id(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("node_id", node_key("host", "port", "db_name", "tab_name"))


def collect_columns(df: DataFrame, key: str = "node_id", col: str = "col_name") -> DataFrame:
    """Per ``key``, every non-NULL ``col`` with repeats, sorted by code point.

    Names are counted per (key, name) first, map-side, so each key's group
    holds one entry per distinct name rather than one per row: a key listed on
    a huge number of repeated rows never builds a huge list inside the shuffle.
    The list is expanded back to its repeats in the final projection. A key
    with only NULL names gets ``[]``; NULL keys form one group.
    """
    counted = df.groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    entries = counted.groupBy(key).agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col(col).isNotNull(), F.struct(F.col(col).alias("name"), F.col("_n").alias("n")))
            )
        ).alias("_entries")
    )
    expanded = F.flatten(
        F.transform("_entries", lambda e: F.array_repeat(e["name"], e["n"].cast("int")))
    )
    return entries.select(key, expanded.cast("array<string>").alias("col_name_list"))


def catalog_snapshot(catalog: DataFrame) -> DataFrame:
    """One row per node: ``node_id, col_name_list`` (sorted, repeats kept)."""
    return collect_columns(with_node_id(catalog).select("node_id", "col_name"))


def node_key_collisions(catalog: DataFrame) -> DataFrame:
    """Node keys that stand for two or more distinct (host, port, db, table) tuples."""
    parts = ["host", "port", "db_name", "tab_name"]
    keyed = catalog.where(
        F.col("host").isNotNull()
        & F.col("port").isNotNull()
        & F.col("db_name").isNotNull()
        & F.col("tab_name").isNotNull()
    )
    per_tuple = keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    return (
        with_node_id(per_tuple)
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("n_tuples"), F.sum("_n").alias("n_rows"))
        .where(F.col("n_tuples") >= 2)
    )


def catalog_case_conflicts(catalog: DataFrame) -> DataFrame:
    """Columns of one node listed under names that differ only in case or blanks."""
    named = with_node_id(catalog).where(
        F.col("node_id").isNotNull() & F.col("col_name").isNotNull()
    )
    per_name = named.groupBy(
        "node_id", normalize_name("col_name").alias("norm_name"), "col_name"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("node_id", "norm_name")
        .agg(
            F.sort_array(F.collect_list("col_name")).alias("variants"),
            F.sum("_n").alias("n_rows"),
        )
        .where(F.size("variants") >= 2)
    )


def _counts_to_rows(df: DataFrame, names: list[str]) -> DataFrame:
    return df.unpivot([], names, "check_name", "n_rows").select(
        "check_name", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Row counts of the catalog by data-quality problem: six rows.

    rows, repeated_rows, null_key_part, null_col_name, padded_col_name, case_variant.
    Identical rows are grouped first (one shuffle, combined map-side); the
    checks then weigh each distinct row by its count.
    """
    grouped = catalog.groupBy(*CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    key_null = (
        F.col("host").isNull()
        | F.col("port").isNull()
        | F.col("db_name").isNull()
        | F.col("tab_name").isNull()
    )
    name = F.col("col_name")

    def weigh(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    totals = grouped.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_rows"),
        weigh(key_null).alias("null_key_part"),
        weigh(name.isNull()).alias("null_col_name"),
        weigh(name.isNotNull() & (name != strip_controls(name))).alias("padded_col_name"),
    )
    named = with_node_id(grouped).where(F.col("node_id").isNotNull() & name.isNotNull())
    per_name = named.groupBy("node_id", F.lower(name).alias("_lower"), "col_name").agg(
        F.sum("_n").alias("_n")
    )
    variants = (
        per_name.groupBy("node_id", "_lower")
        .agg(F.count(F.lit(1)).alias("_names"), F.sum("_n").alias("_n"))
        .agg(weigh(F.col("_names") >= 2).alias("case_variant"))
    )
    return _counts_to_rows(
        totals, ["rows", "repeated_rows", "null_key_part", "null_col_name", "padded_col_name"]
    ).unionByName(_counts_to_rows(variants, ["case_variant"]))
