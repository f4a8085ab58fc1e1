"""Laws of the daily jobs on the given tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from accesslens.operators.catalog import catalog_snapshot
from accesslens.operators.events import access_events
from accesslens.sources.files import InputTables


def _bag(df):
    return sorted(((r[0] is None, r[0] or ""), tuple(r[1])) for r in df.collect())


def test_snapshot_ignores_order_and_partitioning(spark, odd, sf001):
    for folder in (odd, sf001):
        catalog = InputTables(spark, folder).catalog()
        base = _bag(catalog_snapshot(catalog))
        shuffled = catalog.repartition(7).orderBy(F.rand(11))
        assert _bag(catalog_snapshot(shuffled)) == base
        assert _bag(catalog_snapshot(catalog.coalesce(1))) == base


def test_snapshot_list_lengths_sum_to_named_rows(spark, odd, sf001):
    for folder in (odd, sf001):
        catalog = InputTables(spark, folder).catalog()
        total = catalog_snapshot(catalog).agg(F.sum(F.size("col_name_list"))).first()[0]
        assert total == catalog.where(F.col("col_name").isNotNull()).count()


def test_events_keep_row_count(spark, odd, sf001):
    for folder in (odd, sf001):
        log = InputTables(spark, folder).query_log()
        assert access_events(log).count() == log.count()


def test_same_table_same_key(spark):
    # Made-up server and names.
    catalog = spark.createDataFrame([("10.9.9.9", 5432, "crm", "customer", "email")], "host string, port int, db_name string, tab_name string, col_name string")
    log = spark.createDataFrame(
        [("2026-11-02/10:00:00.000", "10.1.1.1", 4000, "10.9.9.9", 5432, "SELECT email FROM crm.customer;")],
        "timestamp string, orig_h string, orig_p int, resp_h string, resp_p int, cmd string",
    )
    assert catalog_snapshot(catalog).first().node_id == access_events(log).first().node_id
