"""Typed scans, the table store and the JDBC array encoding."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from accesslens.schemas import CATALOG_SCHEMA, QUERY_LOG_SCHEMA, SNAPSHOT_SCHEMA
from accesslens.sources.files import SchemaMismatchError, scan_catalog, scan_query_log
from accesslens.sources.jdbc import decode_arrays, encode_arrays
from accesslens.sources.store import TableStore, staged


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="accesslens-src-")


def test_scan_keeps_rows_and_drops_extra_columns(spark):
    path = os.path.join(_fresh(), "log")
    rows = [
        ("2020-03-14/00:41:00.663", "h", 1, "s", 2, "SELECT a\tb,\nc FROM d.t;", "x"),
        (None, None, None, None, None, None, "y"),
        (None, None, None, None, None, None, "y"),
    ]
    spark.createDataFrame(rows, QUERY_LOG_SCHEMA.simpleString()[:-1] + ",extra:string>").write.parquet(path)
    df = scan_query_log(spark, path)
    assert df.schema == QUERY_LOG_SCHEMA
    got = df.collect()
    assert len(got) == 3
    assert [r["cmd"] for r in got if r["cmd"] is not None] == ["SELECT a\tb,\nc FROM d.t;"]


def test_scan_fails_on_missing_column(spark):
    path = os.path.join(_fresh(), "cat")
    spark.createDataFrame([("h", 1, "d", "t")], "host string, port int, db_name string, tab_name string").write.parquet(path)
    with pytest.raises(SchemaMismatchError, match="col_name"):
        scan_catalog(spark, path)


def test_scan_fails_on_incompatible_type(spark):
    path = os.path.join(_fresh(), "cat")
    spark.createDataFrame(
        [("h", "3306", "d", "t", "c")], "host string, port string, db_name string, tab_name string, col_name string"
    ).write.parquet(path)
    with pytest.raises(SchemaMismatchError, match="port"):
        scan_catalog(spark, path)


def test_scan_widens_small_ints(spark):
    path = os.path.join(_fresh(), "cat")
    spark.createDataFrame(
        [("h", 5432, "d", "t", "c")], "host string, port short, db_name string, tab_name string, col_name string"
    ).write.parquet(path)
    assert scan_catalog(spark, path).schema == CATALOG_SCHEMA


def test_scan_csv_under_declared_schema(spark):
    path = os.path.join(_fresh(), "cat.csv")
    with open(path, "w") as f:
        f.write("host,port,db_name,tab_name,col_name\nh,1433,d,t,c\n")
    df = scan_catalog(spark, path, fmt="csv", header="true")
    assert df.schema == CATALOG_SCHEMA and df.collect()[0]["port"] == 1433


def test_store_overwrite_replaces_and_can_read_itself(spark):
    store = TableStore(spark, _fresh())
    store.overwrite("t", spark.createDataFrame([(1,), (2,), (3,)], "x int"))
    store.overwrite("t", spark.createDataFrame([(9,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [9]
    grown = store.read("t").select((F.col("x") + 1).alias("x")).unionByName(store.read("t"))
    store.overwrite("t", grown)
    assert sorted(r.x for r in store.read("t").collect()) == [9, 10]


def test_store_keeps_the_old_table_when_a_write_fails(spark):
    store = TableStore(spark, _fresh())
    assert not store.exists("t")
    store.overwrite("t", spark.createDataFrame([(1,)], "x int"))
    for _ in range(2):
        with pytest.raises(Exception, match="midway"):
            store.overwrite("t", spark.range(9).select(F.raise_error(F.lit("midway")).cast("int").alias("x")))
        assert [r.x for r in store.read("t").collect()] == [1]


def test_staged_rows_are_deleted_after_use(spark):
    with staged(spark.range(5).toDF("x")) as rows:
        (file, *_) = rows.inputFiles()
        assert rows.count() == 5 and os.path.exists(file.removeprefix("file://"))
    assert not os.path.exists(os.path.dirname(file.removeprefix("file://")))


def test_json_array_round_trip(spark):
    lists = [["a", "b,c", ""], [], None, ['q"uote', "{brace}", "ünï", "a", "a"]]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(lists)], SNAPSHOT_SCHEMA)
    encoded = encode_arrays(df)
    assert dict(encoded.dtypes)["col_name_list"] == "string"
    back = decode_arrays(encoded, SNAPSHOT_SCHEMA).orderBy("node_id").collect()
    assert [r["col_name_list"] for r in back] == lists


def test_zoneless_times_read_as_utc(spark):
    import datetime as dt

    from accesslens.schemas import EVENTS_SCHEMA
    from accesslens.sources.files import scan_stored_events

    path = os.path.join(_fresh(), "events")
    spark.createDataFrame(
        [(dt.datetime(2026, 11, 2, 10, 0, 0, 123000), "n", "c", 1, ["x"])],
        "ts timestamp_ntz, node_id string, orig_h string, orig_p int, col_name_list array<string>",
    ).write.parquet(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = scan_stored_events(spark, path)
        assert df.schema == EVENTS_SCHEMA
        micros = df.select(F.unix_micros("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert micros == int(dt.datetime(2026, 11, 2, 10, 0, 0, 123000, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_job_stores_are_separate(spark, sf001, sf0001):
    a = TableStore.for_inputs(spark, sf001, "catalog_snapshot").root
    b = TableStore.for_inputs(spark, sf001, "access_events").root
    c = TableStore.for_inputs(spark, sf0001, "catalog_snapshot").root
    assert len({a, b, c}) == 3
    assert a == TableStore.for_inputs(spark, sf001, "catalog_snapshot").root


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
@pytest.mark.parametrize("column", ["host", "port"])
def test_one_file_without_a_column_fails_the_read_wherever_it_lies(spark, tmp_path, fmt, column):
    whole = spark.createDataFrame([("h", 1, "d", "t", "c")] * 3, CATALOG_SCHEMA).coalesce(1)
    for lacking in range(3):
        path = str(tmp_path / f"{fmt}-{lacking}")
        for n in range(3):
            (whole.drop(column) if n == lacking else whole).write.format(fmt).mode("append").save(path)
        with pytest.raises(SchemaMismatchError, match=column):
            scan_catalog(spark, path, fmt=fmt)
    whole.write.format(fmt).mode("append").save(str(tmp_path / "good"))
    whole.write.format(fmt).mode("append").save(str(tmp_path / "good"))
    assert scan_catalog(spark, str(tmp_path / "good"), fmt=fmt).count() == 6


def test_columns_of_nulls_are_not_missing(spark, tmp_path):
    rows = spark.createDataFrame([("h", None, None, "t", "c")] * 3, CATALOG_SCHEMA)
    rows.repartition(3).write.parquet(str(tmp_path / "t"))
    assert scan_catalog(spark, str(tmp_path / "t")).count() == 3
