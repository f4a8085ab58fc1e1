"""Statement text rules, traced case by case."""

import pytest
from pyspark.sql import functions as F

from accesslens.functions.statements import malformed_reason, statement_refs

# (cmd, expected (db_name, tab_name, col_name_list) or None when malformed)
CASES = [
    ("SELECT a, b FROM d.t;", ("d", "t", ["a", "b"])),
    ("SELECT a FROM d.t", ("d", "t", ["a"])),
    ("SELECT * FROM d.t;", ("d", "t", ["*"])),
    ("SELECT b, a, b FROM d.t;", ("d", "t", ["b", "a", "b"])),
    ("SELECT DISTINCT a FROM d.t;", ("d", "t", ["DISTINCT a"])),
    ("SELECT f(a, b) AS x FROM d.t;", ("d", "t", ["f(a", "b) AS x"])),
    ("SELECT a,\tb FROM d.t;", ("d", "t", ["a", "b"])),
    ("SELECT a,,b FROM d.t;", ("d", "t", ["a", "", "b"])),
    ("SELECT a,b, FROM d.t;", ("d", "t", ["a", "b"])),
    ("SELECT a,  FROM d.t;", ("d", "t", ["a", ""])),
    ("SELECT , FROM d.t;", ("d", "t", [])),
    ("SELECT SELECT a FROM d.t;", ("d", "t", [""])),
    ("SELECT a\nFROM d.t;", ("d", "t", ["a\nFROM d.t;"])),
    ("SELECT a FROM d.t WHERE x = 1;", ("d", "t WHERE x = 1", ["a"])),
    ("SELECT a FROM d.t WHERE x > 1.5;", ("d", "t WHERE x > 1", ["a"])),
    ("SELECT a FROM d.t JOIN e.u ON 1=1;", ("d", "t JOIN e", ["a"])),
    ("SELECT a FROM c.d.t;", ("c", "d", ["a"])),
    ("SELECT a FROM d..t;", ("d", "", ["a"])),
    ("SELECT a FROM  d.t;", (" d", "t", ["a"])),
    ("SELECT a FROM d.t;;", ("d", "t;", ["a"])),
    ("SELECT a FROM d.t; ", ("d", "t; ", ["a"])),
    ("SELECT a FROM d.t;\n", ("d", "t\n", ["a"])),
    ("INSERT INTO x.y SELECT a FROM d.t;", ("d", "t", ["a"])),
    ("SELECT a, , FROM d.t;", ("d", "t", ["a", ""])),
    ("SELECT ,, FROM d.t;", ("d", "t", [])),
    ("SELECT   FROM d.t;", ("d", "t", [""])),
    ("SELECT a FROM d.t.", ("d", "t", ["a"])),
    ("SELECT a FROM t;", None),
    ("SELECT a FROM d.", None),
    ("SELECT  FROM d.t;", None),
    ("SELECT 1;", None),
    ("select a from d.t;", None),
    ("DELETE FROM d.t;", None),
    ("SELECT a FROM (SELECT b FROM d.t) x;", None),
    ("SELECT a FROM ", None),
    ("SELECT a FROM FROM ", None),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(CASES)], "i int, cmd string")
    rows = df.select("i", statement_refs("cmd").alias("r"), malformed_reason("cmd").alias("why")).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_statement_case(parsed, i):
    cmd, expected = CASES[i]
    row = parsed[i]
    ref = row["r"]
    if expected is None:
        assert ref["malformed"] is True
        assert (ref["db_name"], ref["tab_name"], ref["col_name_list"]) == (None, None, None)
        assert row["why"] is not None
    else:
        assert ref["malformed"] is False
        assert (ref["db_name"], ref["tab_name"], list(ref["col_name_list"])) == expected
        assert row["why"] is None


def test_reasons(spark):
    df = spark.createDataFrame(
        [(None,), ("SELECT 1;",), ("SELECT a FROM ",), ("SELECT a FROM t;",), ("SELECT  FROM d.t;",)],
        "cmd string",
    )
    got = [r[0] for r in df.select(malformed_reason("cmd")).collect()]
    assert got == ["null_cmd", "no_target", "no_target", "no_table", "no_select_list"]


def test_fail_mode_raises_with_statement(spark):
    df = spark.createDataFrame([("SELECT a FROM d.t;",), ("select x from y.z;",)], "cmd string")
    with pytest.raises(Exception, match="select x from y.z"):
        df.select(statement_refs("cmd", on_error="fail").alias("r")).collect()


def test_parse_has_no_python(spark):
    df = spark.createDataFrame([("SELECT a FROM d.t;",)], "cmd string")
    plan = df.select(statement_refs("cmd").alias("r"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
