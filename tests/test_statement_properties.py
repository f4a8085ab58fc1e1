"""Statement parsing agrees with a direct model of the text rules on random texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accesslens.functions.statements import malformed_reason, statement_refs

TOKENS = ["SELECT ", " FROM", "FROM ", "FROM", "SELECT", ".", ",", ";", "\n", "\r\n", " ", "\t", "\x00", "a", "b", "ü", "*", "d.t"]


def split_dropping_trailing(text: str, delim: str) -> list[str]:
    """Split on a literal delimiter, dropping trailing empty pieces (no match keeps the text)."""
    if delim not in text:
        return [text]
    pieces = text.split(delim)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def strip_controls(text: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)


def model(cmd):
    """(db, table, columns) or None when a needed piece is missing."""
    if cmd is None:
        return None
    from_pieces = split_dropping_trailing(cmd, "FROM ")
    if len(from_pieces) < 2:
        return None
    target = from_pieces[1]
    parts = split_dropping_trailing(target, ".")
    if len(parts) < 2:
        return None
    head_pieces = split_dropping_trailing(cmd, " FROM")
    if not head_pieces:
        return None
    select_pieces = split_dropping_trailing(head_pieces[0], "SELECT ")
    if len(select_pieces) < 2:
        return None
    # One ';' at the end, or just before a final line break, is removed.
    table = re.sub(r";(?=(\r\n|[\n\r\u0085  ])?\Z)", "", parts[1], count=1)
    columns = [strip_controls(c) for c in split_dropping_trailing(select_pieces[1], ",")]
    return parts[0], table, columns


texts = st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), max_size=14).map("".join))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_model(spark, batch):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(batch)], "i int, cmd string")
    rows = df.select("i", statement_refs("cmd").alias("r"), malformed_reason("cmd").alias("why")).collect()
    for row in rows:
        want = model(batch[row["i"]])
        ref = row["r"]
        if want is None:
            assert ref["malformed"] and row["why"] is not None, batch[row["i"]]
        else:
            got = (ref["db_name"], ref["tab_name"], list(ref["col_name_list"]))
            assert got == want, repr(batch[row["i"]])
            assert row["why"] is None
