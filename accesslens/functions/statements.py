"""Statement references: which database, table and columns a logged SQL text reads.

The rules are plain, case-sensitive text splitting with no SQL grammar:

* target = piece 1 of the text split on ``"FROM "``;
* db_name, tab_name = pieces 0 and 1 of the target split on ``"."``, the table
  less one ``;`` that ends it (or precedes a final line break);
* items = piece 1 of (piece 0 of the text split on ``" FROM"``) split on ``"SELECT "``;
* col_name_list = items split on ``","``, each piece stripped of U+0000..U+0020.

Splitting drops trailing empty pieces and keeps leading ones, and pieces count
from 0, so piece 1 exists only when the delimiter occurs and some piece after
it is non-empty. A NULL text or a missing piece makes the statement malformed.

Everything is a built-in expression, so parsing runs in whole-stage codegen with
no Python. The splits over the whole text are plain string searches (linear,
no regex); regular expressions only touch the short select list and table
name. Every intermediate value is computed unconditionally and the result is
masked once at the end, so Spark's subexpression elimination evaluates each
search once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_CTRL = r"[\x00-\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class _Piece:
    """Piece 1 of a text split on a literal delimiter: its value and whether it exists."""

    value: Column
    exists: Column


def _piece_one(text: Column, delim: str) -> _Piece:
    pos = F.instr(text, delim)
    rest = F.substr(text, pos + F.lit(len(delim)))
    exists = (pos > 0) & (F.replace(rest, F.lit(delim), F.lit("")) != F.lit(""))
    return _Piece(F.substring_index(rest, delim, 1), exists)


@dataclass(frozen=True)
class _Parts:
    target: _Piece
    db: Column
    tab: _Piece
    items: _Piece


def _parts(cmd: Column) -> _Parts:
    target = _piece_one(cmd, "FROM ")
    tab = _piece_one(target.value, ".")
    items = _piece_one(F.substring_index(cmd, " FROM", 1), "SELECT ")
    return _Parts(target, F.substring_index(target.value, ".", 1), tab, items)


def _ok(cmd: Column, p: _Parts) -> Column:
    return F.coalesce(cmd.isNotNull() & p.target.exists & p.tab.exists & p.items.exists, F.lit(False))


def _split_items(items: Column) -> Column:
    stripped = F.regexp_replace(
        F.regexp_replace(items, r",+\z", ""), rf"\A{_CTRL}+|{_CTRL}+\z", ""
    )
    return F.when(items.rlike(r"\A,+\z"), F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"{_CTRL}*,{_CTRL}*")
    )


def _tab_name(tab: Column) -> Column:
    # Java-style '$' also matches before a final line break, so 't;\n' gives 't\n'.
    return F.regexp_replace(tab, ";$", "")


def table_ref(cmd) -> Column:
    """Struct ``(db_name, tab_name)`` read by the statement; fields NULL when malformed."""
    cmd = _col(cmd)
    p = _parts(cmd)
    ok = _ok(cmd, p)
    return F.struct(F.when(ok, p.db).alias("db_name"), F.when(ok, _tab_name(p.tab.value)).alias("tab_name"))


def column_refs(cmd) -> Column:
    """Select list of the statement in order, repeats kept; NULL when malformed."""
    cmd = _col(cmd)
    p = _parts(cmd)
    return F.when(_ok(cmd, p), _split_items(p.items.value))


def malformed(cmd) -> Column:
    """True when the statement cannot be read (never NULL)."""
    cmd = _col(cmd)
    return ~_ok(cmd, _parts(cmd))


def malformed_reason(cmd) -> Column:
    """Why the statement cannot be read, or NULL when it can.

    'null_cmd', 'no_target' (no piece after 'FROM '), 'no_table' (no '.'-piece 1
    in the target) or 'no_select_list' (no piece after 'SELECT ').
    """
    cmd = _col(cmd)
    p = _parts(cmd)
    return (
        F.when(cmd.isNull(), F.lit("null_cmd"))
        .when(~p.target.exists, F.lit("no_target"))
        .when(~p.tab.exists, F.lit("no_table"))
        .when(~p.items.exists, F.lit("no_select_list"))
    )


def statement_refs(cmd, on_error: str = "null") -> Column:
    """Struct ``(db_name, tab_name, col_name_list, malformed)`` for a statement.

    ``on_error="null"`` keeps malformed statements with NULL fields;
    ``on_error="fail"`` raises an error that shows the statement, failing the job.
    """
    cmd = _col(cmd)
    p = _parts(cmd)
    ok = _ok(cmd, p)
    value = F.struct(
        F.when(ok, p.db).alias("db_name"),
        F.when(ok, _tab_name(p.tab.value)).alias("tab_name"),
        F.when(ok, _split_items(p.items.value)).alias("col_name_list"),
        (~ok).alias("malformed"),
    )
    if on_error == "null":
        return value
    if on_error == "fail":
        message = F.concat(F.lit("malformed statement: "), F.coalesce(cmd, F.lit("NULL")))
        return F.when(ok, value).otherwise(F.raise_error(message))
    raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
