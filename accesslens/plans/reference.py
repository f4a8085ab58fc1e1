"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``<query>.sql`` beside this module states what the job of the same name
returns, written over views named like the input tables (``query_log``,
``column_catalog``, ``stored_events``, ``stored_snapshot``, ``gateway_log``). They
share the views of ``parsed_log.sql``: the parsed log, its events, and the
snapshot. A first line ``-- log: <table or query>`` names another log to parse.
Approximate and sampling jobs, and jobs whose choice among rows is left
open, have no reference SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_LOG = "-- log: "


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "parsed_log")


def with_shared_views(body: str) -> str:
    """A complete DuckDB statement: ``body`` over the shared views of ``parsed_log.sql``."""
    shared = _strip_comments((_HERE / "parsed_log.sql").read_text())
    if body.startswith(_LOG):
        shared = shared.replace("FROM query_log l", f"FROM {body.splitlines()[0].removeprefix(_LOG)} l")
    body = _strip_comments(body).strip().rstrip(";")
    return f"WITH {shared},\n_result AS (\n{body}\n)\nSELECT * FROM _result"


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for job ``name``."""
    return with_shared_views((_HERE / f"{name}.sql").read_text())
