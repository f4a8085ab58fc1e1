"""Statement templates agree with a direct Python rendering of the masking rules."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from accesslens.plans import reports

COMMENT = re.compile(r"\A/\*.*?\*/[\x00-\x20]*", re.S)
CONTROLS = re.compile(r"[\x00-\x20]+")


def template(cmd: str) -> str:
    text = COMMENT.sub("", cmd, count=1)
    out, i = [], 0
    # A digit run is replaced unless a letter, digit or underscore touches it.
    for m in re.finditer(r"\d+", text):
        before = text[m.start() - 1] if m.start() > 0 else ""
        after = text[m.end()] if m.end() < len(text) else ""
        if not (before.isalnum() or before == "_" or after.isalnum() or after == "_"):
            out.append(text[i : m.start()] + "?")
            i = m.end()
    out.append(text[i:])
    return CONTROLS.sub(" ", "".join(out)).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_templates_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = pq.read_table(f"{folder}/query_log.parquet", columns=["orig_h", "cmd"]).to_pylist()
    n_rows, clients = Counter(), {}
    for r in rows:
        if r["cmd"] is None:
            continue
        t = template(r["cmd"])
        n_rows[t] += 1
        clients.setdefault(t, set())
        if r["orig_h"] is not None:
            clients[t].add(r["orig_h"])
    got = {r.template: (r.n_rows, r.n_clients) for r in reports.statement_templates(spark, folder).collect()}
    want = {t: (n, len(clients[t])) for t, n in n_rows.items()}
    assert got == want
