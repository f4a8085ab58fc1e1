"""Allow and block rules for urls, held in a trie.

The trie's first levels are a host's labels from the last to the first, then
the path's segments. Every rule that fits a url lies on the url's way through
the trie, so one walk finds the longest. Tries are broadcast; a rule set too
large for one worker is cut into several, applied in turn, and the longest of
their answers wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Characters of rules in one trie; a trie takes a few dozen bytes for each.
TRIE_CHARACTERS = 4_000_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` for urls of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    #: Rules whose path ends in or at the start of the next segment, by that ending.
    rules: dict[str, Rule] = field(default_factory=dict)


class UrlTrie:
    """Finds the longest rule that fits a url: the longest host and path together.

    Of two as long, the one with the longer host wins; of rules for one host
    and path, the last given.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.hosts = _Node()
        self.paths: dict[int, _Node] = {}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.translate(_TO_LOWER).split(".")):
                node = node.children.setdefault(label, _Node())
            node = self.paths.setdefault(id(node), _Node())
            *segments, ending = rule.path.split("/")
            for segment in segments:
                node = node.children.setdefault(segment, _Node())
            node.rules[ending] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        best, node = None, self.hosts
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if id(node) in self.paths:
                found = self._along(self.paths[id(node)], segments)
                if found and (best is None or len(found.name) >= len(best.name)):
                    best = found
        return best

    @staticmethod
    def _along(node: _Node, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            if node.rules:
                for size in range(min(len(segment), max(map(len, node.rules))), -1, -1):
                    if segment[:size] in node.rules:
                        best = node.rules[segment[:size]]
                        break
            node = node.children.get(segment)
            if node is None:
                break
        return best


_TO_LOWER = str.maketrans(UPPER, UPPER.lower())


def url_parts(pages: DataFrame) -> DataFrame:
    """``page_id, host, path`` of every url.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; the path from there to ``?``, ``#`` or the end.
    Both are empty for a null url and one without ``://``.
    """
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    pages = pages.select("page_id", rest.alias("rest"))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    return pages.select(
        "page_id",
        F.translate(host, UPPER, UPPER.lower()).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each url, and its verdict.

    Returns ``page_id, host, path, rule, verdict``, one row per input row.
    ``rule`` is the rule's host and path, null if none fits; the verdict is
    then ``otherwise``. Repeated rows and null ids stay as they are.
    """
    spark = pages.sparkSession
    judged = url_parts(pages)
    parts = _parts(rules) or [[]]
    found = []
    for n, part in enumerate(parts):
        shared = spark.sparkContext.broadcast(part)
        name = f"_rule_{n}"
        found.append(name)
        judged = judged.mapInArrow(_judge(shared, name), f"{_schema(judged)}, {name} struct<rule:string,verdict:string,size:int,host_size:int>")
    best = F.array_max(F.array(*(
        F.struct(F.col(n)["size"].alias("s"), F.col(n)["host_size"].alias("h"), F.lit(i).alias("i"),
                 F.col(n)["rule"].alias("rule"), F.col(n)["verdict"].alias("verdict"))
        for i, n in enumerate(found)
    )))
    return judged.select(
        "page_id", "host", "path", best["rule"].alias("rule"),
        F.coalesce(best["verdict"], F.lit(otherwise)).alias("verdict"),
    )


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _parts(rules: list[Rule]) -> list[list[Rule]]:
    """The rules in order, cut so that each part's trie fits a worker."""
    parts, size = [], TRIE_CHARACTERS + 1
    for rule in rules:
        size += len(rule.name)
        if size > TRIE_CHARACTERS:
            parts.append([])
            size = len(rule.name)
        parts[-1].append(rule)
    return parts


def _judge(shared, name: str):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = UrlTrie(shared.value)
        kind = pa.struct([("rule", pa.string()), ("verdict", pa.string()), ("size", pa.int32()), ("host_size", pa.int32())])
        for batch in batches:
            rules = map(trie.longest, batch.column("host").to_pylist(), batch.column("path").to_pylist())
            rows = [r and {"rule": r.name, "verdict": r.verdict, "size": len(r.name), "host_size": len(r.host)} for r in rules]
            yield batch.append_column(name, pa.array(rows, kind))

    return judge
