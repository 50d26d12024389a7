"""URL allow and block lists in a trie over host labels and path segments.

Rules are keyed by their reversed host labels (``org``, ``example``, ``www``)
followed by their path segments, so one walk from the root visits every rule
that could fit a URL, general ones first. The deepest fitting rule wins, which
is the longest one. Within a path segment only the lengths at which a rule ends
are tried, so very long addresses cost no more than reading them. The trie is broadcast:
it is built from the rule list that the caller holds in memory, and ``MAX_BYTES`` bounds
what it takes in each worker.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BYTES = 256 << 20
ALLOW, BLOCK = "allow", "block"
_ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


class Rule(NamedTuple):
    """A verdict for a host with its subdomains and all paths with a prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


# Language sections: the .net hosts only in English, no German on example.com.
DEFAULT_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


@dataclass(slots=True)
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    # Rules that end inside a segment, by the start of that segment.
    ends: dict[str, Rule] = field(default_factory=dict)
    # Lengths of those starts, longest first.
    sizes: list[int] = field(default_factory=list)


# A node with one entry in each of its tables; entries beyond that belong to other nodes or rules.
_NODE_BYTES = sys.getsizeof(_Node()) + 2 * sys.getsizeof({"": None}) + sys.getsizeof([0])


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "#?":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


class UrlTrie:
    """Finds the longest rule that fits a host and path."""

    def __init__(self, rules: Iterable[Rule]):
        self.root, self.bytes = _Node(), _NODE_BYTES
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK):
                raise ValueError(f"unknown verdict {rule.verdict!r}")
            node = self.root
            for label in reversed(rule.host.translate(_ASCII_LOWER).split(".")):
                node = self._child(node, label)
            if node.paths is None:
                node.paths = _Node()
                self.bytes += _NODE_BYTES
            node = node.paths
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = self._child(node, segment)
            if len(last) not in node.sizes:
                node.sizes = sorted([*node.sizes, len(last)], reverse=True)
            # Of two rules for the same place the blocking one holds.
            if last not in node.ends or rule.verdict == BLOCK:
                node.ends[last] = rule
                self.bytes += 2 * sys.getsizeof(rule) + sum(map(sys.getsizeof, (*rule, last)))
            if self.bytes > MAX_BYTES:
                raise ValueError(f"the rules take more than {MAX_BYTES} bytes in every worker")

    def _child(self, node: _Node, label: str) -> _Node:
        if label not in node.children:
            node.children[label] = _Node()
            self.bytes += _NODE_BYTES + sys.getsizeof(label)
        return node.children[label]

    def find(self, host: str, path: str) -> Rule | None:
        """The rule with the longest host, and of those the longest path."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths:
                best = self._longest_path(node.paths, path) or best
        return best

    @staticmethod
    def _longest_path(node: _Node, path: str) -> Rule | None:
        best = None
        for segment in path.split("/"):
            for size in node.sizes:
                if size <= len(segment) and segment[:size] in node.ends:
                    best = node.ends[segment[:size]]
                    break
            node = node.children.get(segment)
            if node is None:
                break
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = DEFAULT_RULES,
               default: str = ALLOW) -> DataFrame:
    """Add host, path, rule and verdict to every row with a url.

    ``rule`` is the winning rule's host and path, NULL when none fits; then the
    verdict is ``default``. URLs that are NULL or have no ``://`` have an empty
    host and path and fit no rule. Every row stays, repeated ones too; columns
    already named host, path, rule or verdict are replaced.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judged(urls: pa.Array) -> pa.Array:
        find, rows = trie.value.find, []
        for url in urls.to_pylist():
            host, path = split_url(url)
            rule = find(host, path)
            rows.append((host, path, rule and rule.name, rule.verdict if rule else default))
        columns = list(zip(*rows)) or [()] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns],
                                          ["host", "path", "rule", "verdict"])

    own = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c not in own]
    return pages.select(*kept, judged("url").alias("_judged")).select(*kept, "_judged.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages.select("page_id", "url")).drop("url")
