"""Allow and block lists for URLs: the longest matching rule decides.

Rules are ``host/path`` strings. They are kept in a trie over reversed host labels, whose nodes hold a trie over path
segments, so a lookup takes as many steps as a URL has labels and segments, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The default lists: a few shared top-level domains are allowed, some language sections are blocked.
DEFAULT_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleTrie:
    """Finds the longest rule of a host and path: first the longest host, then the longest path."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.hosts: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.translate(str.maketrans(UPPER, LOWER)).split(".")):
                node = node.setdefault(label, {})
            *segments, rest = (slash + path).split("/")
            node = node.setdefault("/", {})
            for segment in segments:
                node = node.setdefault(segment + "/", {})
            ends = node.setdefault("", {})
            if verdict == "block" or rest not in ends:
                ends[rest] = (verdict, rule)

    def path_tries(self, host: str) -> list[dict]:
        """Path tries of the host and its parents, the longest host first."""
        node, found = self.hosts, []
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if "/" in node:
                found.append(node["/"])
        return found[::-1]

    @staticmethod
    def longest_path(trie: dict, path: str) -> tuple[str, str] | None:
        best, at = None, 0
        while trie is not None:
            fits = [rest for rest in trie.get("", ()) if path.startswith(rest, at)]
            if fits:
                best = trie[""][max(fits, key=len)]
            end = path.find("/", at) + 1
            trie = trie.get(path[at:end]) if end else None
            at = end
        return best

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        for trie in self.path_tries(host):
            if (best := self.longest_path(trie, path)) is not None:
                return best
        return None


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str]] = tuple(DEFAULT_RULES), url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path. The longest host wins, then
    the longest path; of two equal rules the blocking one. Rows that no rule fits, null and malformed URLs among them,
    have a null rule and the ``default`` verdict. Columns of ``df`` with these four names are replaced. The trie is
    broadcast: its size is that of the rules the caller passes.
    """
    trie = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("verdict string, rule string")
    def lookup(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.find(h, p) or (None, None) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame(found, columns=["verdict", "rule"], dtype=object)

    address = df[url]
    parsed = df.withColumns({"host": url_host(address), "path": url_path(address)})
    judged = parsed.withColumn("rule", lookup("host", "path"))
    return judged.withColumns({"verdict": F.coalesce("rule.verdict", F.lit(default)), "rule": F.col("rule.rule")})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the default lists on every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
