"""URL allowlists and blocklists, applied through a broadcast trie to avoid a shuffle.

The trie is keyed by host labels in reverse order, followed by path segments. Lookup cost depends on
the number of labels and segments in the URL, not on the number of rules.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from tablesync.llm.batches import batch_udf

ALLOW, BLOCK = "allow", "block"
# Every Python worker holds the trie in memory, at about twenty times the size of the rule text.
MAX_RULE_CHARACTERS = 32 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ROOT_NODE = 0
# The trie edge from a host to its paths. Host labels never contain a slash, so it cannot collide.
_PATH_EDGE = "/"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class RuleTrie:
    """Finds the longest matching rule: most host labels first, then the longest path.

    If an allow rule and a block rule have the same host and path, the block rule takes precedence.
    """

    def __init__(
        self, rules: Iterable[UrlRule], max_characters: int = MAX_RULE_CHARACTERS
    ):
        self._children: dict[tuple[int, str], int] = {}
        # A rule's path may end mid-segment, so its last segment is matched as a prefix.
        self._endings: dict[tuple[int, str], UrlRule] = {}
        self._longest_ending: dict[int, int] = {}
        n_characters = 0
        for rule in rules:
            n_characters += len(rule.host) + len(rule.path) + 1
            if n_characters > max_characters:
                raise ValueError(
                    f"Rules of over {max_characters} characters are not broadcast"
                )
            self._add(rule)

    def match(self, host: str, path: str) -> UrlRule | None:
        segments = path.split("/")
        for host_node in reversed(
            list(self._follow(_ROOT_NODE, reversed(host.split("."))))
        ):
            path_nodes = self._follow(host_node, [_PATH_EDGE, *segments[:-1]])
            for node, segment in reversed(list(zip(path_nodes, segments))):
                for length in range(
                    min(len(segment), self._longest_ending.get(node, -1)), -1, -1
                ):
                    if rule := self._endings.get((node, segment[:length])):
                        return rule
        return None

    def _add(self, rule: UrlRule) -> None:
        if (
            rule.verdict not in (ALLOW, BLOCK)
            or not rule.host
            or _PATH_EDGE in rule.host
        ):
            raise ValueError(
                f"A rule needs a host, and {ALLOW} or {BLOCK} as its verdict: {rule}"
            )
        rule = UrlRule(rule.verdict, rule.host.encode().lower().decode(), rule.path)
        *segments, last_segment = rule.path.split("/")
        node = _ROOT_NODE
        for edge in (*reversed(rule.host.split(".")), _PATH_EDGE, *segments):
            node = self._children.setdefault((node, edge), len(self._children) + 1)
        if rule.verdict == BLOCK or (node, last_segment) not in self._endings:
            self._endings[node, last_segment] = rule
        self._longest_ending[node] = max(
            self._longest_ending.get(node, 0), len(last_segment)
        )

    def _follow(self, node: int, edges: Iterable[str]) -> Iterator[int]:
        """Yield each node reached by following ``edges``, stopping at the first missing edge."""
        for edge in edges:
            if (node := self._children.get((node, edge))) is None:
                return
            yield node


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to a ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: after the host, up to a ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns for each ``url``.

    Existing columns with these names are replaced, and all rows are kept, including duplicates. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path and matches no rule. A port or username is part of the host.
    """
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def match_rules(hosts: pa.Array, paths: pa.Array) -> list[UrlRule | None]:
        return list(map(trie.value.match, hosts.to_pylist(), paths.to_pylist()))

    host = url_host(col("url"))
    path = url_path(col("url"))
    return_type = "struct<verdict: string, host: string, path: string>"
    rule = batch_udf(pages.sparkSession, match_rules, return_type)(host, path)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": concat(rule.host, rule.path),
            "verdict": coalesce(rule.verdict, lit(default)),
        }
    )
