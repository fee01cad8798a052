"""URL allowlist and blocklist filtering, using longest-match lookups in a trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import SharedBroadcast, text_or_empty, with_computed_columns
from chalkline.operators.joins import many_to_many_join, lookup_join

ALLOW, BLOCK = "allow", "block"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A rule matching ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return F.translate(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER, _LOWER)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame | Iterable[Rule],
    default: str = ALLOW,
    *,
    url_column: str = "url",
    trie_bytes: int = 2**22,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict``.

    ``rules`` has the fields of ``Rule``. The ``rule`` column is the rule's host followed by its
    path. Ties on length go to the longer host, then to ``block``. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Rule sets of up to ``trie_bytes`` are broadcast as a trie;
    larger ones are joined to the URLs instead, with the same result.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Ports and
    usernames are part of the host. Rules without a verdict or host are ignored, and a null rule
    path matches every path. Rows are evaluated independently. The four output columns overwrite any
    of the same name; other columns pass through. Long URLs are not truncated, and empty input
    produces empty output.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rule_structs = [
            F.struct(*(F.lit(value).cast("string") for value in rule)) for rule in rules
        ]
        rules_schema = "array<struct<verdict:string,host:string,path:string>>"
        rules = spark.range(1, numPartitions=1).select(
            F.inline(F.array(*rule_structs).cast(rules_schema))
        )
    rules = (
        rules.select(
            "verdict", F.translate("host", _UPPER, _LOWER), text_or_empty("path")
        )
        .toDF(*Rule._fields)
        .filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .filter((F.col("path") == "") | F.col("path").startswith("/"))
    )
    url = text_or_empty(url_column)
    parsed = pages.withColumns(
        {
            "host": url_host(url),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    (total_rule_bytes,) = rules.agg(
        F.sum(F.octet_length(F.concat("host", "path")))
    ).first()
    if (total_rule_bytes or 0) > trie_bytes:
        return _apply_rules_by_join(parsed, rules, default)

    trie = SharedBroadcast(spark, RuleTrie(Rule(*row) for row in rules.collect()))

    def match_rules(addresses: list[bytes]) -> Iterator[tuple]:
        for address in addresses:
            rule = trie.value.longest(address.decode(errors="replace"))
            yield (rule.host + rule.path, rule.verdict) if rule else (None, default)

    return with_computed_columns(
        parsed, "rule string, verdict string", match_rules, F.concat("host", "path")
    )


class RuleTrie:
    """A trie of rules, keyed by host labels from right to left and then by whole path segments.

    A rule may end mid-segment, so each node indexes its rules by that trailing partial segment and
    records the lengths of those segments for prefix lookups.
    """

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], Rule] = {}
        self._piece_lengths: dict[int, tuple[int, ...]] = {}
        for rule in sorted(rules, key=_precedence):
            *segments, partial_segment = _split_path(rule.path)
            node = 0
            for edge in [*reversed(rule.host.split(".")), *segments]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            self._rules[node, partial_segment] = rule
            self._piece_lengths[node] = tuple(
                {*self._piece_lengths.get(node, ()), len(partial_segment)}
            )

    def longest(self, address: str) -> Rule | None:
        """Return the highest-precedence rule matching ``address`` (host plus path), if any."""
        return max(self._fitting(address), key=_precedence, default=None)

    def _fitting(self, address: str) -> Iterator[Rule]:
        host, slash, rest = address.partition("/")
        segments = _split_path(slash + rest)
        domain_node = 0
        for label in reversed(host.split(".")):
            if (
                node := (domain_node := self._children.get((domain_node, label)))
            ) is None:
                return
            for segment in segments:
                for length in self._piece_lengths.get(node, ()):
                    if rule := self._rules.get((node, segment[:length])):
                        yield rule
                if not segment.endswith("/") or not (
                    node := self._children.get((node, segment))
                ):
                    break


def _split_path(path: str) -> list[str]:
    """Split the path after each slash. The last segment has no slash and may be empty."""
    *directories, last = path.split("/")
    return [*(f"{segment}/" for segment in directories), last]


def _precedence(rule: Rule) -> tuple:
    return len(rule.host) + len(rule.path), len(rule.host), rule.verdict == BLOCK


def _apply_rules_by_join(
    parsed: DataFrame, rules: DataFrame, default: str
) -> DataFrame:
    """Match rules with a join, exploding each distinct address into the trie nodes on its path."""
    labels = F.split("host", r"\.")
    segments = F.split("path", "/")

    def build_prefix_key(depth: Column) -> Column:
        return F.concat(
            depth.cast("string"), F.array_join(F.slice(segments, 1, depth), "/")
        )

    domains = F.transform(
        labels,
        lambda _, idx: F.array_join(F.slice(labels, idx + 1, F.size(labels)), "."),
    )
    address_keys = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
        .withColumn(
            "folder",
            F.explode(F.transform(segments, lambda _, depth: build_prefix_key(depth))),
        )
    )
    rule = F.concat("host", "path")
    keyed_rules = rules.select(
        F.col("host").alias("domain"),
        build_prefix_key(F.size(segments) - 1).alias("folder"),
        F.col("path").alias("start"),
        F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule")).alias(
            "entry"
        ),
    )
    best_matches = (
        many_to_many_join(address_keys, keyed_rules, ["domain", "folder"])
        .filter(F.startswith("path", "start"))
        .groupBy("host", "path")
        .agg(F.max("entry").alias("entry"))
    )
    output_row = (
        F.col("row")
        .withField("rule", F.col("entry.rule"))
        .withField("verdict", F.coalesce("entry.verdict", F.lit(default)))
    )
    keyed_pages = parsed.select("host", "path", F.struct("*").alias("row"))
    return (
        lookup_join(keyed_pages, best_matches, ["host", "path"], "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )
