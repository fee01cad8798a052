"""A persisted n-gram inverted index for substring search on names without a full scan.

Each name is indexed by its n-grams of up to three characters, so queries of any length and script
have a posting list to start from. A search intersects the shortest posting lists of its n-grams,
then verifies the candidates against the actual names. Results are identical to a full scan.

Verification also makes stale postings harmless, so writes of new and changed names are append-only.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import many_to_many_join, lookup_join
from chalkline.operators.key_filters import KeyFilter
from chalkline.operators.ranking import top_k_per_group
from chalkline.operators.spreading import estimate_partition_count
from chalkline.sources.scratch import materialize, scratch_scope
from chalkline.sources.stored import GROUP_ROWS, StoredTable

_NGRAM_SIZE = 3
_NAMES, _POSTINGS, _LIST_SIZES = range(3)
_GROUP_ROWS = 2**14
# An additional posting list is worth reading only if it is not much longer than the shortest.
_MOST_LISTS, _LONGEST_RATIO = 3, 8
_SEARCH = ["kind", "folded"]
_OWNER = ["kind", "id"]
# Rebuild the index once appends exceed this fraction of its names or this number of revisions.
_APPENDED_SHARE, _MOST_REVISIONS = 0.25, 32


class NameIndex:
    """Names, postings and posting list sizes, updated together as partitions of one table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path)

    def write(self, names: DataFrame) -> None:
        """Rebuild the index from rows with ``kind``, ``id`` (unique per kind) and ``name``.

        Sorting by term keeps each posting list in few row groups; very long lists span tasks.
        """
        names = names.select(*_OWNER, "name").dropna()
        table = copy(self._table)
        properties = {GROUP_ROWS: _GROUP_ROWS, "revision": 0, "added": 0}
        with scratch_scope():
            table.rebuild(_build_index_rows(names, revision=0), "part", properties)
        self._table = table

    def update(self, names: DataFrame) -> None:
        """Like ``write``, but incremental: append rows only for new, changed or deleted names."""
        table = copy(self._table)
        if table.properties.get("revision", _MOST_REVISIONS) >= _MOST_REVISIONS:
            self.write(names)
            return
        stored_names = table.read([_NAMES])
        old_names = self._current(stored_names).toDF(*_OWNER, "old")
        joined = names.select(*_OWNER, "name").dropna().join(old_names, _OWNER, "full")
        with scratch_scope():
            changes = materialize(
                joined.filter("name IS DISTINCT FROM old").drop("old")
            )
            if not (count := changes.count()):
                return
            revision = table.properties["revision"] + 1
            added = table.properties["added"] + count
            if added > _APPENDED_SHARE * stored_names.count():
                self.write(names)
                return
            table.properties = table.properties | {"revision": revision, "added": added}
            table.append(_build_index_rows(changes, revision), shuffle=False)
        self._table = table

    def search(self, queries: DataFrame) -> DataFrame:
        """Join each query to every ``id`` and ``name`` of its ``kind`` containing its ``text``.

        Matching is case-insensitive and literal. An empty string matches every name, and null
        matches none. Duplicate queries are evaluated only once.
        """
        normalized = queries.withColumn("folded", F.lower("text"))
        probes = materialize(
            self._shortest_lists(normalized.select(*_SEARCH).dropna().distinct())
        )
        candidates = materialize(
            many_to_many_join(
                self._part(_POSTINGS, probes, "term", "id"), probes, "term"
            )
            .groupBy(*_SEARCH, "lists", "id")
            .count()
            .filter(F.col("count") >= F.col("lists"))
            .select(*_SEARCH, "id")
        )
        names = self._current(
            self._part(_NAMES, candidates, "id", "kind", "name", "revision")
        )
        candidate_names = lookup_join(candidates, names, _OWNER)
        hits = candidate_names.filter(F.lower("name").contains(F.col("folded")))
        return many_to_many_join(hits, normalized, _SEARCH).select(
            *queries.columns, "id", "name"
        )

    def _shortest_lists(self, texts: DataFrame) -> DataFrame:
        """Return the most selective terms to intersect per query, with their count in ``lists``."""
        terms = materialize(
            _explode_ngrams(texts, F.least(F.length("folded"), F.lit(_NGRAM_SIZE)))
        )
        list_sizes = self._part(_LIST_SIZES, terms, "term", "size")
        if self._table.properties["revision"]:
            list_sizes = list_sizes.groupBy("term").agg(F.sum("size").alias("size"))
        term_stats = lookup_join(terms, list_sizes, "term", "left")
        query_window = Window.partitionBy(*_SEARCH)
        return (
            top_k_per_group(
                term_stats.fillna({"size": 0}), _SEARCH, ["size", "term"], _MOST_LISTS
            )
            .withColumn("shortest", F.min("size").over(query_window))
            .filter(F.col("size").between(1, _LONGEST_RATIO * F.col("shortest")))
            .select(*_SEARCH, "term", F.count("*").over(query_window).alias("lists"))
        )

    def _current(self, names: DataFrame) -> DataFrame:
        """Return the latest ``name`` for each kind and id, or null if it was deleted."""
        if not self._table.properties["revision"]:
            return names.select(*_OWNER, "name")
        return names.groupBy(*_OWNER).agg(F.max_by("name", "revision").alias("name"))

    def _part(
        self, partition: int, lookup_keys: DataFrame, key: str, *values: str
    ) -> DataFrame:
        """Read partition rows whose ``key`` is in ``lookup_keys``; may include false positives."""
        key_predicate = KeyFilter(lookup_keys.select(key)).passes(key)
        return self._table.read([partition]).filter(key_predicate).select(key, *values)


def _build_index_rows(names: DataFrame, revision: int) -> DataFrame:
    """Build the rows of all three index partitions for ``names``, sorted in storage order."""
    terms = _explode_ngrams(
        names.dropna().withColumn("folded", F.lower("name")), F.lit(0)
    )
    postings = materialize(terms.select("term", "id"))
    partitions = {
        _NAMES: names.withColumn("revision", F.lit(revision)),
        _POSTINGS: postings,
        _LIST_SIZES: materialize(
            postings.groupBy("term").agg(F.count("*").alias("size"))
        ),
    }
    rows = union_by_name(
        df.withColumn("part", F.lit(part)) for part, df in partitions.items()
    )
    order = ["part", "term", "id"]
    tasks = estimate_partition_count(postings, weight=6)
    shuffled = (
        rows.repartitionByRange(tasks, *order)
        if tasks
        else rows.repartitionByRange(*order)
    )
    return shuffled.sortWithinPartitions(*order)


def _explode_ngrams(rows: DataFrame, min_width: Column) -> DataFrame:
    """Emit a row per distinct n-gram of ``folded``, from ``min_width`` up, hashed as ``term``."""
    chars = F.col("letters")

    def hash_ngrams(width: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.when(width > 0, F.size(chars) - width + 1).otherwise(1)
        )
        return F.transform(
            starts, lambda start: F.xxhash64("kind", F.slice(chars, start, width))
        )

    sizes = F.sequence(min_width, F.least(F.length("folded"), F.lit(_NGRAM_SIZE)))
    return (
        rows.withColumn("letters", F.split("folded", ""))
        .withColumn(
            "term",
            F.explode(F.array_distinct(F.flatten(F.transform(sizes, hash_ngrams)))),
        )
        .drop("letters")
    )
