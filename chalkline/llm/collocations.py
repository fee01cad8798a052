"""Collocation mining based on n-gram counts from a weighted de Bruijn graph.

Spark shuffles the graph's edges into buckets. Each bucket sums its edge weights to count the
longest n-grams, uses the flow through its nodes to count the (n-1)-grams, and then compacts its
non-branching paths. The compacted paths replace the corpus as input to the graph two orders lower,
and this repeats down to unigrams. Shorter n-grams are never counted from the raw text, and most
rare n-grams are pruned within their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import (
    Batches,
    SharedBroadcast,
    to_utf8_bytes,
    map_batches,
    text_or_empty,
)
from chalkline.llm.de_bruijn import EdgePartitioner, DeBruijnGraph, Paths, as_paths
from chalkline.llm.words import HashedWords, count_words
from chalkline.operators.frames import union_by_name
from chalkline.operators.joins import lookup_join
from chalkline.operators.ranking import top_k_per_group
from chalkline.sources.scratch import materialize_with_cleanup, materialize

_BYTES_PER_WORD = 32
_BUCKETED_PATHS_SCHEMA = "lang string, bucket long, weight long, text binary"
_GRAPH_SCHEMA = "lang string, weight long, text binary, phrase binary, n_words int"


def mine_collocations(
    docs: DataFrame,
    longest: int = 5,
    least_count: int = 100,
    top: int | None = 2000,
    *,
    covered_percent: int = 100,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Return each language's ``top`` phrases of 2 to ``longest`` words by association score.

    Counts come from ``count_phrases``. Each phrase with a count ``a`` of at least ``least_count``
    is split in two at every word boundary. A split's exact ``score`` is
    floor(1000 * a * n / (l * r)), where ``l`` and ``r`` are the counts of the two parts and ``n``
    is the language's total word count. The lowest-scoring split is used, with ties going to the
    first. A phrase is excluded if a longer phrase containing it also reaches ``least_count`` and
    has at least ``covered_percent`` percent of its count.

    ``rank`` starts at 1 and orders by score and count, both descending, then by the phrase's UTF-8
    bytes. If ``top`` is None, all phrases are returned unranked. Nulls, empty and long texts,
    duplicate rows and other columns are handled as in ``count_phrases``. Empty input yields no rows.
    """
    phrase_counts = count_phrases(
        docs, longest, least_count, lang_column=lang_column, text_column=text_column
    )
    words = F.split("phrase", " ")
    n_words = F.col("n_words")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    # A phrase is never more frequent than its subphrases, so one-word extensions are enough to check.
    max_extension_counts = (
        phrase_counts.filter(n_words > 2)
        .withColumn(
            "phrase",
            F.explode(
                F.array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
            ),
        )
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("covered"))
    )
    split_pos = F.col("cut")
    splits = (
        phrase_counts.filter(n_words > 1)
        .join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(
            F.coalesce(
                100 * F.col("covered") < covered_percent * F.col("count"), F.lit(True)
            )
        )
        .withColumnRenamed("count", "a")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
        .withColumns(
            {
                "l_part": slice_phrase(1, split_pos),
                "r_part": slice_phrase(split_pos + 1, n_words - split_pos),
            }
        )
    )
    for side in "lr":
        part_counts = phrase_counts.select("lang", "phrase", "count").toDF(
            "lang", f"{side}_part", side
        )
        splits = lookup_join(
            splits, part_counts, ["lang", f"{side}_part"], derived=True
        )

    a, n, left, right = (F.col(name).cast("decimal(17)") for name in "anlr")
    score = F.call_function("div", a * n * 1000, left * right).alias("score")
    scored = (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score, "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )
    if top is None:
        return scored
    ranked = top_k_per_group(
        scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top
    )
    return ranked.select(
        "lang", F.col("place").cast("long").alias("rank"), *scored.columns[1:]
    )


def count_phrases(
    docs: DataFrame,
    longest: int = 5,
    least_count: int = 100,
    *,
    lang_column: str = "lang",
    text_column: str = "text",
    bucket_words: int = 2**18,
) -> DataFrame:
    """Count each ``phrase`` of 1 to ``longest`` words seen ``least_count`` or more times per ``lang``.

    A-Z are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and segments
    into words on spaces and tabs. ``count`` is the number of occurrences within segments, including
    overlapping ones. ``n_words`` is the phrase length and ``n`` is the language's total word count.
    Each bucket holds about ``bucket_words`` words and compares phrases by 64-bit hash.

    A null language becomes ``und``. Null and empty texts have no words, and long texts are not
    truncated. Duplicate rows are all counted, other columns are ignored, and empty input yields no
    rows.
    """
    if longest < 2 or least_count < 1:
        raise ValueError("longest must be at least 2, and least_count at least 1")
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(lang, F.lit(1), text_or_empty(text_column)).toDF(
        "lang", "weight", "text"
    )

    def compute_counts() -> DataFrame:
        word_counts = count_words(texts, _split_segment_words)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(ceil(word_counts.sum() / bucket_words), 2 * num_partitions)
        partitioner = SharedBroadcast(spark, EdgePartitioner(word_counts, num_buckets))
        paths, graphs = texts, []
        for order in range(longest, 1, -2):
            bucketed = _bucket_paths(paths, partitioner, order, is_raw=not graphs)
            graphs.append(
                materialize(
                    _build_compacted_graph(
                        bucketed, partitioner, order, least_count, bucket_words
                    )
                )
            )
            paths = graphs[-1].select("lang", "weight", "text").dropna()
        partitioner.release()

        partial_counts = union_by_name(graphs).dropna(subset="n_words")
        totals = (
            partial_counts.filter("n_words = 1")
            .groupBy("lang")
            .agg(F.sum("weight").alias("n"))
        )
        frequent = (
            partial_counts.groupBy(
                "lang", F.col("phrase").cast("string").alias("phrase"), "n_words"
            )
            .agg(F.sum("weight").alias("count"))
            .filter(F.col("count") >= least_count)
        )
        return lookup_join(frequent, materialize(totals), "lang", derived=True)

    return materialize_with_cleanup(spark, compute_counts)


def _split_segment_words(texts: list[bytes]) -> HashedWords:
    return Paths(list(map(as_paths, texts)), np.ones(len(texts))).words


def _bucket_paths(
    paths: DataFrame, buckets: SharedBroadcast, order: int, is_raw: bool
) -> DataFrame:
    """Split paths, or raw text segments, into runs of edges that share a ``bucket``."""

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            for lang in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                texts = to_utf8_bytes(rows["text"])
                lang_paths = Paths(
                    list(map(as_paths, texts)) if is_raw else texts, rows["weight"]
                )
                bucket, weight, text = buckets.value.deal(lang_paths, order)
                langs = pa.repeat(lang, len(text))
                yield pa.record_batch(
                    dict(lang=langs, bucket=bucket, weight=weight, text=text)
                )

    return map_batches(paths, assign_buckets, _BUCKETED_PATHS_SCHEMA)


def _build_compacted_graph(
    bucketed: DataFrame,
    buckets: SharedBroadcast,
    order: int,
    least_count: int,
    bucket_words: int,
) -> DataFrame:
    """Return rows of compacted paths (``text``) and rows of partial counts (``phrase``)."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        weights = []
        max_buffer_bytes = bucket_words * _BYTES_PER_WORD
        for batch in batches:
            # Compact incrementally so that a passage sent by every task does not accumulate in memory.
            if sum(map(len, texts)) > max_buffer_bytes:
                compacted = DeBruijnGraph(Paths(texts, weights), order).compacted(order)
                weights, texts = (column.tolist() for column in compacted)
                max_buffer_bytes = max(max_buffer_bytes, 2 * sum(map(len, texts)))
            lang = batch["lang"][0]
            texts += to_utf8_bytes(batch["text"])
            weights += batch["weight"].to_pylist()
        yield from _summarize_bucket(
            lang,
            DeBruijnGraph(Paths(texts, weights), order),
            buckets.value,
            least_count,
        )

    return bucketed.groupBy("lang", "bucket").applyInArrow(
        process_bucket, _GRAPH_SCHEMA
    )


def _summarize_bucket(
    lang: pa.Scalar, graph: DeBruijnGraph, buckets: EdgePartitioner, least_count: int
) -> Batches:
    """Yield one bucket's phrase counts and compacted paths.

    A count below ``least_count`` may only be pruned if it is complete within this bucket.
    """

    def make_batch(
        weight: np.ndarray, n_words: int | None, **text_columns: pa.Array
    ) -> pa.RecordBatch:
        num_rows = len(weight)
        nulls = pa.nulls(len(weight), pa.binary())
        columns = dict(
            lang=pa.repeat(lang, num_rows), weight=weight, text=nulls, phrase=nulls
        )
        phrase_lengths = pa.repeat(pa.scalar(n_words, pa.int32()), num_rows)
        return pa.record_batch({**columns, **text_columns, "n_words": phrase_lengths})

    paths, order = graph.paths, graph.order
    for width in (order, order - 1, order - 2) if order == 3 else (order, order - 1):
        ngrams = graph.flows(width)
        # Keep all unigrams, since their counts also give the language's total word count.
        keep_mask = ngrams.weights >= (least_count if width > 1 else 1)
        if width == order - 1:
            keep_mask |= buckets.anchors(paths, ngrams)[1]
        ngrams = ngrams.take(keep_mask)
        yield make_batch(ngrams.weights, width, phrase=paths.phrases(ngrams))
    if order > 3:
        weights, texts = graph.compacted(order - 2)
        yield make_batch(weights, None, text=texts)
