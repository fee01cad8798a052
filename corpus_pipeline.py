"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves its input columns, regardless of their names. All stages
process long texts without truncation and return no rows for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.batches import shrink_executor_heaps
from chalkline.llm.decontamination import find_contamination
from chalkline.llm.jaccard_join import drop_near_duplicates
from chalkline.llm.language_id import identify_languages, train_language_filters
from chalkline.llm.line_dedup import dedup_lines
from chalkline.llm.packing import pack_pieces
from chalkline.llm.queries import SEQUENCE_TOKENS, read_table
from chalkline.llm.tokens import tokenize_and_split
from chalkline.operators.joins import lookup_join
from chalkline.operators.key_filters import KeyFilter
from chalkline.sources.scratch import materialize_with_cleanup, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Minimum fraction of a text's n-grams that one language must contain for the text to match it.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    Unlabelled documents are scored like the rest. If there are no labels, any text with a letter
    is kept. Long texts are scored in full, duplicate rows get the same result, and ties between
    languages have no effect. Empty input returns no rows.
    """
    filters = train_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(_pack_document(docs), filters)
    return scored.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words.

    ``n_chars`` is recomputed. Null and empty texts pass through; long texts are not truncated.
    Documents are ordered by id, then by text hash. Duplicate rows count as one document and all
    get the same result. Empty input returns no rows.
    """
    without_text = F.col("document").dropFields("text")
    cleaned = dedup_lines(_pack_document(docs).withColumn("document", without_text))
    document = F.col("document").withField("text", F.col("text"))
    return (
        cleaned.filter((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
        .select(
            document.withField("n_chars", F.length("text").cast("long")).alias(
                "document"
            )
        )
        .select(*(F.col("document")[name].alias(name) for name in docs.columns))
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Line deduplication reduces a near-duplicate to its few unique lines. A document that has lost
    at least half its text is therefore compared by its original text, and dropped if that was a
    duplicate. If its id is null or maps to several source texts, the current text is used instead.

    Duplicate rows collapse to one. Null and empty texts never match and are kept. Long texts are
    not truncated, ties on id are broken by text hash, and empty input returns no rows.
    """
    shrink_executor_heaps(spark)
    restored = _unpack_and_mark_remainders(docs, read_table(spark, sf_dir, "documents"))
    deduplicated = drop_near_duplicates(restored, shingle_words=5, percent=80)
    document = F.col("document").withField("text", F.coalesce("remainder", "text"))
    return deduplicated.select(*(document[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any item from the ``benchmark`` table.

    Null and empty texts are kept, long texts are searched in full, and duplicate rows get the same
    result. Empty input returns no rows.
    """
    shrink_executor_heaps(spark)
    annotated = find_contamination(
        _pack_document(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated.filter(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    A null or empty text becomes a single end token, and duplicate rows are packed separately. Long
    texts are split into chunks without truncation. Empty input returns no rows.
    """
    shrink_executor_heaps(spark)
    return pack_pieces(tokenize_and_split(docs, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def _unpack_and_mark_remainders(docs: DataFrame, source_docs: DataFrame) -> DataFrame:
    """Nest rows in ``document`` and restore the source text where line removal left half or less.

    For restored rows, ``remainder`` holds the shortened text.
    """
    text = F.col("text")
    original_text = F.col("uncut")
    packed = _pack_document(docs).withColumn(
        "document", F.col("document").dropFields("text")
    )
    original_sizes = source_docs.groupBy("doc_id").agg(F.max("n_chars").alias("before"))
    sizes = (
        docs.groupBy("doc_id")
        .agg(F.min("n_chars").alias("now"))
        .join(original_sizes, "doc_id")
    )
    candidate_ids = materialize(
        sizes.filter(F.col("now") <= F.col("before") / 2).select("doc_id")
    )
    # Prefilter so only the few candidate rows are shuffled for the join with their source text.
    is_candidate = F.coalesce(KeyFilter(candidate_ids).passes("doc_id"), F.lit(False))
    unique_text = F.when(F.min("text") == F.max("text"), F.max("text"))
    originals = (
        source_docs.filter(is_candidate)
        .groupBy("doc_id")
        .agg(unique_text.alias("uncut"))
    )
    is_line_subset = (
        F.size(F.array_except(F.split(text, "\n"), F.split(original_text, "\n"))) == 0
    )
    is_remainder = (
        (F.length(text) <= F.length(original_text) / 2) & (text != "") & is_line_subset
    )
    restored = lookup_join(
        packed.filter(is_candidate), originals, "doc_id", "left"
    ).withColumns(
        {
            "text": F.when(is_remainder, original_text).otherwise(text),
            "remainder": F.when(is_remainder, text),
        }
    )
    unchanged = packed.filter(~is_candidate)
    return unchanged.unionByName(
        materialize(restored.drop("uncut")), allowMissingColumns=True
    )
