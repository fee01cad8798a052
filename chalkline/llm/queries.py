"""Jobs that run each operator on its full table, with the settings used to build the corpus.

``source`` is a directory containing ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as
``<table>.parquet``. These jobs summarize the operators' results; call the operators directly for
the token ids, spans and remaining bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.collocations import mine_collocations
from chalkline.llm.decontamination import find_contamination
from chalkline.llm.embedding_dedup import link_similar_vectors
from chalkline.llm.html_extraction import extract_main_text
from chalkline.llm.jaccard_join import jaccard_join
from chalkline.llm.language_id import identify_languages, train_language_filters
from chalkline.llm.license_scan import LICENSE_NAMES, scan_licenses
from chalkline.llm.line_dedup import dedup_lines
from chalkline.llm.packing import pack_pieces
from chalkline.llm.substring_dedup import remove_repeated_substrings
from chalkline.llm.tokens import tokenize_and_split
from chalkline.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

SEQUENCE_TOKENS = 1024
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def packed_documents(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    docs = read_table(spark, source, "documents")
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS, tokenizer=tokenizer)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents with at least 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, source, "documents")
    return jaccard_join(docs, shingle_words=3, percent=90, count_links=False)


def similar_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.95."""
    return link_similar_vectors(read_table(spark, source, "embeddings"), cosine=0.95)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, training on 75% of them; the rest are ``held_out``."""
    fold = F.crc32(F.col("doc_id").cast("string")) % _FOLDS
    docs = read_table(spark, source, "documents")
    docs = docs.withColumn("held_out", fold.eqNullSafe(_HELD_OUT_FOLD))
    filters = train_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page. Pages that match no rule are allowed."""
    verdicts = filter_urls(read_table(spark, source, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(
        read_table(spark, source, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines that share 80% of their words with an earlier line."""
    return dedup_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select("doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed"))


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's explicitly named licenses (``base``) and all detected licenses."""

    def format_labels(notices_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(f"{notices_col}.label"))), ","
        )

    license_names = [notice.phrase for notice in LICENSE_NAMES]
    return (
        scan_licenses(read_table(spark, source, "documents"))
        .withColumn(
            "base",
            F.filter("notices", lambda notice: notice["phrase"].isin(license_names)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("notices").alias("labels"),
            F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        )
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the highest-overlap leak of each."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    top_leak = F.get("leaks", 0)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        top_leak["kind"].alias("kind"),
        F.coalesce(top_leak["overlap"], F.lit(0.0)).alias("overlap"),
    )


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return each language's top 2000 collocations of up to five words with 100+ occurrences."""
    docs = read_table(spark, source, "documents")
    return mine_collocations(docs, longest=5, least_count=100, top=2000)
