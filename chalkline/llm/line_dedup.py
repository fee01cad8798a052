"""Near-duplicate line removal using an exact set-similarity join.

The filters are those of Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection" (2008), with the bitmap filter of Sandes, Teodoro and Melo (2020). Only built-in Spark
expressions are used.

1. Sort each line's words by ascending frequency, and collapse exact duplicates before the join.
2. Semi-join the prefixes to find candidates: lines that pass the filters with any other line. Lines
   are compared only within a length band, and short lines that share a frequent token must also
   share a second token. Most lines have no match, and words are loaded only for the candidates.
3. Verify each candidate against the earliest line for each prefix token, which resolves large
   clusters of near-duplicates in linear time. Only the unresolved candidates are verified against
   all earlier lines with that token.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log2

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import many_to_many_join, lookup_join
from chalkline.operators.key_filters import KeyFilter
from chalkline.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release_shuffles,
)
from chalkline.sources.sizes import input_bytes

# The filters use tokens, which are short word hashes. Colliding words are still counted separately,
# so collisions can only add candidate pairs. A rank packs the frequency level above the token bits.
_TOKEN_BITS = 25
_LEVELS, _LEVELS_PER_DOUBLING = 64, 2
# Tokens are counted in a table of at most 2 ** 22 hash buckets, which every task reads.
_CELL_BITS = range(8, 23)
_BYTES_PER_CELL = 2048
_PAGE_BITS = 8
# At this many words, a 64-bit bitmap is too saturated to distinguish lines, so 64 bits are added.
_WIDE_BITMAP_WORDS = 48
# Lines under 2 ** 5 words use a two-token join key if the first occurs at least 2 ** 11 times.
_PAIRED_BELOW_BAND = 5
_PAIRED_LEVEL = 11 * _LEVELS_PER_DOUBLING
_FILTER_COLUMNS = ("size", "position", "bitmap", "high_bitmap")
_OTHER_WHITESPACE = "\t\v\f\r"
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}


def dedup_lines(
    docs_df: DataFrame,
    percent: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose word set has at least ``percent``% Jaccard similarity to an earlier line.

    Lines are split on ``\\n``. Words are lowercased, split on ASCII whitespace and compared by
    64-bit hash. Lines are ordered by document ID, then by line number. A line is removed even if
    the earlier line it matches is also removed.

    Returns every row with all its columns and the deduplicated text. Adds ``n_lines`` and
    ``removed_lines`` (zero-based line numbers), replacing any existing columns with those names.

    A null text stays null and has no lines. Blank lines are always kept, and long lines are not
    truncated. Null IDs sort last, and the text hash breaks ties between equal IDs. Rows with the
    same ID and text are treated as one document and get the same result. Empty input returns no
    rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    doc_id = F.col(id_column)
    text = F.col(text_column).cast("string")
    doc_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text).alias("hash"),
    )
    keyed_df = docs_df.select(doc_key, text, F.struct("*")).toDF("doc", "text", "row")

    removals_df = materialize_with_cleanup(
        docs_df.sparkSession,
        lambda: _find_duplicate_lines(keyed_df.drop("row"), percent),
    )
    release_shuffles(docs_df.sparkSession)

    split_df = keyed_df.join(removals_df.hint("shuffle_hash"), "doc", "left").select(
        "row",
        F.split(F.col("row")[text_column], "\n").alias("lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
    )
    lines = F.col("lines")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "removed"
    )
    output_row = (
        F.col("row")
        .withField(
            text_column,
            F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n"),
        )
        .withField("n_lines", F.coalesce(F.array_size(lines), F.lit(0)))
        .withField("removed_lines", F.col("removed"))
    )
    return split_df.select(output_row.alias("row")).select("row.*")


def _find_duplicate_lines(docs_df: DataFrame, percent: int) -> DataFrame:
    """Return the ``removed`` line numbers for each ``doc`` that has duplicate lines."""
    spark = docs_df.sparkSession
    bucket_bits = ceil(log2(max(input_bytes(docs_df), 1) / _BYTES_PER_CELL))
    num_buckets = 2 ** min(max(bucket_bits, _CELL_BITS[0]), _CELL_BITS[-1])
    # Persisting keeps the lineage, so only a lost executor's partitions need to be retokenized.
    lines_df = _lines(docs_df).persist(StorageLevel.DISK_ONLY)
    try:
        locations_df = materialize(lines_df.drop("tokens"))
        sets_df = materialize(
            _build_distinct_sets(lines_df, num_buckets, percent), **_PLAIN_ENCODING
        )
    finally:
        lines_df.unpersist()
    release_shuffles(spark)

    positions_df = materialize(_find_candidate_lines(sets_df, percent))
    release_shuffles(spark)
    candidates_df = materialize(
        _prefilter_by_key(sets_df, positions_df, "line").join(positions_df, "line")
    )
    words_df = materialize(_load_line_words(candidates_df, docs_df), **_PLAIN_ENCODING)
    near_duplicates_df = _verify_candidates(candidates_df, words_df, percent).join(
        candidates_df, "line"
    )

    join_keys = ["digest", "check"]
    first_copies_df = sets_df.filter(F.col("copies") > 1).select(
        *join_keys, F.col("place").alias("spared")
    )
    near_duplicates_df = near_duplicates_df.select(
        *join_keys, F.lit(True).alias("is_later")
    )
    duplicates_df = materialize(
        first_copies_df.join(near_duplicates_df, join_keys, "full")
    )
    return (
        lookup_join(
            _prefilter_by_key(locations_df, duplicates_df, "digest"),
            duplicates_df,
            join_keys,
        )
        .filter(F.col("is_later") | (F.col("place") != F.col("spared")))
        .select("place.*")
        .repartition("doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _prefilter_by_key(rows: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows with no matching key in ``small_df`` to reduce the join's shuffle size."""
    return rows.filter(KeyFilter(small_df.select(key)).passes(key))


def _plain(text: str) -> Column:
    """Lowercase a text column and replace ASCII whitespace, except line feeds, with spaces."""
    has_other_whitespace = F.greatest(*map(F.col(text).contains, _OTHER_WHITESPACE))
    normalized = F.regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    return F.lower(F.when(has_other_whitespace, normalized).otherwise(F.col(text)))


def _words(line: Column | str) -> Column:
    return F.array_except(F.split(line, " "), F.array(F.lit("")))


def _lines(docs_df: DataFrame) -> DataFrame:
    """Return each non-blank line's location, two identity hashes and a token per distinct word."""
    tokens = F.transform(
        _words("line"), lambda w: F.hash(w).bitwiseAND(2**_TOKEN_BITS - 1)
    )
    return (
        docs_df.select(
            "doc", F.posexplode(F.split(_plain("text"), "\n")).alias("number", "line")
        )
        .filter(F.trim("line") != "")
        .select(
            F.struct("doc", "number").alias("place"),
            F.xxhash64("line").alias("digest"),
            F.xxhash64(F.lit(1), "line").alias("check"),
            tokens.alias("tokens"),
        )
    )


def _levels(lines_df: DataFrame, cells: int) -> DataFrame:
    """Return a single row with an array of log-scaled token frequencies, indexed by hash bucket."""
    tokens_df = lines_df.select(F.explode("tokens").alias("token"))
    # Add one to every bucket's count so that empty buckets still appear in the array.
    counts_df = (
        tokens_df.groupBy(F.col("token").bitwiseAND(cells - 1).alias("cell"))
        .count()
        .union(
            lines_df.sparkSession.range(cells).select(F.col("id").cast("int"), F.lit(1))
        )
        .withColumn("page", F.shiftright("cell", _PAGE_BITS))
        .repartition("page")
        .groupBy("page", "cell")
        .agg(F.sum("count").alias("count"))
    )
    level = F.least(F.floor(F.log2("count") * _LEVELS_PER_DOUBLING), F.lit(_LEVELS - 1))
    sorted_entries = F.sort_array(F.collect_list(F.col("cell") * _LEVELS + level))
    pages_df = counts_df.groupBy("page").agg(
        F.transform(sorted_entries, lambda entry: (entry % _LEVELS).cast("byte")).alias(
            "levels"
        )
    )
    return pages_df.agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("page", "levels")))["levels"])
    )


def _build_distinct_sets(lines_df: DataFrame, cells: int, percent: int) -> DataFrame:
    """Return each distinct line's first occurrence with its size, rank prefix, bitmaps and count."""

    def compute_rank(token: Column) -> Column:
        # Spark sorts an array without boxing only if its elements are non-nullable.
        level = F.coalesce(F.col("levels")[token.bitwiseAND(cells - 1)], F.lit(0))
        return F.shiftleft(level, _TOKEN_BITS).bitwiseOR(token)

    def build_bitmap(get_bit: Callable[[Column], Column]) -> Column:
        def toggle_bit(acc: Column, token: Column) -> Column:
            return acc.bitwiseXOR(
                F.call_function("shiftleft", get_bit(token).cast("long"), token)
            )

        return F.aggregate("tokens", F.lit(0).cast("long"), toggle_bit)

    size = F.size("tokens").cast("long")
    high_bitmap = build_bitmap(lambda token: F.shiftright(token, _TOKEN_BITS - 1))
    # Extend the standard prefix by one token so that similar lines share two prefix tokens.
    prefix_length = F.expr(f"size(tokens) * {100 - percent}L div 100 + 2").cast("int")
    signatures_df = lines_df.withColumn(
        "levels", _levels(lines_df, cells).scalar()
    ).select(
        "digest",
        "check",
        F.struct(
            "place",
            size.alias("size"),
            build_bitmap(lambda _: F.lit(1)).alias("bitmap"),
            F.when(size >= _WIDE_BITMAP_WORDS, high_bitmap)
            .otherwise(0)
            .alias("high_bitmap"),
            F.slice(
                F.sort_array(F.transform("tokens", compute_rank)), 1, prefix_length
            ).alias("prefix"),
        ).alias("set"),
    )
    return (
        signatures_df.groupBy("digest", "check")
        .agg(F.count("*").alias("copies"), F.min("set").alias("set"))
        .select(
            F.monotonically_increasing_id().alias("line"),
            "digest",
            "check",
            "copies",
            "set.*",
        )
    )


def _passes_pair_filters(percent: int) -> Column:
    """Build the bitmap, positional and length filter condition for prefix entries ``a`` and ``b``.

    Assumes the entries are for the first token that the two lines share.
    """
    a, b = (
        {name: F.col(f"{side}.{name}") for name in _FILTER_COLUMNS} for side in "ab"
    )
    total_size = a["size"] + b["size"]
    min_size = F.least(a["size"], b["size"])

    def is_within_limit(distance: Column) -> Column:
        return distance * (100 + percent) <= total_size * (100 - percent)

    # Each word in the symmetric difference flips at most one bit between the two bitmaps. The
    # high bitmap covers half of the words, so the two halves can be counted separately.
    xor, high_xor = (a[name].bitwiseXOR(b[name]) for name in ("bitmap", "high_bitmap"))
    wide_distance = F.bit_count(high_xor) + F.bit_count(xor.bitwiseXOR(high_xor))
    bitmap_filter = is_within_limit(F.bit_count(xor)) & (
        (min_size < _WIDE_BITMAP_WORDS) | is_within_limit(wide_distance)
    )
    length_filter = min_size * 100 >= F.greatest(a["size"], b["size"]) * percent
    max_overlap = F.least(a["size"] - a["position"], b["size"] - b["position"])
    positional_filter = max_overlap * (100 + percent) >= total_size * percent
    return bitmap_filter & positional_filter & length_filter


def _find_candidate_lines(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return candidate lines and the prefix ``positions`` at which they may match another line.

    Entries for hot tokens, which would skew the join, bypass it and are always kept as candidates.
    """
    num_partitions = int(sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_hot_level = ceil(
        log2(max(sets_df.count() / num_partitions, 64)) * _LEVELS_PER_DOUBLING
    )
    min_hot_rank = min(min_hot_level, _LEVELS - 1) << _TOKEN_BITS
    is_hot = F.col("rank") >= min_hot_rank
    hot_entries_df = _build_prefix_entries(
        sets_df.filter(F.element_at("prefix", -1) >= min_hot_rank), percent
    )
    entries_df = _build_prefix_entries(sets_df, percent).filter(~is_hot)
    return (
        _filter_matching_entries(_with_join_keys(entries_df, percent), percent)
        .select("line", "position")
        .union(hot_entries_df.filter(is_hot).select("line", "position"))
        .repartition("line")
        .groupBy("line")
        .agg(F.array_distinct(F.collect_list("position")).alias("positions"))
    )


def _build_prefix_entries(sets_df: DataFrame, percent: int) -> DataFrame:
    """Explode each line's prefix into ``position`` and ``rank`` entries for each length ``band``.

    Two lines are compared in the longer line's band. Outside its own band, a line uses a shorter
    prefix.
    """
    own_band, max_band = (
        f"floor(log2(size * 100 div {divisor} + 0.5D))" for divisor in (100, percent)
    )
    prefix_length = F.expr(
        f"int(size * {100 - percent} div if(band = {own_band}, 100, {100 + percent}) + 1)"
    )
    return sets_df.withColumn(
        "band", F.explode(F.expr(f"sequence({own_band}, {max_band})"))
    ).select(
        "*", F.posexplode(F.slice("prefix", 1, prefix_length)).alias("position", "rank")
    )


def _with_join_keys(entries_df: DataFrame, percent: int) -> DataFrame:
    """Expand each prefix entry into one row per join ``key``."""
    band, position = F.col("band"), F.col("position")
    # Below this band, two similar lines may share only one word.
    min_band = (100 // percent).bit_length()
    is_paired = band.between(min_band, _PAIRED_BELOW_BAND - 1)
    is_paired &= F.col("rank") >= _PAIRED_LEVEL << _TOKEN_BITS
    second_ranks = F.when(is_paired, F.slice("prefix", position + 2, F.size("prefix")))
    return entries_df.withColumn("second", F.explode_outer(second_ranks)).select(
        "line", *_FILTER_COLUMNS, F.hash("rank", band, "second").alias("key")
    )


def _filter_matching_entries(entries_df: DataFrame, percent: int) -> DataFrame:
    """Keep prefix entries that pass the pair filters with an entry from another line.

    In the shorter line of a pair, the first shared token falls within a shorter prefix of rarer
    tokens, so only that prefix is indexed. One semi-join finds the entries that match the index,
    and a second recovers both sides of each pair.
    """
    # This always-true filter blocks pushdown, so all join sides reuse the same shuffle.
    entries_df = entries_df.repartition("key").filter(F.spark_partition_id() >= 0)
    position = F.col("position").cast("long")
    index_df = entries_df.filter(
        position * (100 + percent) <= F.col("size") * (100 - percent)
    )

    a_df = entries_df.alias("a")
    keys_match = F.col("a.key") == F.col("b.key")
    is_same_line = F.col("a.line") == F.col("b.line")
    passes_filters = _passes_pair_filters(percent)
    matched_df = a_df.join(
        index_df.alias("b").hint("merge"),
        keys_match & passes_filters & ~is_same_line,
        "left_semi",
    )
    b_df = matched_df.alias("b").hint("shuffle_hash")
    return a_df.join(b_df, keys_match & (is_same_line | passes_filters), "left_semi")


def _load_line_words(candidates_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Load the hashed ``words`` of each candidate ``line`` from its source document."""
    lines_by_doc_df = (
        candidates_df.select("place.*", "line")
        .repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("number", "line")).alias("wanted"))
    )
    return (
        _prefilter_by_key(docs_df, candidates_df.select("place.doc"), "doc.hash")
        .join(lines_by_doc_df.hint("shuffle_hash"), "doc")
        .select("wanted", F.split("text", "\n").alias("lines"))
        .select("lines", F.inline("wanted"))
        .select("line", F.col("lines")[F.col("number")].alias("text"))
        .distinct()
        .select(
            "line",
            F.transform(_words(_plain("text")), lambda w: F.xxhash64(w)).alias("words"),
        )
    )


def _verify_candidates(
    candidates_df: DataFrame, words: DataFrame, percent: int
) -> DataFrame:
    """Return the distinct lines that meet the Jaccard threshold against an earlier line."""
    position = F.col("position")
    entry = F.struct(
        "place", "line", *_FILTER_COLUMNS, F.get("prefix", position - 1).alias("before")
    )
    entries_df = candidates_df.withColumn("position", F.explode("positions"))
    a_df, b_df = (
        entries_df.select(F.get("prefix", position), entry).toDF("rank", side)
        for side in "ab"
    )
    a_words_df, b_words_df = (
        words.toDF(f"{side}_line", f"{side}_words") for side in "ab"
    )
    is_earlier = F.col("b.place") < F.col("a.place")

    def verify_pairs(joined_df: DataFrame) -> DataFrame:
        # Skip pairs that also share the previous token, as they are already compared on it.
        already_compared = F.coalesce(
            F.col("a.before") == F.col("b.before"), F.lit(False)
        )
        pairs_df = materialize(
            joined_df.filter(
                _passes_pair_filters(percent) & ~already_compared & is_earlier
            )
            .select(F.col("a.line").alias("a_line"), F.col("b.line").alias("b_line"))
            .distinct()
        )
        overlap = F.size(F.array_intersect("a_words", "b_words")).cast("long")
        total_size = F.size("a_words").cast("long") + F.size("b_words")
        return (
            lookup_join(
                lookup_join(pairs_df, b_words_df, "b_line"),
                a_words_df,
                "a_line",
                spot_in=pairs_df,
            )
            .filter(overlap * (100 + percent) >= total_size * percent)
            .select(F.col("a_line").alias("line"))
            .distinct()
        )

    earliest_df = b_df.groupBy("rank").agg(F.min("b").alias("b"))
    # The earliest entry for a token has no earlier line to compare against.
    initial_pairs_df = materialize(
        lookup_join(a_df, earliest_df, "rank").filter(is_earlier)
    )
    confirmed_df = materialize(verify_pairs(initial_pairs_df))
    unresolved_df = initial_pairs_df.drop("b").join(
        confirmed_df, F.col("a.line") == F.col("line"), "left_anti"
    )
    unresolved_df = materialize(unresolved_df)
    return confirmed_df.union(
        verify_pairs(
            many_to_many_join(
                unresolved_df, _prefilter_by_key(b_df, unresolved_df, "rank"), "rank"
            )
        )
    )
