"""Weighted MinHash fingerprints via consistent weighted sampling, using built-in Spark expressions.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). The
probability that two fingerprints match on a sample equals their generalised Jaccard similarity:
the sum of the per-term minimum weights divided by the sum of the per-term maximum weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.llm.batches import text_or_empty

_DIGITS_PER_SAMPLE = 4
# The minimum draw is exponentially distributed, with the total weight as its rate. It exceeds this
# multiple of its mean with probability 2e-16, the floating-point precision of the draws.
_PRUNING_THRESHOLD = 36


def fingerprint_documents(
    docs: DataFrame,
    samples: int = 64,
    *,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``keys`` and a ``fingerprint`` of its words, weighted by frequency.

    Text is lowercased and split on ASCII whitespace. A fingerprint has four hexadecimal digits per
    sample and depends only on the text and ``seed``, so it can be stored and compared across runs
    with ``fingerprint_similarity``. Words are counted within each row, so only one row of samples
    per document is shuffled.

    Null texts and texts with no words get an all-zero fingerprint, so they match only each other.
    Long texts are not truncated. Keys may be null; the output has one row per distinct combination
    of keys and text. Other columns are ignored, a key named ``fingerprint`` is replaced, and empty
    input returns no rows.
    """
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    words, bounds = F.col("words"), F.col("bounds")

    def is_run_boundary(index: Column) -> Column:
        return ~F.get(words, index).eqNullSafe(F.get(words, index - 1))

    def to_weighted_term(end: Column, run_index: Column) -> Column:
        return F.struct(
            words[end - 1].alias("term"), (end - bounds[run_index]).alias("weight")
        )

    tokens = F.array_remove(F.split(F.lower("text"), r"\s"), "")
    terms_df = (
        docs.select(*map(F.col, keys), text_or_empty(text_column))
        .toDF(*key_aliases, "text")
        .withColumn(
            "words", F.sort_array(F.transform(tokens, lambda word: F.xxhash64(word)))
        )
        .select(
            *key_aliases,
            "words",
            F.xxhash64("text").alias("digest"),
            F.size(words).alias("total"),
        )
        .withColumn("bounds", F.filter(F.sequence(F.lit(0), "total"), is_run_boundary))
        .withColumn(
            "terms", F.transform(F.slice(bounds, 2, F.size(bounds)), to_weighted_term)
        )
        .select(*key_aliases, "digest", "total", F.inline_outer("terms"))
    )
    fingerprints_df = weighted_fingerprints(
        terms_df, [*key_aliases, "digest"], samples, seed=seed, total="total"
    )
    key_columns = (
        F.col(alias).alias(key)
        for alias, key in zip(key_aliases, keys)
        if key != "fingerprint"
    )
    return fingerprints_df.select(*key_columns, "fingerprint")


def weighted_fingerprints(
    terms: DataFrame,
    keys: Sequence[str],
    samples: int = 64,
    *,
    seed: int = 0,
    total: str | None = None,
) -> DataFrame:
    """Compute a ``fingerprint`` per ``keys`` group from the ``term`` and ``weight`` columns.

    Terms with a null, non-positive or non-finite weight are ignored, and duplicate terms use their
    maximum weight. ``total`` optionally names a column with each group's total weight, or a lower
    bound on it. This prunes most draws before their logarithms are computed, without changing the
    fingerprints.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    rng = Random(seed)
    weight = F.col("weight").cast("double")
    weight = F.when((weight > 0) & (weight < float("inf")), weight)
    pruning_bound = weight * (
        F.try_divide(F.lit(_PRUNING_THRESHOLD), F.col(total)) if total else float("inf")
    )
    hashed_df = terms.select(*keys, F.xxhash64("term"), F.log(weight), pruning_bound)
    min_draws_df = (
        hashed_df.toDF(*key_aliases, "term", "log_weight", "reach")
        .groupBy(*key_aliases)
        .agg(
            F.array(
                *(F.min(F.expr(_weighted_minhash_sql(rng))) for _ in range(samples))
            ).alias("draws")
        )
    )

    def encode_draw(draw: Column) -> Column:
        code = F.when(draw.isNull(), 0).otherwise(
            F.pmod(F.xxhash64(draw), 16**_DIGITS_PER_SAMPLE - 1) + 1
        )
        return F.lpad(F.hex(code), _DIGITS_PER_SAMPLE, "0")

    hex_fingerprint = F.lower(F.array_join(F.transform("draws", encode_draw), ""))
    return min_draws_df.select(*key_aliases, hex_fingerprint).toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples (0 to 1), or null if either fingerprint is null."""
    left_samples, right_samples = (
        F.regexp_extract_all(side, F.lit("." * _DIGITS_PER_SAMPLE), 0)
        for side in (left, right)
    )
    matches = F.filter(
        F.zip_with(left_samples, right_samples, lambda a, b: a == b),
        lambda is_match: is_match,
    )
    return F.try_divide(F.array_size(matches), F.array_size(left_samples))


def _weighted_minhash_sql(rng: Random) -> str:
    """Build the SQL expression for a term's draw in one sample; pruned draws evaluate to null.

    Two Gamma(2, 1) variates, ``step`` and ``scale``, and a uniform ``shift`` are derived from the
    term alone. Its weight is quantized down to an integer number of steps on a log scale. The draw
    depends only on the term and that level, so the minimum draw identifies the sample.
    """
    step_hash, scale_hash, shift_hash = (
        f"xxhash64(term ^ {rng.getrandbits(63)}L)" for _ in range(3)
    )

    def uniform_sql(hash_sql: str, bit_offset: int) -> str:
        return f"(((shiftright({hash_sql}, {bit_offset}) & {2**32 - 1}L) + 0.5D) * {2.0**-32}D)"

    x, y = (
        f"({uniform_sql(hash_sql, 0)} * {uniform_sql(hash_sql, 32)})"
        for hash_sql in (step_hash, scale_hash)
    )
    step = f"(-ln{x})"
    scale = f"(-ln{y})"
    shift = uniform_sql(shift_hash, 0)
    level = f"if(log_weight = 0, 0L, floor(log_weight / {step} + {shift}))"
    # Prune on a lower bound of the draw: scale >= 1 - y, and the next level is at most weight / x.
    return f"if({x} * (1 - {y}) < reach, {scale} * exp(-{step} * ({level} - {shift} + 1)), NULL)"
