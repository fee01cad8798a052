"""Extract the main text of web pages by comparing pages from the same host."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.llm.arrays import GOLDEN_RATIO_64, mix64
from chalkline.llm.articles import ArticleExtractor
from chalkline.llm.batches import (
    Batches,
    to_utf8_bytes,
    content_digest,
    map_batches,
    map_groups,
    text_or_empty,
    with_computed_columns,
)
from chalkline.llm.dom import parse_html
from chalkline.llm.url_filter import url_host
from chalkline.llm.words import PUNCTUATION_SPLIT_TABLE, split_words
from chalkline.llm.wrappers import (
    SiblingRun,
    induce_wrapper,
    serialize_tree,
    build_sibling_runs,
    stable_hash,
    iter_units,
)
from chalkline.operators.joins import lookup_join
from chalkline.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    release_shuffles,
)

_PAGE_KEYS = ("host", "page")
_LOCATION_KEYS = ("host", "place")
_CONTENT_KEYS = (*_LOCATION_KEYS, "content", "is_block")
# Sketches of texts that share 80% of their word bigrams differ in about 6 of their 64 bits.
_NEAR_BITS = 10


def extract_main_text(
    pages: DataFrame,
    *,
    cohort_pages: int = 32,
    least_pages: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each input row's id, URL and article ``text``, with the site template removed.

    One wrapper is induced per host from all of its pages. Distinct DOM trees are aligned in cohorts
    of about ``cohort_pages``, and the cohort wrappers are merged recursively until one remains. A
    node is part of the template if its content is the same on a majority of the host's pages that
    have its slot, and on at least ``least_pages`` pages. The same test applies to its label path,
    because an element whose position varies maps to several slots. A single paragraph among varying
    ones must match on 80% of the pages. Content shared only by duplicates and near-duplicates of
    one page is treated as article text, never as template.

    The article is the region with most of the non-template text. Menus, ads and comments also vary
    between pages, so they are detected by their links, position and markup. A name like ``sidebar``
    penalizes an element, but never removes the article's container or words within a sentence.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. HTML that is null, empty or has no text yields an empty string.
    Malformed, long and deeply nested pages are parsed in full. Pages without a host are grouped as
    one host, and a host's only page is classified from its markup alone. Ties between regions of
    equal size go to the first. Duplicate rows get the same text, and ids are passed through. Other
    columns are ignored, and empty input returns no rows.
    """
    if cohort_pages < 1 or least_pages < 2:
        raise ValueError("cohort_pages must be at least 1, and least_pages at least 2")
    url = F.col(url_column).cast("string")
    input_df = pages.select(
        F.col(id_column),
        url,
        text_or_empty(html_column),
        F.xxhash64(url_host(text_or_empty(url_column))),
    ).toDF("id", "url", "html", "host")
    input_df = input_df.withColumn("page", content_digest(F.col("html")))
    spark = pages.sparkSession
    cohort_size = max(cohort_pages, 2)
    template_df = materialize_with_cleanup(
        spark,
        lambda: _find_template_units(
            _extract_unit_contents(input_df, cohort_size), least_pages
        ),
    )
    release_shuffles(spark)

    def extract_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = map(
                _extract_page_text,
                to_utf8_bytes(batch["html"]),
                batch["units"].to_pylist(),
            )
            texts = pa.array(list(texts), batch["html"].type)
            yield batch.select(["id", "url"]).append_column("text", texts)

    annotated_df = lookup_join(input_df, template_df, _PAGE_KEYS, "left").select(
        "id", "url", "html", "units"
    )
    schema = f"id {input_df.dtypes[0][1]}, url string, text string"
    return map_batches(annotated_df, extract_batches, schema).toDF(
        id_column, url_column, "text"
    )


def _runs(html: bytes) -> list[SiblingRun]:
    return build_sibling_runs(parse_html(html.decode(errors="replace")))


def _extract_page_text(html: bytes, constant: list[int] | None) -> str:
    return ArticleExtractor(_runs(html), constant or ()).main_text()


def _compute_page_features(pages: list[bytes]) -> Iterator[tuple]:
    texts, tree_features = [], []
    for runs in map(_runs, pages):
        candidate_runs, outline = ArticleExtractor(
            runs
        ).possible_content(), serialize_tree(runs)
        text = " ".join(block.text for run in candidate_runs for block in run.blocks)
        texts.append(text.encode(errors="replace"))
        tree_features.append(
            (
                stable_hash(outline),
                outline,
                *zip(*iter_units(runs, set(candidate_runs))),
            )
        )
    return (
        (sketch, *features)
        for sketch, features in zip(_minhash_sketches(texts), tree_features)
    )


def _minhash_sketches(texts: list[bytes]) -> list[int]:
    """Return a sketch per text, taking one bit from each of 64 MinHashes of its word bigrams."""
    words = split_words([b"start " + text for text in texts], PUNCTUATION_SPLIT_TABLE)
    starts = words.bounds[:-1]
    bigrams = mix64(words.hashes + np.roll(words.hashes, 1) * GOLDEN_RATIO_64)
    bigrams[starts] = words.hashes[starts]
    sketches = np.zeros(len(texts), np.uint64)
    for multiplier in mix64(np.arange(1, 65, dtype=np.uint64)) | 1:
        sketches = (
            sketches << 1 | np.minimum.reduceat(bigrams * multiplier, starts) >> 24 & 1
        )
    return sketches.view(np.int64).tolist()


def _extract_unit_contents(pages_df: DataFrame, cohort_size: int) -> DataFrame:
    """Return each page ``unit`` and its ``content`` twice: keyed by slot and by label path."""
    schema = (
        "sketch long, tree long, outline string, unit array<int>, run array<int>,"
        " path array<long>, content array<long>, is_block array<boolean>"
    )
    parsed_df = with_computed_columns(
        pages_df, schema, _compute_page_features, F.col("html")
    )
    parsed_df = materialize(parsed_df.drop("id", "url", "html"))
    aligned_df = lookup_join(
        parsed_df.drop("outline"),
        _assign_host_slots(parsed_df, cohort_size),
        ["host", "tree"],
    )
    aligned_df = aligned_df.withColumn(
        "slot", F.transform("run", lambda run: F.col("slots")[run])
    )
    return (
        materialize(aligned_df.drop("run", "slots"))
        .select(
            *_PAGE_KEYS,
            "sketch",
            F.inline(F.arrays_zip("unit", "slot", "path", *_CONTENT_KEYS[2:])),
        )
        .withColumn("place", F.explode(F.array("slot", "path")))
        .drop("slot", "path")
    )


def _assign_host_slots(trees_df: DataFrame, cohort_size: int) -> DataFrame:
    """Map the nodes of each distinct ``tree`` to ``slots`` in its host's wrapper."""
    trees_df = materialize(trees_df.select("host", "tree", "outline").distinct())
    large_hosts_df = materialize(
        trees_df.groupBy("host").count().filter(F.col("count") > cohort_size)
    )
    num_cohorts = F.coalesce(F.ceil(F.col("count") / cohort_size), F.lit(1))
    cohorts_df = lookup_join(trees_df, large_hosts_df, "host", "left").withColumn(
        "cohort", F.pmod("tree", num_cohorts)
    )
    schema = "host long, tree long, count long, slots array<long>, wrapper long, outline string"
    aligned_df = materialize(
        map_groups(cohorts_df, ["host", "cohort"], schema, _align_cohort_trees)
    )
    if large_hosts_df.isEmpty():
        return aligned_df.select("host", "tree", "slots")

    wrappers_df = aligned_df.dropna(subset=["count", "outline"]).withColumn(
        "tree", F.col("wrapper")
    )
    merged_df = _assign_host_slots(wrappers_df, cohort_size).toDF(
        "host", "wrapper", "merged"
    )
    slots = F.transform("slots", lambda slot: F.coalesce(F.col("merged")[slot], slot))
    joined_df = lookup_join(
        aligned_df.drop("outline"), merged_df, ["host", "wrapper"], "left"
    )
    return materialize(joined_df.select("host", "tree", slots.alias("slots")))


def _align_cohort_trees(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    """Yield each tree's slots in its cohort's wrapper; only a cohort's first row has the outline."""
    slots, wrapper_hashes, outlines = [], [], []
    for start, end in pairwise(bounds.tolist()):
        outline, cohort_slots = induce_wrapper(batch["outline"][start:end].to_pylist())
        slots += cohort_slots
        wrapper_hashes += [stable_hash(outline)] * len(cohort_slots)
        outlines += [outline] + [None] * (len(cohort_slots) - 1)
    yield (
        batch.select(["host", "tree", "count"])
        .append_column("slots", pa.array(slots, pa.list_(pa.int64())))
        .append_column("wrapper", pa.array(wrapper_hashes, pa.int64()))
        .append_column("outline", pa.array(outlines, batch["outline"].type))
    )


def _find_template_units(units_df: DataFrame, min_pages: int) -> DataFrame:
    """Return the indices of each page's template ``units``, omitting pages that have none."""
    page_count = F.count_distinct("sketch")
    matching_pages = F.col("alike")
    total_pages = F.col("total")
    repeated_df = (
        units_df.groupBy(*_CONTENT_KEYS)
        .agg(page_count.alias("alike"), F.min("sketch").alias("example"))
        .filter(matching_pages >= min_pages)
    )
    totals_df = units_df.groupBy(*_LOCATION_KEYS).agg(page_count.alias("total"))
    is_frequent = F.when(
        F.col("is_block"), 5 * matching_pages >= 4 * total_pages
    ).otherwise(2 * matching_pages > total_pages)
    frequent_df = materialize(
        lookup_join(repeated_df, totals_df, _LOCATION_KEYS, derived=True).filter(
            is_frequent
        )
    )
    candidates_df = materialize(lookup_join(units_df, frequent_df, _CONTENT_KEYS))

    # Require enough pages that share the content without being near-duplicates of the example page.
    template_df = (
        candidates_df.filter(
            F.bit_count(F.col("sketch").bitwiseXOR(F.col("example"))) > _NEAR_BITS
        )
        .groupBy(*_CONTENT_KEYS, "alike")
        .agg(page_count.alias("others"))
        .filter(F.col("others") >= F.greatest(F.lit(min_pages - 1), matching_pages / 4))
    )
    matched_df = lookup_join(candidates_df, template_df, _CONTENT_KEYS, "left_semi")
    return matched_df.groupBy(*_PAGE_KEYS).agg(F.collect_set("unit").alias("units"))
