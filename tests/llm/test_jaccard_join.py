"""Tests that the Jaccard join finds the same links as a brute-force all-pairs comparison."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import set_relations
from chalkline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from chalkline.llm.links import connected_components
from chalkline.llm.queries import read_table, similar_documents
from chalkline.llm.set_relations import find_similar_sets
from chalkline.llm.words import WHITESPACE_SPLIT_TABLE, split_words
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
)


@given(st.lists(st.text("aAb\0é \n", max_size=30), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = [text.replace("b", "b" * 7).encode() for text in texts]
    actual = split_words(encoded, WHITESPACE_SPLIT_TABLE)

    words = [word for text in encoded for word in text.lower().split()]
    assert np.diff(actual.bounds).tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(zip(words, actual.hashes)))
        == len(set(words))
        == len(set(actual.hashes))
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.booleans()), min_size=1
    ),
    st.sampled_from([1, 30, 50, 67, 80, 90, 100]),
)
def test_pruning_preserves_all_matches(records, percent):
    sets, is_probe = zip(*records)
    results = find_similar_sets(
        [np.array(sorted(s)) for s in sets], np.array(is_probe), percent
    )

    assert sorted(
        (probe, match) for probe, matches in results for match in matches
    ) == [
        (probe, candidate)
        for probe in np.flatnonzero(is_probe)
        for candidate in range(len(sets))
        if probe != candidate
        and brute_force.is_similar(sets[probe], sets[candidate], percent)
    ]


def test_similar_sets_reuse_a_single_index_lookup(monkeypatch):
    calls = []
    original_lookup = set_relations.BlockIndex.candidates
    monkeypatch.setattr(
        set_relations.BlockIndex,
        "candidates",
        lambda *args: calls.append(args) or original_lookup(*args),
    )
    sets = [np.append(np.arange(100), 100 + i) for i in range(50)]

    results = dict(find_similar_sets(sets, np.ones(50, bool), 90))

    assert len(calls) == 1
    assert [len(matches) for matches in results.values()] == [49] * 50


@pytest.mark.parametrize(
    ("width", "percent", "tile_shingles"), [(3, 90, 2**19), (5, 80, 9000)]
)
def test_near_duplicate_clusters_and_edge_case_rows(
    spark, no_broadcast, width, percent, tile_shingles
):
    generator = TextGenerator(width)
    long_text = generator.text(60_000)
    texts = generator.families(
        [90, 20, 5, 3, *[2] * 20, *[1] * 20], [2, 40, 90, 150], 3
    )
    rows = [
        *enumerate([*texts, long_text, generator.edited(long_text, 200)]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = make_documents_df(
        spark, rows, clashing=["id", "digest", "size", "component_id"]
    )

    actual = (
        jaccard_join(docs_df, width, percent, tile_shingles=tile_shingles)
        .drop("kept")
        .collect()
    )

    assert rows_equal_unordered(actual, brute_force.jaccard_join(rows, width, percent))


def test_components_are_the_same_without_counting_links(spark, no_broadcast):
    rows = [
        *enumerate(TextGenerator(7).families([250, 30, 2, 1], [90], 3)),
        *EDGE_CASE_ROWS,
    ]

    result_df = jaccard_join(
        make_documents_df(spark, rows), count_links=False, tile_shingles=5000
    )

    expected = [row[:3] for row in brute_force.jaccard_join(rows, 5, 80)]
    assert rows_equal_unordered(result_df.drop("kept").collect(), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = TextGenerator(1).sample([f"w{i}" for i in range(100)], 22)
    rows = [(i, " ".join(words[:count])) for i, count in enumerate([22, 20, 12, 10])]

    result_df = jaccard_join(make_documents_df(spark, rows), 3, 90).select(
        "doc_id", "component_id", "kept"
    )

    assert sorted(result_df.collect()) == [
        (0, 0, True),
        (1, 0, False),
        (2, 2, True),
        (3, 3, True),
    ]


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, clashing=["key", "row", "kept"])

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    expected = [*EDGE_CASE_ROWS[:5], EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[8]]
    assert rows_equal_unordered(
        deduplicated_df.collect(),
        [(*row, "extra", "extra", "extra") for row in expected],
    )


def test_empty_input(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = TextGenerator(2).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*pairwise(nodes), (70, 71), (80, 80)], "a long, b long"
    )

    assert dict(connected_components(edges_df).collect()) == {
        **dict.fromkeys(range(1, 60), 0),
        71: 70,
    }


def test_matches_brute_force_on_sample_corpus(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    actual = similar_documents(spark, sample).drop("kept").collect()
    expected = brute_force.jaccard_join(docs, 3, 90)
    assert rows_equal_unordered(actual, [row[:3] for row in expected])
    link_counts_df = jaccard_join(read_table(spark, sample, "documents"), 3, 90).drop(
        "kept"
    )
    assert rows_equal_unordered(link_counts_df.collect(), expected)
