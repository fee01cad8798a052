"""Tests column-wise suffix sorting and exact substring deduplication against brute force."""

from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.arrays import lengths_to_offsets
from chalkline.llm.collection_bwt import sort_suffixes
from chalkline.llm.queries import read_table, repeated_substrings
from chalkline.llm.substring_dedup import remove_repeated_substrings
from chalkline.sources.folders import Folder
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
)


@settings(deadline=None)
@given(
    strings=st.lists(st.lists(st.integers(1, 3), max_size=9), min_size=1, max_size=7),
    block_rows=st.sampled_from([1, 4, 1000]),
)
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    tmp_dir = tmp_path_factory.mktemp("sort")
    offsets = lengths_to_offsets([len(s) for s in strings])
    suffixes = sorted(
        (string[i:], string_index, offsets[string_index] + i, [0, *string][i])
        for string_index, string in enumerate(strings)
        for i in range(len(string) + 1)
    )
    previous_suffixes = [[], *(suffix for suffix, *_ in suffixes)]

    blocks = sort_suffixes(
        np.array(sum(strings, []), int), offsets, tmp_dir.as_uri(), block_rows
    )

    assert [row for block in blocks for row in zip(*block)] == [
        (symbol, start, len(commonprefix([suffix, previous])))
        for (suffix, _, start, symbol), previous in zip(suffixes, previous_suffixes)
    ]
    assert list(tmp_dir.iterdir()) == []


def assert_matches_brute_force(spark, rows, length, **options):
    docs_df = make_documents_df(spark, rows, clashing=["id", "digest", "spans", "kept"])
    actual = remove_repeated_substrings(docs_df, length, **options).collect()
    expected = brute_force.remove_repeated_spans([text for _, text in rows], length)
    assert rows_equal_unordered(
        [
            (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
            for row in actual
        ],
        [
            (doc_id, len((text or "").encode()), tuple(spans), retained_bytes)
            for (doc_id, text), (spans, retained_bytes) in zip(rows, expected)
        ],
    )


@pytest.mark.parametrize("length", [200, 13])
def test_near_duplicates_periodic_texts_and_edge_case_rows(spark, no_broadcast, length):
    generator = TextGenerator(length)
    long_text = generator.text(30_000)
    digits = "".join(generator.choices("0123456789", k=2 * length))
    texts = [
        *generator.families([12, 3, 2, 2, 1, 1], [30, 200], 4),
        *(long_text, generator.edited(long_text[50_000:], 30)),
        *(
            "a" * length,
            "b" * (length + 1),
            "c" * 100_000,
            "xy" * 300,
            "The " * 99 + "end",
        ),
        *(f"<{digits[:length]}>", f"({digits[:length]})"),
        *(f"<{digits[length + 1 :]}>", f"({digits[length + 1 :]})"),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], length)


def test_splitting_skewed_anchor_groups_preserves_results(spark):
    generator = TextGenerator(3)
    passage = generator.text(40)[:170]

    def generate_context():
        return "".join(generator.choices("01", [9, 1], k=40))

    texts = [generate_context() + passage + generate_context() for _ in range(120)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200, group_fragments=3)


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, sample):
    docs = read_table(spark, sample, "documents").collect()
    expected = brute_force.remove_repeated_spans([doc.text for doc in docs], 200)
    sizes = [len(doc.text.encode()) for doc in docs]
    assert rows_equal_unordered(
        repeated_substrings(spark, sample).collect(),
        [
            (
                doc.doc_id,
                size,
                size - len(retained_bytes),
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
            for doc, size, (spans, retained_bytes) in zip(docs, sizes, expected)
        ],
    )


def test_fails_fast_when_folder_is_only_accessible_to_spark(spark, monkeypatch):
    monkeypatch.setattr(Folder, "uri", lambda _: "mounted://store/shared")
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('was read')) AS text"
    )

    with pytest.raises(OSError, match="cannot keep .* in mounted://store/shared"):
        remove_repeated_substrings(docs_df)
