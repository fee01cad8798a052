"""Tests that pieces preserve token ids and pack without gaps into a near-minimal sequence count."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chalkline.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from chalkline.llm.queries import packed_documents, read_table
from chalkline.llm.tokens import default_tokenizer_path, tokenize_and_split
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
)


def expected_pieces(rows, capacity, path=None):
    tokenizer = Tokenizer.from_file(path or default_tokenizer_path())
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def get_bin_loads(packed_rows):
    bin_loads = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == bin_loads[row.sequence_id]
        bin_loads[row.sequence_id] += row.length
    return list(bin_loads.values())


def count_lengths(layouts):
    sequence_contents = (
        dict(layout.contents) for layout in layouts for _ in range(layout.sequences)
    )
    return sum(map(Counter, sequence_contents), Counter())


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(3, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_layouts, remaining = reduce_by_dominance(Counter(lengths), 20)

    assert count_lengths(fixed_layouts) + remaining == Counter(lengths)
    num_bins = sum(
        layout.sequences for layout in fixed_layouts
    ) + brute_force.min_bin_count(remaining.elements(), 20)
    assert num_bins == brute_force.min_bin_count(lengths, 20)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_layouts, remaining = reduce_by_dominance(
        {100: 5, 70: 2, 30: 2, 45: 1, 28: 1, 26: 1}, 100
    )

    assert not remaining
    assert [(dict(layout.contents), layout.sequences) for layout in fixed_layouts] == [
        ({100: 1}, 5),
        ({70: 1, 30: 1}, 2),
        ({45: 1, 28: 1, 26: 1}, 1),
    ]


@given(st.lists(st.integers(1, 12), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    residuals = []
    for length in sorted(lengths, reverse=True):
        if residual := min(
            (residual for residual in residuals if residual >= length), default=0
        ):
            residuals.remove(residual)
        residuals.append((residual or 12) - length)

    layouts = best_fit_decreasing(Counter(lengths), 12)

    assert count_lengths(layouts) == Counter(lengths)
    assert [
        layout.room for layout in layouts for _ in range(layout.sequences)
    ] == sorted(residuals)


@pytest.mark.parametrize("definition", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, definition):
    generator = TextGenerator(1)
    path = default_tokenizer_path().replace("byte_bpe_50k.json", definition)
    fragments = [
        *"aZé×ß1.,'\n\t\r\0\x85\xa0\u2003中😀\u0301",
        " ",
        " ",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(generator.choices(fragments, k=generator.randrange(40)))
        for _ in range(1500)
    ]
    rows = [*enumerate([*texts, generator.text(20_000), "x" * 5000]), *EDGE_CASE_ROWS]

    pieces = tokenize_and_split(
        make_documents_df(spark, rows, ["id", "ids"]), 16, tokenizer=path
    ).collect()

    assert rows_equal_unordered(pieces, expected_pieces(rows, 16, path))


def test_pieces_round_trip_through_assembled_sequences(spark):
    generator = TextGenerator(2)
    rows = [
        *((i, generator.text(generator.randrange(40))) for i in range(200)),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(tokenize_and_split(make_documents_df(spark, rows), 64), 64)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    packed_rows = packed_df.collect()
    recovered_pieces = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert rows_equal_unordered(recovered_pieces, expected_pieces(rows, 64))
    assert max(get_bin_loads(packed_rows)) == 64


def test_packing_is_partition_independent_and_leaves_invalid_lengths_unassigned(
    spark, no_broadcast
):
    lengths = [*[3] * 300, *range(1, 11), None, 0, 11]
    pieces_df = spark.createDataFrame(list(enumerate(lengths)), "rank long, length int")
    pieces_df = pieces_df.selectExpr("*", "'extra' AS offset", "map(1, 2) AS row")

    packed_rows, repartitioned_rows = (
        pack_pieces(df, 10).collect() for df in (pieces_df, pieces_df.repartition(5))
    )

    assert sorted(packed_rows) == sorted(repartitioned_rows)
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        11,
    }
    assert (
        max(get_bin_loads(row for row in packed_rows if row.sequence_id is not None))
        == 10
    )


def test_empty_input(spark):
    assert pack_pieces(tokenize_and_split(make_documents_df(spark, []))).collect() == []


def test_packs_sample_corpus_losslessly_and_near_optimally(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "text").collect()

    packed_rows = packed_documents(spark, sample).collect()

    expected = [(*piece[:4], crc32(piece[4])) for piece in expected_pieces(docs, 1024)]
    assert rows_equal_unordered([row[:5] for row in packed_rows], expected)
    bin_loads = get_bin_loads(packed_rows)
    assert max(bin_loads) == 1024
    assert len(bin_loads) <= 1.01 * sum(bin_loads) / 1024
