"""Tests that line deduplication removes exactly the lines that are similar to an earlier line."""

import pytest

from chalkline.llm import line_dedup
from chalkline.llm.line_dedup import dedup_lines
from chalkline.llm.queries import deduplicated_lines, read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
)


@pytest.mark.parametrize("percent", [80, 55])
def test_deduplicates_clusters_of_similar_lines(spark, no_broadcast, percent):
    generator = TextGenerator(percent)
    long_line = generator.text(20_000)
    lines = generator.families([400, 60, *[4] * 60, *[1] * 100], [1, 4, 10, 25, 150], 3)
    lines += [long_line, generator.edited(long_line, 300).upper(), "", " ", ""]
    generator.shuffle(lines)
    doc_ids = generator.sample(range(-500, 500), len(lines) // 5 + 1)
    rows = [
        (doc_id, "\n".join(lines[5 * i : 5 * i + 5]))
        for i, doc_id in enumerate(doc_ids)
    ]

    result_df = dedup_lines(make_documents_df(spark, rows), percent).select(
        "doc_id", "text"
    )

    assert dict(result_df.collect()) == brute_force.deduplicate_lines(rows, percent)


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [(2, "a b c d e f\nd c b a\n\na b c"), (1, "a b c d\nA b c d e e")]

    result_df = dedup_lines(make_documents_df(spark, rows))

    assert sorted(result_df.collect()) == [
        (1, "a b c d", 2, [1]),
        (2, "\na b c", 4, [0, 1]),
    ]


@pytest.mark.parametrize("longer_first", [True, False])
def test_lines_of_unequal_length_at_threshold_boundary(
    spark, no_broadcast, longer_first
):
    # The added words are the rarest, so the first shared word falls at the very end of the prefix.
    lines = []
    for size in range(4, 100):
        for num_added in (size // 4, size // 4 + 1):
            words = [f"w{size}-{num_added}-{i}" for i in range(size + num_added)]
            lines += [" ".join(words[:size]), "\t\v\f\r"[size % 4].join(words)]
    rows = list(enumerate(reversed(lines) if longer_first else lines))

    actual = dict(
        dedup_lines(make_documents_df(spark, rows)).select("doc_id", "text").collect()
    )

    assert actual == brute_force.deduplicate_lines(rows, 80)
    assert list(actual.values()).count("") == len(rows) // 4


@pytest.mark.parametrize("percent", [80, 40])
def test_short_lines_of_frequent_words_match_on_word_pairs(spark, monkeypatch, percent):
    monkeypatch.setattr(line_dedup, "_PAIRED_LEVEL", 8)
    rng, lines = TextGenerator(percent), []
    for _ in range(400):
        words = [str(number) for number in rng.sample(range(800), rng.randint(1, 40))]
        lines += [words, words[rng.randint(0, len(words) * (105 - percent) // 100) :]]
    rng.shuffle(lines)
    rows = list(enumerate(map(" ".join, lines)))

    result_df = dedup_lines(make_documents_df(spark, rows), percent).select(
        "doc_id", "text"
    )

    assert dict(result_df.collect()) == brute_force.deduplicate_lines(rows, percent)


def test_edge_case_rows_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS, clashing=["doc", "row", "lines", "removed", "n_lines"]
    )

    result_df = dedup_lines(docs_df)

    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    expected = [*EDGE_CASE_ROWS[:7], (None, ""), (None, None)]
    assert rows_equal_unordered(
        result_df.select("doc_id", "text", "row").collect(),
        [(*row, "extra") for row in expected],
    )


def test_empty_input(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_corpus(spark, sample):
    # Later documents cannot affect earlier ones, so the first few hundred are checked in full.
    docs_df = (
        read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .filter("doc_id < 300")
    )
    result_df = (
        deduplicated_lines(spark, sample)
        .select("doc_id", "text")
        .filter("doc_id < 300")
    )
    assert dict(result_df.collect()) == brute_force.deduplicate_lines(
        docs_df.collect(), 80
    )
