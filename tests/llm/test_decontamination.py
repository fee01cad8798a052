"""Test that benchmark copies, excerpts and paraphrases are flagged and clean documents are not."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import decontamination
from chalkline.llm.arrays import distinct
from chalkline.llm.decontamination import (
    lcs_length,
    find_contamination,
    find_skipped_items,
)
from chalkline.llm.latent_space import Vocabulary, latent_space, plain_words
from chalkline.llm.queries import benchmark_leaks, read_table
from chalkline.llm.words import NUM_HASH_BUCKETS
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
)

short_lists = st.lists(st.integers(0, 4), max_size=30)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@given(short_lists, short_lists)
def test_lcs_length_matches_brute_force(left, right):
    assert lcs_length(left, right) == brute_force.common_subsequence(left, right)


def test_distributed_svd_approximates_exact_svd(spark):
    texts = TextGenerator(1).families([12] * 10, [30, 70], 6)
    words = plain_words([text.encode() for text in texts])
    terms = distinct(words.cells())
    vocabulary = Vocabulary.of(
        terms, np.bincount(words.cells(), minlength=NUM_HASH_BUCKETS)
    )
    matrix = vocabulary.passages(words).times(
        vocabulary.weighted(np.eye(len(terms) + 1))
    )
    df = spark.createDataFrame(
        [(text, 1.0) for text in texts], "text string, weight double"
    )

    basis = latent_space(df, vocabulary, rank=20, seed=0).basis

    assert basis.T @ basis == pytest.approx(np.eye(20), abs=1e-4)
    optimal_energy = (np.linalg.svd(matrix, compute_uv=False)[:20] ** 2).sum()
    assert ((matrix @ basis) ** 2).sum() >= 0.98 * optimal_energy


def test_latent_space_is_fitted_on_all_texts(spark, monkeypatch):
    generator, fitted_texts = TextGenerator(11), set()
    texts = [generator.text(500) for _ in range(500)]
    item = generator.text(40)

    def spy_latent_space(df, *args, **kwargs):
        fitted_texts.update(row.text for row in df.collect())
        return latent_space(df, *args, **kwargs)

    monkeypatch.setattr(decontamination, "latent_space", spy_latent_space)

    find_contamination(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, [(1, item)]),
    )

    assert fitted_texts == {*texts, item}


@pytest.mark.parametrize("shard_bytes", [2**17, 50_000], ids=["one shard", "several"])
def test_recall_of_injected_copies_excerpts_and_paraphrases(spark, shard_bytes):
    generator = TextGenerator(2)
    items = [generator.words(generator.randint(10, 70)) for _ in range(400)]

    def paraphrase(words):
        """Replace the most common word in each group of three so that no excerpt can match."""
        triples = (range(i, i + 3) for i in range(0, len(words) - 2, 3))
        to_replace = {min(triple, key=lambda i: len(words[i])) for triple in triples}
        return [
            f"other{word}" if i in to_replace else word for i, word in enumerate(words)
        ]

    injected = {i: ("copy", words) for i, words in enumerate(items[:200])}
    injected |= {i: ("paraphrase", paraphrase(items[i])) for i in range(200, 300)}
    injected |= {
        i: ("excerpt", items[i][9:29]) for i in range(300, 400) if len(items[i]) > 50
    }
    snippets = [" ".join(injected[i][1]) if i in injected else "" for i in range(1500)]
    texts = [
        f"{generator.text(generator.randrange(90))} {snippet} {generator.text(50)}"
        for snippet in snippets
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    benchmark = make_benchmark_df(
        spark, list(enumerate(", ".join(item).upper() for item in items))
    )

    result = find_contamination(docs, benchmark, shard_bytes=shard_bytes)

    leaks = result.selectExpr("doc_id", "inline(leaks)").collect()
    actual = {(leak.doc_id, leak.item_id): leak.kind for leak in leaks}
    assert actual.keys() <= {(i, i) for i in injected}
    for kind, min_recall in (("copy", 1), ("paraphrase", 0.9), ("excerpt", 0.9)):
        hits = [actual.get((i, i)) == kind for i in injected if injected[i][0] == kind]
        assert sum(hits) >= min_recall * len(hits), kind


def test_excerpt_detection_starts_at_minimum_length(spark):
    generator = TextGenerator(5)
    items = [generator.words(generator.randint(40, 70)) for _ in range(300)]

    def make_text_with_excerpt(item, num_words):
        start = generator.randrange(len(item) - num_words)
        excerpt = " ".join(item[start : start + num_words])
        return f"{generator.text(generator.randrange(90))} quote {excerpt} unquote {generator.text(50)}"

    texts = [
        make_text_with_excerpt(item, num_words)
        for num_words in (13, 12)
        for item in items
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))

    result = find_contamination(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )

    actual = {row.doc_id for row in result.filter("contaminated").collect()}
    assert actual == set(range(len(items)))


@pytest.mark.parametrize(
    ("length", "quoted", "kind"),
    [(70, slice(25, 38), "excerpt"), (9, slice(9), "copy")],
)
def test_detects_quotation_with_high_document_frequency(spark, length, quoted, kind):
    generator = TextGenerator(6)
    items = [generator.words(length) for _ in range(20)]
    snippets = [" ".join(items[0][quoted]), "", ""] * 100
    texts = [
        f"{generator.text(generator.randrange(400))} {snippet} {generator.text(300)}"
        for snippet in snippets
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))

    result = find_contamination(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )

    actual = result.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "kind"
    )
    assert rows_equal_unordered(
        actual.collect(), [(i, 0, kind) for i in range(0, len(texts), 3)]
    )


@pytest.mark.parametrize("copies", [1, 10, 300])
def test_detects_paraphrases_regardless_of_document_frequency(spark, copies):
    generator = TextGenerator(8)
    items = [generator.words(generator.randint(15, 60)) for _ in range(200)]
    paraphrases = [
        " ".join(f"other{word}" if i % 4 == 1 else word for i, word in enumerate(item))
        for item in items[:10]
    ]
    snippets = paraphrases * copies + [""] * (3000 - 10 * copies)
    texts = [
        f"{generator.text(generator.randrange(90))} {snippet} {generator.text(50)}"
        for snippet in snippets
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))

    result = find_contamination(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )

    actual = set(result.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    assert actual <= {(i, i % 10) for i in range(10 * copies)}
    assert len(actual) >= 9 * copies


def test_five_megabyte_benchmark_uses_single_scan(spark, monkeypatch):
    generator = TextGenerator(10)
    scans = []
    original_search = decontamination._searched
    monkeypatch.setattr(
        decontamination,
        "_searched",
        lambda *args: scans.append(1) or original_search(*args),
    )
    items = [generator.words(generator.randint(20, 60)) for _ in range(21_100)]
    assert sum(len(" ".join(item).encode()) for item in items) > 5_000_000
    snippets = [
        " ".join(f"other{word}" if i % 4 == 1 else word for i, word in enumerate(item))
        for item in items[:200]
    ]
    texts = [
        f"{generator.text(generator.randrange(90))} {snippet}"
        for snippet in snippets + [""] * 200
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))

    result = find_contamination(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )

    actual = set(result.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    assert actual <= {(i, i) for i in range(200)}
    assert len(actual) >= 180 and len(scans) == 1


def test_paraphrase_recall_against_brute_force(spark):
    generator = TextGenerator(9)
    items = [generator.words(generator.randint(16, 40)) for _ in range(12)]
    texts = [
        f"{generator.text(generator.randrange(40))} {generator.edited(' '.join(item), edits)} {generator.text(9)}"
        for item in items
        for edits in range(2, 26)
    ]

    def contains_paraphrase(words, item):
        windows = (words[i : i + 3 * len(item) // 2] for i in range(len(words)))
        return any(lcs_length(item, window) >= 0.6 * len(item) for window in windows)

    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if contains_paraphrase(text.split(), item)
    }
    docs = make_documents_df(spark, list(enumerate(texts)))

    result = find_contamination(
        docs, make_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )

    actual = set(result.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    assert len(actual & expected) >= 0.9 * len(expected) > 100
    assert all(item_id == doc_id // 24 for doc_id, item_id in actual)


def test_reports_items_skipped_as_too_short(spark):
    items = [
        (1, "Why so?", None),
        (2, "Why so?", "thus"),
        (3, None, ""),
        (4, TextGenerator(1).text(8), ""),
    ]
    benchmark = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )

    skipped = find_skipped_items(benchmark, answer_column="solution")

    assert rows_equal_unordered(skipped.collect(), [(1, "Why so?", 2), (3, None, 0)])


def test_paraphrase_match_requires_answer(spark):
    # The question is synthetic test data.
    question = (
        "which river flows through the old capital of the northern kingdom of Velmar"
    )
    paraphrase = (
        "a river runs through the former capital of the northern realm of Velmar"
    )
    items = spark.createDataFrame(
        [("q1", question, "the Oskel")], ["item_id", "text", "solution"]
    )
    docs = make_documents_df(
        spark, [(1, f"{paraphrase}: the Oskel."), (2, paraphrase), (3, "the Oskel")]
    )

    actual = find_contamination(docs, items, answer_column="solution").filter(
        "contaminated"
    )

    assert actual.select("doc_id", "leaks.kind").collect() == [(1, ["paraphrase"])]


def test_short_item_requires_full_match_and_answer(spark):
    # The questions and texts are synthetic test data.
    items = [
        (1, "Who founded Velmar?", "Queen Oskel"),
        (2, "Red or blue?", "red"),
        (3, "Why?", ""),
    ]
    texts = [
        "Who founded Velmar? Queen Oskel.",
        f"who founded velmar {TextGenerator(7).text(200)} answers: queen oskel",
        "Red or blue? Red.",
        "Who founded Velmar? A queen.",
        "Who first founded Velmar? Queen Oskel.",
        "Red or blue? Why? Red or blue?",
    ]
    benchmark = spark.createDataFrame(items, ["item_id", "text", "solution"])
    docs = make_documents_df(spark, list(enumerate(texts)))

    result = find_contamination(docs, benchmark, answer_column="solution")

    actual = result.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "kind"
    )
    assert rows_equal_unordered(
        actual.collect(), [(0, 1, "copy"), (1, 1, "copy"), (2, 2, "copy")]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, no_broadcast):
    generator = TextGenerator(3)
    item = generator.text(30)
    contaminated_rows = [
        (1, f"{generator.text(150_000)} {item}"),
        (None, item),
        (2, item),
        (2, item),
    ]
    docs = make_documents_df(
        spark,
        [*contaminated_rows, *EDGE_CASE_ROWS],
        clashing=["digest", "row", "leaks"],
    )
    items = [(None, item), (None, item), (5, None), (6, ""), (7, "one")]

    actual = find_contamination(docs, make_benchmark_df(spark, items))

    assert rows_equal_unordered(
        actual.selectExpr("doc_id", "row", "size(leaks)").collect(),
        [
            (row[0], "extra", row in contaminated_rows)
            for row in [*contaminated_rows, *EDGE_CASE_ROWS]
        ],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    items = make_benchmark_df(spark, [(1, TextGenerator(4).text(20))])

    assert find_contamination(make_documents_df(spark, []), items).collect() == []
    assert (
        not find_contamination(items, make_benchmark_df(spark, [])).first().contaminated
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    def extract_ngrams(text):
        return brute_force.shingles(" ".join(re.findall(r"\w+", text.lower())), 13)

    docs, items = (
        read_table(spark, sample, name).collect() for name in ("documents", "benchmark")
    )
    item_ngrams = set().union(*(extract_ngrams(item.text) for item in items))

    actual = benchmark_leaks(spark, sample).select("doc_id", "contaminated").collect()

    assert rows_equal_unordered(
        actual,
        [
            (doc.doc_id, not item_ngrams.isdisjoint(extract_ngrams(doc.text)))
            for doc in docs
        ],
    )
