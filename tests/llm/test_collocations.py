"""Test de Bruijn graph n-gram counts and phrase rankings against a sliding-window reference."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import collocations
from chalkline.llm.collocations import count_phrases, mine_collocations
from chalkline.llm.de_bruijn import DeBruijnGraph, Paths, as_paths
from chalkline.llm.queries import phrase_collocations
from chalkline.llm.queries_sql import PHRASE_COLLOCATIONS_SQL
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, rows_equal_unordered, run_duckdb_query
from tests.support.settings import settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "É é É\tÉ\0 é",
    "x" * 5000,
    "a.b,c;d:e!f?g\vh\fi\rj",
]


def make_corpus_df(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("weight", "phrase", "n"))
    )


def make_mixed_rows():
    """Generate prose, shared passages, a hot bigram (a third of positions), cycles and edge cases."""
    generator = TextGenerator(1)
    texts = generator.families([30, 12, 5, 1, 1], [3, 9, 40], 2) + EDGE_CASE_TEXTS * 4
    texts += [
        ", ".join(generator.text(generator.randint(1, 9)).title() for _ in range(60))
        for _ in "abc"
    ]
    texts += [
        " ".join(f"of the {word}" for word in generator.words(600)),
        "ha " * 300,
        "a b c " * 90,
    ]
    return [(generator.choice(["xx", "xx", "und", "", None]), text) for text in texts]


def build_graph(weights, texts, order):
    return DeBruijnGraph(Paths(list(texts), weights), order)


@given(st.lists(st.text("abc  .", max_size=60), max_size=5))
def test_compaction_preserves_ngram_counts(texts):
    graph = build_graph(
        [1] * len(texts), (as_paths(text.encode()) for text in texts), 5
    )
    reference_counts = brute_force.phrase_counts([("", text) for text in texts], 5)

    for order in (5, 3):
        weights, path_texts = graph.compacted(order)
        rebuilt = build_graph(weights, path_texts.to_pylist(), order)
        for width in range(1, order + 1):
            flows = rebuilt.flows(width)
            actual = dict(zip(rebuilt.paths.phrases(flows).to_pylist(), flows.weights))
            expected = {
                words: count
                for (_, words), count in reference_counts.items()
                if len(words) == width
            }
            assert actual == {
                " ".join(words).encode(): count for words, count in expected.items()
            }


def test_compaction_splits_paths_at_branches():
    texts = [b"a b c d e f g"] * 2 + [b"a b c d e x"]

    weights, path_texts = build_graph([1, 1, 4], map(as_paths, texts), 3).compacted(3)

    assert dict(zip(path_texts.to_pylist(), weights)) == {
        b"a b c d e\n": 6,
        b"d e f g .\n": 2,
        b"d e x .\n": 4,
    }


@pytest.mark.parametrize(("longest", "least_count"), [(5, 1), (2, 2), (6, 3)])
def test_phrase_counts_match_brute_force(spark, longest, least_count):
    rows = make_mixed_rows()
    counts = brute_force.phrase_counts(rows, longest)
    word_totals = Counter()
    for (lang, words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)

    actual = count_phrases(make_corpus_df(spark, rows), longest, least_count).collect()

    assert rows_equal_unordered(
        actual,
        [
            (lang, " ".join(words), len(words), count, word_totals[lang])
            for (lang, words), count in counts.items()
            if count >= least_count
        ],
    )


def test_incremental_compaction_preserves_counts_across_batches(spark):
    rows = [("xx", f"{'long' * 200} words in every row {i % 7}") for i in range(300)]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = count_phrases(
            make_corpus_df(spark, rows), 5, 1, bucket_words=200
        ).collect()

    counts = {(row.lang, tuple(row.phrase.split())): row["count"] for row in actual}
    assert counts == brute_force.phrase_counts(rows, 5)


@pytest.mark.parametrize(("top", "covered_percent"), [(2000, 100), (25, 60)])
def test_ranked_phrases_match_brute_force(spark, no_broadcast, top, covered_percent):
    rows = [*make_mixed_rows(), ("yy", TextGenerator(2).text(40_000))]

    actual = mine_collocations(
        make_corpus_df(spark, rows), 5, 3, top, covered_percent=covered_percent
    )

    assert rows_equal_unordered(
        actual.collect(), brute_force.collocations(rows, 5, 3, top, covered_percent)
    )


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n = 9 * 10**15 + 1
    left = 3 * 10**15 + 7
    right = 10**15 + 3
    joint = 10**15 - 1
    rows = [
        ("xx", "a", 1, left, n),
        ("xx", "b", 1, right, n),
        ("xx", "a b", 2, joint, n),
    ]
    schema = "lang string, phrase string, n_words int, count long, n long"
    monkeypatch.setattr(
        collocations,
        "count_phrases",
        lambda *_, **__: spark.createDataFrame(rows, schema),
    )

    (actual,) = mine_collocations(make_corpus_df(spark, []), top=None).collect()

    assert actual.score == 1000 * joint * n // (left * right)


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("xx", "")]], ids=["empty", "wordless"]
)
def test_input_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(make_corpus_df(spark, rows), least_count=1).collect() == []


def test_sample_corpus_matches_duckdb(spark, sample):
    actual = phrase_collocations(spark, sample)

    assert {dtype for _, dtype in actual.drop("lang", "phrase").dtypes} == {"bigint"}
    assert rows_equal_unordered(
        actual.collect(), run_duckdb_query(sample, "documents", PHRASE_COLLOCATIONS_SQL)
    )
