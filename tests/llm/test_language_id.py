"""Tests language identification on held-out documents, using only their text."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.llm.language_id import identify_languages, train_language_filters
from chalkline.llm.queries import document_languages, read_table
from tests.llm.corpora import TextGenerator, make_documents_df


def generate_text(language: int, seed: int, num_words: int = 60) -> str:
    """Generate text in a synthetic language. Languages share an alphabet but differ in syllables."""
    syllable_rng = TextGenerator(language)
    word_rng = TextGenerator(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnoжя中", k=3)) for _ in range(20)
    ]
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(num_words))


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(f"l{n}", generate_text(n, seed)) for n in range(11) for seed in range(10)]
    edge_case_rows = [
        (None, generate_text(20, 0)),
        ("l0", None),
        ("digits", "123"),
        ("l1", ""),
        rows[0],
    ]
    return train_language_filters(make_labelled_df(spark, rows + edge_case_rows))


def predict_languages(spark, filters, texts):
    docs_df = make_documents_df(
        spark, list(enumerate(texts)), clashing=["score", "lang"]
    )
    rows = sorted(identify_languages(docs_df, filters).collect())
    return [(row.lang_pred, row.score) for row in rows]


def test_identifies_languages_across_multiple_filter_planes(spark, filters):
    predictions = predict_languages(
        spark, filters, [generate_text(n, 99).upper() for n in range(11)]
    )

    assert len(filters.planes) == 2
    assert [language for language, _ in predictions] == [f"l{n}" for n in range(11)]
    assert all(0.8 < score <= 1 for _, score in predictions)


def test_scores_match_exact_ngram_sets(spark):
    def extract_ngrams(text):
        normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        ngrams = (
            normalised[i : i + n]
            for n in (1, 3, 5)
            for i in range(len(normalised) - n + 1)
        )
        return [ngram for ngram in ngrams if ngram != " "]

    rows = [
        (f"l{n}", generate_text(n, seed, 300))
        for n in range(4)
        for seed in range(n + 2)
    ]
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        counts_by_lang[lang].update(extract_ngrams(text))
    totals = {lang: counts.total() for lang, counts in counts_by_lang.items()}

    def contains(lang, ngram):
        rates = {
            label: counts[ngram] / totals[label]
            for label, counts in counts_by_lang.items()
        }
        return rates[lang] >= max(0.3 * max(rates.values()), 1e-6)

    texts = [
        f"{generate_text(n, 50)}, 7 {generate_text(n + 1, 51, 25)}" for n in range(4)
    ]

    predictions = predict_languages(
        spark, train_language_filters(make_labelled_df(spark, rows)), texts
    )

    for (lang, score), text in zip(predictions, texts):
        scores = {
            label: np.mean([contains(label, ngram) for ngram in extract_ngrams(text)])
            for label in counts_by_lang
        }
        assert (lang, score) == (
            max(scores, key=scores.get),
            pytest.approx(scores[lang], abs=2e-3),
        )


def test_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", "12 + 3\n", "\u0301😀"]
    assert predict_languages(spark, filters, texts) == [("und", 0.0)] * len(texts)


def test_scores_long_text_in_full_and_breaks_ties_by_training_size(spark, filters):
    mostly_l2_text = f"{generate_text(1, 0, 10_000)} {generate_text(2, 0, 50_000)}"
    predictions = predict_languages(spark, filters, [mostly_l2_text, "ω"])
    assert [predictions[0][0], predictions[1]] == ["l2", ("l0", 0.0)]


def test_corrects_for_false_positives_in_saturated_filter(spark, filters):
    noise = np.random.default_rng(0).random(filters.planes.shape[1]) < 0.9
    planes = filters.planes.copy()
    rates = filters.false_positive_rates.copy()
    planes[0] |= noise
    rates[0] = 0.81
    mixed_texts = [f"{generate_text(3, 0, 400)} {generate_text(30, 0, 400)}"]

    def predict_with(**overrides):
        return predict_languages(
            spark, filters._replace(planes=planes, **overrides), mixed_texts
        )[0][0]

    assert (predict_with(), predict_with(false_positive_rates=rates)) == ("l0", "l3")


def test_empty_training_set_and_empty_input(spark, filters):
    assert predict_languages(
        spark, train_language_filters(make_labelled_df(spark, [])), ["a"]
    ) == [("und", 0.0)]
    assert predict_languages(spark, filters, []) == []


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        train_language_filters(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), most_languages=1
        )


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    docs_df = read_table(spark, sample, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")

    rows = document_languages(spark, str(tmp_path)).join(docs_df, "doc_id").collect()

    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs_df.count()
    assert len(is_correct) == docs_df.filter(is_held_out).count()
    assert sum(is_correct) >= 0.98 * len(is_correct)
