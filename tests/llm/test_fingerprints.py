"""Tests that fingerprint collision rates match the generalised Jaccard similarity of the terms."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chalkline.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    weighted_fingerprints,
)
from tests.llm.brute_force import generalised_jaccard
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
)

NUM_SAMPLES = 64


def pair_similarities(fingerprints_df):
    """Return the fingerprint similarity between each even id and the next id, ordered by id."""
    even_df = fingerprints_df.toDF("id", "one").where("id % 2 = 0")
    odd_df = fingerprints_df.toDF("id", "other").withColumn("id", F.col("id") - 1)
    pairs_df = even_df.join(odd_df, "id").select(
        "id", fingerprint_similarity("one", "other")
    )
    return np.array([similarity for _, similarity in sorted(pairs_df.collect())])


def assert_binomial(actual, expected):
    """Assert that the estimates are unbiased and have the variance of independent samples."""
    expected = np.array(expected)
    z_scores = (actual - expected) / np.sqrt(expected * (1 - expected) / NUM_SAMPLES)
    assert abs(z_scores.mean()) < 4 / len(z_scores) ** 0.5
    assert z_scores.std() == pytest.approx(1, abs=0.15)


def test_collision_rate_matches_jaccard_of_word_counts(spark):
    generator, texts = TextGenerator(1), []
    for _ in range(400):
        text = generator.text(generator.choice([30, 200, 1000]))
        texts += [
            text,
            f"{generator.edited(text, generator.randint(5, 25))} {generator.text(20)}".upper(),
        ]
    word_counts = [Counter(text.lower().split()) for text in texts]

    actual = pair_similarities(
        fingerprint_documents(make_documents_df(spark, list(enumerate(texts))))
    )

    assert_binomial(
        actual, list(map(generalised_jaccard, word_counts[::2], word_counts[1::2]))
    )


def test_collision_rate_matches_jaccard_of_real_valued_weights(spark):
    rng, weights = TextGenerator(2), []
    for pair_id in range(400):
        scale = 10 ** rng.uniform(-4, 4)
        for _ in "ab":
            weights.append(
                Counter({f"{pair_id}-{i}": scale * rng.random() for i in range(12)})
            )
    rows = [
        (doc_id, *term)
        for doc_id, doc_weights in enumerate(weights)
        for term in doc_weights.items()
    ]
    rows += [
        (0, "absent", weight)
        for weight in (None, 0.0, -1.0, float("nan"), float("inf"))
    ]
    terms_df = spark.createDataFrame(rows, "id long, term string, weight double")

    actual = pair_similarities(weighted_fingerprints(terms_df, ["id"]))

    assert_binomial(actual, list(map(generalised_jaccard, weights[::2], weights[1::2])))
    assert actual[0] > 0


def test_document_fingerprints_match_weighted_fingerprints_of_word_counts(spark):
    generator = TextGenerator(3)
    docs_df = make_documents_df(spark, [(i, generator.text(2**i)) for i in range(17)])
    words_df = docs_df.select("doc_id", F.explode(F.split("text", " ")).alias("word"))
    word_count = F.count("*").over(Window.partitionBy("doc_id", "word"))
    terms_df = words_df.select(
        "doc_id", F.xxhash64("word").alias("term"), word_count.alias("weight")
    )

    expected = weighted_fingerprints(terms_df, ["doc_id"]).collect()

    assert rows_equal_unordered(fingerprint_documents(docs_df).collect(), expected)


def test_edge_case_rows_and_column_name_collisions(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_ROWS, clashing=["words", "total", "fingerprint", "key_0"]
    )

    result_df = fingerprint_documents(docs_df, keys=["doc_id", "total", "fingerprint"])

    assert result_df.columns == ["doc_id", "total", "fingerprint"]
    ids_by_fingerprint = {}
    for doc_id, _, fingerprint in result_df.collect():
        assert re.fullmatch("[0-9a-f]{256}", fingerprint)
        ids_by_fingerprint.setdefault(fingerprint, Counter())[doc_id] += 1
    assert ids_by_fingerprint.pop("0" * 256) == Counter([9001, 9002, 9003, None])
    assert sorted(
        sorted(ids.elements(), key=str) for ids in ids_by_fingerprint.values()
    ) == [
        [9004],
        [9005],
        [9005, None],
    ]


def test_similarity_of_empty_and_null_fingerprints(spark):
    pairs = [
        ("00000000", "00000000"),
        ("00000000", "00010001"),
        ("ab12cd34", "ab12cd35"),
    ]
    df = spark.createDataFrame([*pairs, ("ab12", None)], "one string, other string")

    assert [
        row[0] for row in df.select(fingerprint_similarity("one", "other")).collect()
    ] == [1, 0, 0.5, None]


def test_plan_has_no_python_udfs_and_at_most_one_shuffle(spark):
    result_df = fingerprint_documents(make_documents_df(spark, []), samples=4)

    plan = result_df._jdf.queryExecution().executedPlan().toString()

    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("Exchange") <= 1
    assert result_df.collect() == []
