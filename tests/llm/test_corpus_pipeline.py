"""Test that each pipeline stage filters the expected rows and leaves clean documents unchanged."""

from functools import partial

import pytest

import corpus_pipeline
from chalkline.llm import decontamination
from chalkline.llm.latent_space import latent_space
from chalkline.sources.scratch import materialize_with_cleanup
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, make_documents_df

CONFLICTING_COLUMNS = [
    "score",
    "document",
    "contaminated",
    "removed_lines",
    "kept",
    "length",
]


def write_source(spark, folder, rows, items):
    docs = make_documents_df(spark, rows, CONFLICTING_COLUMNS).selectExpr(
        "*",
        "if(doc_id BETWEEN 0 AND 99, 'xx', NULL) AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
        "map('crawl', 1) AS tags",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents(spark, no_broadcast, tmp_path):
    generator = TextGenerator(1)
    clean = {
        doc_id: "\n".join(generator.text(40) for _ in range(3)) for doc_id in range(40)
    }
    item = generator.text(25)
    unique_line = generator.text(30)
    injected = {
        100: "Совсем другой язык, которого никто не размечал",
        101: f"{clean[0].splitlines()[1]}\n{unique_line}",
        102: clean[1],
        103: clean[2].replace("\n", " "),
        104: f"{generator.text(60)} {item} {generator.text(60)}",
        105: generator.text(80_000),
        106: f"{generator.text(5)}\n{clean[4]}\n{generator.text(5)}",
    }
    rows = [
        *clean.items(),
        *injected.items(),
        (3, clean[3]),
        (None, generator.text(30)),
        *EDGE_CASE_ROWS[:3],
    ]
    source = write_source(spark, tmp_path, rows, [item])
    docs = original = spark.read.parquet(f"{source}/documents.parquet")

    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize_with_cleanup(
            spark, partial(stage, spark, docs, source)
        )
        assert docs.dtypes == original.dtypes
        dropped = stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_by_stage.append(sorted(row.doc_id for row in dropped.collect()))

    assert dropped_by_stage == [[100, 9001, 9002, 9003], [102], [3, 103, 106], [104]]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert all(rows_by_id[doc_id].text == text for doc_id, text in clean.items())
    assert (rows_by_id[101].text, rows_by_id[101].n_chars) == (
        unique_line,
        len(unique_line),
    )
    assert {
        row[name] for row in rows_by_id.values() for name in CONFLICTING_COLUMNS
    } == {"extra"}
    packed = corpus_pipeline.pack_sequences(spark, docs, source)
    assert {row.doc_id for row in packed.collect()} == rows_by_id.keys()


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], 0), (EDGE_CASE_ROWS, 3)], ids=["empty", "unlabelled"]
)
def test_pipeline_runs_without_training_data(spark, tmp_path, rows, pieces):
    assert (
        corpus_pipeline.run(spark, write_source(spark, tmp_path, rows, [])).count()
        == pieces
    )


def test_decontamination_is_fitted_on_all_documents(spark, tmp_path, monkeypatch):
    generator, captured = TextGenerator(12), {}
    texts = [generator.text(500) for _ in range(500)]
    item = generator.text(40)
    source = write_source(spark, tmp_path, list(enumerate(texts)), [item])
    original_vocabulary_of = decontamination.Vocabulary.of

    def spy_vocabulary_of(terms, counts):
        captured["words"] = counts.sum()
        return original_vocabulary_of(terms, counts)

    def spy_latent_space(df, *args, **kwargs):
        captured["texts"] = {row.text for row in df.collect()}
        return latent_space(df, *args, **kwargs)

    monkeypatch.setattr(decontamination.Vocabulary, "of", spy_vocabulary_of)
    monkeypatch.setattr(decontamination, "latent_space", spy_latent_space)
    docs = spark.read.parquet(f"{source}/documents.parquet")

    corpus_pipeline.drop_benchmark_leaks(spark, docs, source)

    assert captured == {"words": 500 * 500, "texts": {*texts, item}}
