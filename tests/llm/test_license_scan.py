"""Tests that seeding finds every notice within its edit limit and spans index the original text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.license_scan import Notice, LicenseScanner, scan_licenses
from chalkline.llm.queries import document_licenses
from chalkline.llm.queries_sql import NAMED_LICENSES_SQL
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    rows_equal_unordered,
    run_duckdb_query,
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(["ab", "abc", "c", "cab", "ba", "a", "abcab"])),
    st.integers(0, 3),
)
def test_every_span_within_edit_limit_is_reported_or_overlaps_equal_or_better_match(
    words, max_edits
):
    phrase, text = "ab cab ba", " ".join(words)
    offsets = [len(" ".join([*words[:i], ""])) for i in range(len(words) + 1)]
    spans = [(start, end - 1) for start in offsets for end in offsets if start < end]
    distances = {
        span: brute_force.edit_distance(text[slice(*span)], phrase) for span in spans
    }

    _, matches = LicenseScanner([Notice("x", phrase, max_edits)]).scan(text.encode())

    reported = {
        (start, end): num_edits for _, _, _, start, end, num_edits, _ in matches
    }
    assert all(
        distances[span] == num_edits <= max_edits
        for span, num_edits in reported.items()
    )
    for (start, end), distance in distances.items():
        assert distance > max_edits or any(
            match_start < end and start < match_end and num_edits <= distance
            for (match_start, match_end), num_edits in reported.items()
        )


def test_british_spellings_and_spdx_identifiers(spark):
    labels = {
        "MIT Licence": "mit",
        "an Apache Licence.": "apache",
        "# SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
    }

    result_df = scan_licenses(make_documents_df(spark, list(enumerate(labels))))

    assert rows_equal_unordered(
        result_df.selectExpr("text", "explode(notices.label)").collect(), labels.items()
    )


def test_reports_spans_edit_distances_and_labels(spark):
    # The typos are intentional, synthetic test data.
    texts = [
        "Über: released under the  MIT-License!",
        "the GNU Generel Pubic License, v3",
        "permit license, mit licenses, under the BSD License",
        f"{TextGenerator(1).text(100_000)} (APACHE\nLICENSE)",
    ]
    docs_df = make_documents_df(
        spark, list(enumerate(texts)), clashing=["notices", "n_words"]
    )

    actual = [
        [(n.label, n.word, row.text[n.start : n.end], n.edits) for n in row.notices]
        for row in sorted(scan_licenses(docs_df).collect())
    ]

    assert actual == [
        [("mit", 2, "under the  MIT-License", 0), ("mit", 4, "MIT-License", 0)],
        [("gpl", 1, "GNU Generel Pubic License", 2)],
        [],
        [("apache", 100_000, "APACHE\nLICENSE", 0)],
    ]


def test_edge_case_rows_and_repeated_license_names(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "MIT license_mit license; General Public License. All rihts reserved"),
    ]
    make_documents_df(spark, rows, ["base", "score"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    actual = document_licenses(spark, str(tmp_path)).collect()

    unlicensed_rows = [
        (doc_id, len((text or "").split()), 0, None, None, "", "", 0.0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    licensed_row = (1, 10, 3, 0, 4, "gpl,mit", "all-rights-reserved,gpl,mit", 1.0)
    assert rows_equal_unordered(actual, [*unlicensed_rows, licensed_row])


def test_no_documents_or_no_notices(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    assert (
        scan_licenses(make_documents_df(spark, [(1, "mit license")]), [])
        .first()
        .notices
        == []
    )


def test_matches_duckdb_on_sample_corpus(spark, sample):
    actual = document_licenses(spark, sample).drop("labels", "score").collect()
    assert rows_equal_unordered(
        actual, run_duckdb_query(sample, "documents", NAMED_LICENSES_SQL)
    )
