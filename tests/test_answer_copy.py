"""Merge and history writes scale with the change log, and point-in-time reads are supported."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from chalkline.plans.history import answer_history, answers_as_of, school_report_as_of
from chalkline.plans.history_sql import ANSWER_HISTORY_SQL
from chalkline.plans.layouts import store_clustered_answers
from chalkline.plans.nights import publish_nightly_reports
from chalkline.sources.schemas import ANSWER_COLUMNS
from tests.support.compare import to_multiset
from tests.support.edge import TABLES
from tests.support.tables import ms, write_export
from tests.support.work import nodes

ANSWERS = [
    (1, 7, 0, 0, 0, 0),
    (1, 7, 0, 0, 0, 0),
    (2, 7, 0, 0, 0, 0),
    (None, 7, 0, 0, 0, 0),
]


def count_rows_by_file(folder: Path) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    }


def test_as_of_read_uses_highest_change_id_before_cutoff_without_writing(
    spark, tmp_path
):
    change_log = [
        (30, "put", 1000, 1, 7, 1, 3),
        (20, "delete", 2000, 1, 7),
        (40, "delete", 3000, 1, 7),
    ]
    source = write_export(
        tmp_path / "export", answers=ANSWERS, answer_changes=change_log * 2
    )
    answer_history(spark, source, str(tmp_path))
    original_files = set(tmp_path.rglob("*"))

    def read_first_key_as_of(as_of_ms):
        answers_df = answers_as_of(
            spark, "no source is opened", str(tmp_path), as_of_ms
        )
        assert answers_df.filter("NOT assignment_id <=> 1").count() == 2
        return answers_df.filter("assignment_id = 1").drop(*ANSWER_COLUMNS).collect()

    assert read_first_key_as_of(1000) == [(None, None)] * 2
    assert read_first_key_as_of(1001) == read_first_key_as_of(3000) == [(30, 1000)]
    assert read_first_key_as_of(3001) == []
    assert set(tmp_path.rglob("*")) == original_files


def test_published_report_is_reproducible_after_later_changes(spark, tmp_path):
    run_ms = ms("2024-01-15T16:00")
    change_log = [(1, "delete", run_ms - 1000, 2, 202), (2, "delete", run_ms, 1, 201)]
    source = write_export(tmp_path / "export", TABLES, answer_changes=change_log)
    published_df = publish_nightly_reports(spark, source, str(tmp_path), run_ms).filter(
        "report_name = 'school'"
    )

    at_run_df, after_run_df = (
        school_report_as_of(spark, source, str(tmp_path), run_ms + offset)
        for offset in (0, 1)
    )

    assert (
        to_multiset(at_run_df)
        == to_multiset(published_df.select(at_run_df.columns))
        != to_multiset(after_run_df)
    )
