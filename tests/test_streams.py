"""Tests that streaming output is independent of arrival order, batching and job restarts."""

import pytest

from chalkline import StoredTable
from chalkline.streaming import results_sql
from chalkline.streaming.activations import stream_first_activations
from chalkline.streaming.daily_counts import (
    stream_school_submissions,
    stream_student_gradings,
)
from chalkline.streaming.progress import stream_class_progress
from chalkline.streaming.responses import stream_first_day_response
from chalkline.streaming.sessions import stream_grading_sessions
from tests.support.compare import assert_matches_sql, collect_sorted_column
from tests.support.edge import DAY
from tests.support.messy import generate_messy_tables
from tests.support.stops import stopped_after
from tests.support.tables import add_file, ms, write_export

SQL_BY_STREAM = {
    stream_student_gradings: results_sql.DAILY_STUDENT_GRADINGS_SQL,
    stream_school_submissions: results_sql.DAILY_SCHOOL_SUBMISSIONS_SQL,
    stream_class_progress: results_sql.CLASS_PROGRESS_SQL,
    stream_first_activations: results_sql.FIRST_ACTIVATIONS_SQL,
    stream_first_day_response: results_sql.FIRST_DAY_RESPONSE_SQL,
    stream_grading_sessions: results_sql.GRADING_SESSIONS_SQL,
}

parametrize_streams = pytest.mark.parametrize("stream", SQL_BY_STREAM)


@parametrize_streams
def test_matches_reference_sql_on_sample_export(spark, sample, stream):
    assert_matches_sql(stream(spark, sample), sample, SQL_BY_STREAM[stream])


@parametrize_streams
def test_matches_reference_sql_on_empty_tables(spark, empty, stream):
    assert_matches_sql(stream(spark, empty), empty, SQL_BY_STREAM[stream])


# Each failure is injected in the second micro-batch, between its writes if it has two.
@pytest.mark.parametrize(
    ("stream", "feeds", "writes_before_stop"),
    [
        (stream_student_gradings, ["answers"], 1),
        (stream_school_submissions, ["answers"], 3),
        (stream_class_progress, ["answer_changes"], 5),
        (stream_first_activations, ["activations"], 1),
        (stream_first_day_response, ["answers", "assignments"], 3),
        (stream_grading_sessions, ["answers"], 1),
    ],
)
def test_output_is_unaffected_by_out_of_order_batches_and_restarts(
    spark, tmp_path, no_broadcast, stream, feeds, writes_before_stop
):
    tables = generate_messy_tables(seed=2)
    target = str(tmp_path / "live")
    source = write_export(
        tmp_path / "feed", tables, **{feed: tables[feed][::3] for feed in feeds}
    )
    for feed in feeds:
        add_file(source, feed, tables[feed][1::3])

    with stopped_after(writes_before_stop):
        stream(spark, source, target, files_per_batch=1)
    # Fail again after the batch's last write commits, but before the checkpoint records it.
    with stopped_after(0, published=True):
        stream(spark, source, target, files_per_batch=1)
    for feed in feeds:
        add_file(source, feed, tables[feed][2::3])

    assert_matches_sql(stream(spark, source, target), source, SQL_BY_STREAM[stream])


@parametrize_streams
def test_out_of_range_timestamp_does_not_block_stream(spark, tmp_path, stream):
    epoch_micros = ms("2024-01-15") * 1000
    max_long = 2**63 - 1
    source = write_export(
        tmp_path,
        users=[(7, 1)],
        activations=[(7, max_long)],
        assignments=[(1, 5, 6, None, None, max_long)],
        answers=[(1, 7, 1, ts, 1, ts) for ts in (epoch_micros, max_long, -max_long)],
        answer_changes=[(1, "put", 1, 1, 8, 1, max_long, 1, max_long)],
    )
    assert stream(spark, source).toArrow().num_rows > 0


def test_batch_rewrites_only_affected_day_partitions(spark, tmp_path):
    source = write_export(
        tmp_path / "feed", answers=[(1, 7, 1, 1, 1, ms("2024-01-15T10:00"))]
    )

    def run_and_get_first_day_files():
        stream_student_gradings(spark, source, str(tmp_path))
        return (
            StoredTable(spark, f"{tmp_path}/live_student_gradings")
            .read([DAY])
            .inputFiles()
        )

    files_before = run_and_get_first_day_files()
    add_file(source, "answers", [(1, 7, 1, 1, 1, ms("2024-01-16T10:00"))])

    assert run_and_get_first_day_files() == files_before != []


def test_late_grading_merges_sessions_across_week_boundary(spark, tmp_path):
    first_ms, middle_ms, last_ms = map(
        ms, ["2024-01-14T23:40", "2024-01-15T00:10", "2024-01-15T00:40"]
    )
    source = write_export(
        tmp_path / "feed",
        assignments=[{"assignment_id": 1, "teacher_id": 5}],
        answers=[(1, 7, 1, 1, 1, checked_ms) for checked_ms in (first_ms, last_ms)],
    )
    assert stream_grading_sessions(spark, source, str(tmp_path)).count() == 2

    add_file(source, "answers", [(1, None, 0, 0, 1, middle_ms)])

    assert stream_grading_sessions(spark, source, str(tmp_path)).collect() == [
        (5, first_ms, last_ms, 3)
    ]


def test_stale_change_does_not_overwrite_newer_change(spark, tmp_path):
    source = write_export(
        tmp_path / "feed",
        assignments=[{"assignment_id": 1, "teacher_id": 5, "class_id": 6}],
        answers=[(1, 7, 1, 1, 0, 0)] * 2,
    )

    def apply_change(*change):
        add_file(source, "answer_changes", [change])
        return stream_class_progress(spark, source, str(tmp_path)).collect()

    assert apply_change(20, "delete", 1, 1, 7, None, None, None, None) == []
    assert apply_change(10, "put", 1, 1, 7, 1, 1, 1, 1) == []
    assert apply_change(30, "put", 1, 1, 7, 1, 1, None, None) == [(5, 6, 1, 0, 1)]


def get_table_files(spark, path):
    return set(StoredTable(spark, path).read().inputFiles())


def test_uploads_are_buffered_only_for_unknown_assignments(spark, tmp_path):
    start_ms = ms("2024-01-15")
    weeks_later_ms = ms("2024-03-01")
    source = write_export(
        tmp_path / "feed",
        assignments=[(1, 5, 6, None, None, start_ms), (2, 5, 6, None, None, None)],
        answers=[
            (900, 7, 1, start_ms + 1),
            (900, 7, 1, weeks_later_ms),
            (5000, 7, 1, start_ms),
        ],
    )

    def run_and_get_unmatched_ids():
        stream_first_day_response(spark, source, str(tmp_path))
        table = StoredTable(spark, f"{tmp_path}/live_first_day_response_unmatched")
        return collect_sorted_column(table.read(), "assignment_id")

    assert run_and_get_unmatched_ids() == [900, 900, 5000]
    response_files = get_table_files(spark, f"{tmp_path}/live_first_day_response")
    add_file(
        source,
        "answers",
        [(known_id, 7, 1, weeks_later_ms) for known_id in (1, 2)] * 50,
    )
    assert run_and_get_unmatched_ids() == [900, 900, 5000]
    assert (
        get_table_files(spark, f"{tmp_path}/live_first_day_response") == response_files
    )
    add_file(source, "assignments", [(900, 5, 6, None, None, start_ms)])
    assert run_and_get_unmatched_ids() == [5000]


@pytest.mark.parametrize(
    ("stream", "table", "feed", "row"),
    [
        (stream_first_activations, "live_first_activations", "activations", (300, 1)),
        (
            stream_class_progress,
            "live_class_progress",
            "answer_changes",
            (1, "put", 1, 300, 8),
        ),
        (
            stream_first_day_response,
            "live_first_day_response",
            "answers",
            (300, 8, 1, 10),
        ),
    ],
)
def test_single_row_batch_rewrites_one_range_partition(
    spark, tmp_path, stream, table, feed, row
):
    ids = range(0, 1000, 100)
    source = write_export(
        tmp_path / "feed",
        users=[(key,) for key in ids],
        activations=[(key, 9) for key in ids],
        assignments=[(key, 5, key, None, None, 9) for key in ids],
        answers=[(key, 7, 1, 9) for key in ids],
    )
    stream(spark, source, str(tmp_path))
    files_before = get_table_files(spark, f"{tmp_path}/{table}")

    add_file(source, feed, [row])
    assert_matches_sql(
        stream(spark, source, str(tmp_path)), source, SQL_BY_STREAM[stream]
    )

    assert len(files_before) == len(ids)
    assert len(files_before - get_table_files(spark, f"{tmp_path}/{table}")) == 1


def test_stream_starts_with_empty_source_directories(spark, tmp_path):
    source = tmp_path / "feed"
    for feed in ("assignments", "answers"):
        (source / f"{feed}.parquet").mkdir(parents=True)

    assert stream_first_day_response(spark, str(source), str(tmp_path)).collect() == []


def test_partition_count_stays_bounded_after_small_initial_batch(spark, tmp_path):
    def make_assignments(ids):
        return [(key, 5, 6, None, None, 9) for key in ids]

    source = write_export(tmp_path / "feed", assignments=make_assignments(range(100)))
    stream_first_day_response(spark, source, str(tmp_path))
    add_file(source, "assignments", make_assignments([*range(100, 50_000), 2**62]))
    add_file(source, "answers", [(key, 7, 1, 10) for key in range(0, 90_000, 9)])

    with stopped_after(1):
        stream_first_day_response(spark, source, str(tmp_path))
    result_df = stream_first_day_response(spark, source, str(tmp_path))

    assert_matches_sql(result_df, source, results_sql.FIRST_DAY_RESPONSE_SQL)
    for table in ("live_first_day_response", "live_first_day_response_unmatched"):
        assert 4 <= len(StoredTable(spark, f"{tmp_path}/{table}").partitions()) <= 16
