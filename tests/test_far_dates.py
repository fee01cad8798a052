"""Timestamps at and beyond Python's maximum date map to the correct dates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chalkline.functions.dates import DAY_MS, HOUR_MS, local_epoch_day, day_start_ms
from chalkline.plans import estimates, quality, restatements, schools, students, timing
from chalkline.streaming.daily_counts import stream_student_gradings
from tests.support.compare import collect_sorted_column
from tests.support.tables import ms, write_export

MAX_DATE_TIMESTAMPS = [ms("9999-12-30T10:00"), ms("9999-12-31T10:00")]
TIMESTAMP_MICROS = ms("2024-01-15") * 1000
EXPECTED_DATE_STRINGS = ["+56008-01-27", "9999-12-30", "9999-12-31"]


def write_export_with_timestamps(folder, timestamps):
    return write_export(
        folder,
        users=[(i, 1, 0, 1, ts) for i, ts in enumerate(timestamps, 7)],
        schools=[(1, None, 1)],
        assignments=[(i, 5, 6, 7, 1, ts) for i, ts in enumerate(timestamps)],
        answers=[(1, 7, 1, ts, 1, ts) for ts in timestamps],
        answer_changes=[
            (i, "put", 1, 1, i, 1, ts, 1, ts) for i, ts in enumerate(timestamps)
        ],
    )


def get_distinct_days(df):
    return collect_sorted_column(
        df.select(F.col("stat_day").cast("string")).distinct(), "stat_day"
    )


def test_max_date_is_distinct_from_previous_day(spark, tmp_path):
    source = write_export_with_timestamps(tmp_path, MAX_DATE_TIMESTAMPS)

    streaks_df = students.student_submission_streaks(spark, source)

    assert streaks_df.collect() == [
        (7, 2, 1, 2, date(9999, 12, 30), date(9999, 12, 31))
    ]
    assert quality.repeated_assignments(spark, source).collect() == []
    assert restatements.grading_lateness(spark, source).count() == 2


@pytest.mark.parametrize("job", [schools.school_adoption_curve])
def test_far_future_timestamps_map_to_correct_dates(spark, tmp_path, job):
    assert (
        get_distinct_days(
            job(
                spark,
                write_export_with_timestamps(
                    tmp_path, [*MAX_DATE_TIMESTAMPS, TIMESTAMP_MICROS]
                ),
            )
        )
        == EXPECTED_DATE_STRINGS
    )


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_monthly_active_students,
        students.student_retention_cohorts,
        students.student_submission_streaks,
        timing.activity_by_hour,
        timing.local_day_activity,
    ],
)
def test_jobs_handle_extreme_timestamps(spark, tmp_path, job):
    source = write_export_with_timestamps(
        tmp_path, [TIMESTAMP_MICROS, 2**63 - 1, -(2**63)]
    )
    assert job(spark, source).toArrow().num_rows > 0


def test_daylight_saving_applies_to_far_future_dates(spark):
    summer_midnight_ms = ms("2024-07-01") + 4 * HOUR_MS + 2500 * 146_097 * DAY_MS
    timestamps_df = spark.createDataFrame(
        [(summer_midnight_ms - 1,), (summer_midnight_ms,)], "ms long"
    )

    epoch_day = local_epoch_day("ms", "America/New_York")

    assert timestamps_df.select(
        day_start_ms(epoch_day, "America/New_York")
    ).collect() == [
        (summer_midnight_ms - DAY_MS,),
        (summer_midnight_ms,),
    ]
