"""Approximate metrics stay within tolerance, and the audit sample is unbiased and reproducible."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import sqrt

import pytest

from chalkline import load_tables
from chalkline.plans import estimates, estimates_sql
from chalkline.plans.grading import grading_audit_sample
from chalkline.plans.grading_sql import AUDIT_POPULATION_SQL
from tests.support.compare import to_multiset, run_sql
from tests.support.tables import ms, write_export

parametrize_count_jobs = pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (
            estimates.approx_monthly_active_students,
            estimates_sql.EXACT_MONTHLY_ACTIVE_STUDENTS_SQL,
        ),
        (estimates.approx_range_reach, estimates_sql.EXACT_RANGE_REACH_SQL),
    ],
    ids=["monthly", "ranges"],
)


def assert_close_counts(estimates_df, source, exact_sql):
    approx_counts = {row[:-1]: row[-1] for row in estimates_df.collect()}
    exact_counts = {row[:-1]: row[-1] for row in run_sql(source, exact_sql)}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


@parametrize_count_jobs
def test_distinct_student_counts_are_within_five_percent(
    spark, any_source, job, exact_sql
):
    assert_close_counts(job(spark, any_source), any_source, exact_sql)


@parametrize_count_jobs
def test_sketches_stay_accurate_at_high_cardinality(spark, tmp_path, job, exact_sql):
    student_ids = range(60_000)
    timestamps = [ms("2024-01-15"), ms("2024-01-16T23:59:59.999")]
    source = write_export(
        tmp_path,
        schools=[(school_id, None, 1, school_id, None) for school_id in range(3)],
        users=[(student_id, student_id % 3) for student_id in student_ids],
        answers=[
            (1, student_id, 1, ts) for student_id in student_ids for ts in timestamps
        ],
        report_requests=[(1, None, timestamps[0] // 1000, timestamps[1] // 1000)],
    )
    assert_close_counts(job(spark, source), source, exact_sql)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_source):
    waits_by_grade = dict(run_sql(any_source, estimates_sql.WAITS_BY_GRADE_SQL))

    rows = estimates.approx_grading_turnaround(spark, any_source).collect()

    assert {row[0]: row[1] for row in rows} == {
        key: len(waits) for key, waits in waits_by_grade.items()
    }
    for grade, grading_count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, wait in zip([0.5, 0.9, 0.99], quantiles):
            lower_rank = bisect_left(waits_by_grade[grade], wait)
            upper_rank = bisect_right(waits_by_grade[grade], wait)
            assert lower_rank < upper_rank
            assert (
                lower_rank / grading_count - 0.005
                <= probability
                <= upper_rank / grading_count + 0.005
            )


def get_pairs_by_school(source):
    pairs_by_school = defaultdict(list)
    for school_id, *pair in run_sql(source, AUDIT_POPULATION_SQL):
        pairs_by_school[school_id].append(tuple(pair))
    return pairs_by_school


def test_audit_samples_up_to_twenty_distinct_pairs_per_school(spark, any_source):
    pairs_by_school = get_pairs_by_school(any_source)

    sampled_rows = grading_audit_sample(spark, any_source).collect()

    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row.school_id for row in sampled_rows) == {
        school_id: min(20, len(pairs)) for school_id, pairs in pairs_by_school.items()
    }
    assert all(
        row[1:3] in pairs_by_school[row[0]]
        and row.population == len(pairs_by_school[row[0]])
        for row in sampled_rows
    )


def test_audit_sample_is_not_biased_by_id(spark, sample):
    sampled_rows = grading_audit_sample(spark, sample).collect()

    for direction in (1, -1):
        percentile_ranks = {
            pair: (rank + 0.5) / len(pairs)
            for pairs in get_pairs_by_school(sample).values()
            for rank, pair in enumerate(
                sorted(pairs, key=lambda pair: pair[::direction])
            )
        }
        mean_rank = sum(percentile_ranks[row[1:3]] for row in sampled_rows) / len(
            sampled_rows
        )
        assert abs(mean_rank - 0.5) <= 1.5 / sqrt(len(sampled_rows))


def test_audit_sample_depends_on_seed_not_row_order_or_duplicates(spark, messy):
    tables = load_tables(spark, messy)
    reordered_tables = tables.with_answers(
        tables.answers.union(tables.answers).orderBy("checked_ms")
    )
    sampled_rows = to_multiset(grading_audit_sample(spark, tables, size=3, seed=5))

    assert (
        to_multiset(grading_audit_sample(spark, reordered_tables, size=3, seed=5))
        == sampled_rows
    )
    assert (
        to_multiset(grading_audit_sample(spark, tables, size=3, seed=6)) != sampled_rows
    )
