"""Tests for the physical plan properties that determine how the reports scale to large tables."""

import re
from pathlib import Path

import pytest

from chalkline.plans import grading, metrics, reports, schools, students, summaries
from chalkline.sources.scratch import get_shared_folder
from tests.support.tables import ms


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_answer_scans(plan: str) -> list[str]:
    scans = re.findall(r"\(\d+\) Scan parquet.*?ReadSchema: \S+", plan, flags=re.DOTALL)
    return [scan for scan in scans if "answers.parquet" in scan]


@pytest.mark.parametrize(
    "report", [reports.school_usage_report, reports.teacher_class_report]
)
def test_date_filter_is_pushed_down_to_every_answers_scan(
    spark, sample, plan_of, report
):
    scans = get_answer_scans(plan_of(report(spark, sample)))

    assert scans
    for scan in scans:
        assert re.search(
            rf"PushedFilters: .*GreaterThanOrEqual\(\w+,{ms('2024-01-15')}\)", scan
        )


def test_metric_scan_prunes_unused_columns(spark, sample, plan_of):
    (scan,) = get_answer_scans(plan_of(metrics.school_submissions(spark, sample)))
    assert scan.endswith("struct<student_id:bigint,is_uploaded:int,uploaded_ms:bigint>")


@pytest.mark.parametrize(
    "job",
    [
        reports.school_usage_report,
        reports.teacher_class_report,
        schools.school_active_students_rolling,
        students.missing_submissions,
        grading.grading_turnaround,
    ],
)
def test_plan_has_no_forced_broadcast_or_single_partition(
    spark, messy, no_broadcast, plan_of, job
):
    plan = plan_of(job(spark, messy))
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    "job", [summaries.top_schools_by_province, grading.grading_audit_sample]
)
def test_top_k_limit_is_applied_before_shuffle(spark, messy, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, messy)))


def test_school_search_filters_users_before_aggregation(spark, messy):
    report = reports.school_usage_report(spark, messy, school="school")

    plan = report._jdf.queryExecution().optimizedPlan().toString()

    assert re.search(
        r"Aggregate \[school_id#.*Join LeftSemi, \(school_id#", plan, flags=re.DOTALL
    )


def test_teacher_report_does_not_materialize_intermediate_results(
    spark, messy, no_broadcast
):
    paths_before = set(Path(get_shared_folder(spark)).glob("step-*"))

    reports.teacher_class_report(spark, messy).collect()

    assert set(Path(get_shared_folder(spark)).glob("step-*")) == paths_before
