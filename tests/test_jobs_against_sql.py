"""Compare every batch job that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from chalkline.plans import (
    browsing,
    browsing_sql,
    content,
    content_sql,
    day_summaries,
    day_summaries_sql,
    families,
    families_sql,
    grading,
    grading_sql,
    history,
    history_sql,
    layouts,
    layouts_sql,
    metrics,
    metrics_sql,
    networks,
    networks_sql,
    nights,
    nights_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    restatements,
    restatements_sql,
    schools,
    schools_sql,
    searches,
    searches_sql,
    students,
    students_sql,
    summaries,
    summaries_sql,
    timing,
    timing_sql,
    wide,
    wide_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.tables import ms

SQL_BY_JOB = {
    reports.school_usage_report: reports_sql.SCHOOL_USAGE_REPORT_SQL,
    reports.teacher_class_report: reports_sql.TEACHER_CLASS_REPORT_SQL,
    reports.school_report_by_names: reports_sql.SCHOOL_REPORT_BY_NAMES_SQL,
    reports.teacher_report_by_name: reports_sql.TEACHER_REPORT_BY_NAME_SQL,
    reports.school_report_page: reports_sql.SCHOOL_REPORT_PAGE_SQL,
    reports.school_report_local_time: reports_sql.SCHOOL_REPORT_LOCAL_TIME_SQL,
    reports.school_report_deep_page: reports_sql.SCHOOL_REPORT_ALL_PAGES_SQL,
    nights.nightly_reports_run: nights_sql.NIGHTLY_REPORTS_SQL,
    nights.teacher_report_local_time: nights_sql.TEACHER_REPORT_LOCAL_TIME_SQL,
    browsing.school_report_browse: browsing_sql.SCHOOL_CURSOR_PAGES_SQL,
    browsing.teacher_report_browse: browsing_sql.TEACHER_CURSOR_PAGES_SQL,
    searches.school_people_drilldown: searches_sql.SCHOOL_PEOPLE_SQL,
    searches.name_search_index: searches_sql.NAME_MATCHES_SQL,
    day_summaries.school_report_from_summaries: day_summaries_sql.SCHOOL_REPORT_PER_REQUEST_SQL,
    day_summaries.teacher_report_from_summaries: day_summaries_sql.TEACHER_REPORT_PER_REQUEST_SQL,
    reports.teacher_report_page: reports_sql.TEACHER_REPORT_PAGE_SQL,
    reports.school_report_requests: reports_sql.SCHOOL_REPORT_REQUESTS_SQL,
    reports.teacher_report_requests: reports_sql.TEACHER_REPORT_REQUESTS_SQL,
    reports.rejected_report_requests: reports_sql.REJECTED_REPORT_REQUESTS_SQL,
    reports.school_usage_daily: reports_sql.SCHOOL_USAGE_DAILY_SQL,
    reports.teacher_class_weekly: reports_sql.TEACHER_CLASS_WEEKLY_SQL,
    summaries.area_usage_totals: summaries_sql.AREA_USAGE_TOTALS_SQL,
    summaries.top_schools_by_province: summaries_sql.TOP_SCHOOLS_BY_PROVINCE_SQL,
    summaries.school_report_reconciliation: summaries_sql.SCHOOL_REPORT_RECONCILIATION_SQL,
    metrics.school_assignments: metrics_sql.SCHOOL_ASSIGNMENTS_SQL,
    metrics.school_submissions: metrics_sql.SCHOOL_SUBMISSIONS_SQL,
    metrics.school_gradings: metrics_sql.SCHOOL_GRADINGS_SQL,
    metrics.school_parent_activations: metrics_sql.SCHOOL_PARENT_ACTIVATIONS_SQL,
    metrics.school_registrations: metrics_sql.SCHOOL_REGISTRATIONS_SQL,
    metrics.school_role_activations: metrics_sql.SCHOOL_ROLE_ACTIVATIONS_SQL,
    metrics.school_active_teachers: metrics_sql.SCHOOL_ACTIVE_TEACHERS_SQL,
    metrics.populated_schools: metrics_sql.POPULATED_SCHOOLS_SQL,
    metrics.class_assignments: metrics_sql.CLASS_ASSIGNMENTS_SQL,
    metrics.class_submissions: metrics_sql.CLASS_SUBMISSIONS_SQL,
    metrics.class_gradings: metrics_sql.CLASS_GRADINGS_SQL,
    metrics.active_teacher_classes: metrics_sql.ACTIVE_TEACHER_CLASSES_SQL,
    metrics.student_gradings: metrics_sql.STUDENT_GRADINGS_SQL,
    history.answer_history: history_sql.ANSWER_HISTORY_SQL,
    history.answers_as_of: history_sql.ANSWERS_AS_OF_SQL,
    history.school_report_as_of: history_sql.SCHOOL_REPORT_AS_OF_SQL,
    wide.answer_wide_table: wide_sql.WIDE_ANSWERS_SQL,
    wide.answer_wide_coverage: wide_sql.WIDE_COVERAGE_SQL,
    layouts.bucketed_tables_store: layouts_sql.BUCKETED_ROW_COUNTS_SQL,
    layouts.school_report_from_buckets: reports_sql.SCHOOL_USAGE_REPORT_SQL,
    layouts.teacher_report_from_buckets: reports_sql.TEACHER_CLASS_REPORT_SQL,
    layouts.school_report_from_clustered: reports_sql.SCHOOL_USAGE_REPORT_SQL,
    day_summaries.school_requests_from_summaries: reports_sql.SCHOOL_REPORT_REQUESTS_SQL,
    day_summaries.teacher_requests_from_summaries: reports_sql.TEACHER_REPORT_REQUESTS_SQL,
    quality.answer_validation: quality_sql.QUARANTINED_ANSWERS_SQL,
    quality.source_link_audit: quality_sql.SOURCE_LINK_AUDIT_SQL,
    quality.latest_answers: quality_sql.LATEST_ANSWERS_SQL,
    quality.repeated_assignments: quality_sql.REPEATED_ASSIGNMENTS_SQL,
    quality.class_seat_audit: quality_sql.CLASS_SEAT_AUDIT_SQL,
    restatements.school_report_restatement: restatements_sql.SCHOOL_REPORT_RESTATEMENT_SQL,
    restatements.grading_lateness: restatements_sql.GRADING_LATENESS_SQL,
    timing.local_day_activity: timing_sql.LOCAL_DAY_ACTIVITY_SQL,
    timing.activity_by_hour: timing_sql.ACTIVITY_BY_HOUR_SQL,
    schools.school_week_comparison: schools_sql.SCHOOL_WEEK_COMPARISON_SQL,
    schools.school_active_students_rolling: schools_sql.SCHOOL_ACTIVE_STUDENTS_ROLLING_SQL,
    schools.school_adoption_curve: schools_sql.SCHOOL_ADOPTION_CURVE_SQL,
    schools.school_activity_anomalies: schools_sql.SCHOOL_ACTIVITY_ANOMALIES_SQL,
    students.student_activation_funnel: students_sql.STUDENT_ACTIVATION_FUNNEL_SQL,
    students.student_retention_cohorts: students_sql.STUDENT_RETENTION_COHORTS_SQL,
    students.student_submission_streaks: students_sql.STUDENT_SUBMISSION_STREAKS_SQL,
    students.missing_submissions: students_sql.MISSING_SUBMISSIONS_SQL,
    families.parent_child_matches: families_sql.PARENT_CHILD_MATCHES_SQL,
    families.parent_engagement: families_sql.PARENT_ENGAGEMENT_SQL,
    families.household_accounts: families_sql.HOUSEHOLD_ACCOUNTS_SQL,
    grading.assignment_completion: grading_sql.ASSIGNMENT_COMPLETION_SQL,
    grading.grading_backlog: grading_sql.GRADING_BACKLOG_SQL,
    grading.school_backlog_daily: grading_sql.SCHOOL_BACKLOG_DAILY_SQL,
    grading.grading_turnaround: grading_sql.GRADING_TURNAROUND_SQL,
    grading.lapsed_teachers: grading_sql.LAPSED_TEACHERS_SQL,
    content.platform_content_usage: content_sql.PLATFORM_CONTENT_USAGE_SQL,
    content.platform_content_pairs: content_sql.PLATFORM_CONTENT_PAIRS_SQL,
    content.subject_grade_usage: content_sql.SUBJECT_GRADE_USAGE_SQL,
    networks.class_groups: networks_sql.CLASS_GROUPS_SQL,
    networks.homework_sharing_rank: networks_sql.HOMEWORK_SHARING_RANK_SQL,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_export(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_dirty_skewed_data_without_broadcast_joins(
    spark, messy, no_broadcast, job
):
    assert_matches_sql(job(spark, messy), messy, SQL_BY_JOB[job])


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty, job):
    assert_matches_sql(job(spark, empty), empty, SQL_BY_JOB[job])
