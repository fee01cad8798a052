"""Duplicate keys raise an error naming the key instead of inflating metrics, with no extra scan."""

import pytest

from chalkline import StoredTable, load_tables
from chalkline.operators.checks import unique
from chalkline.plans.reports import school_usage_report, teacher_class_report
from chalkline.plans.wide import answer_wide_coverage, answer_wide_table
from tests.support.compare import to_multiset
from tests.support.edge import NOON_MS, DAY_START_MS, TABLES
from tests.support.tables import add_file, write_export
from tests.support.work import get_executed_plan, nodes

# Primary key of the first row in each table.
FIRST_KEYS = {
    "users": "user_id 101",
    "assignments": "assignment_id 1",
    "schools": "school_id 1",
    "classes": "class_id 10",
    "homeworks": "homework_id 1",
}


def write_export_with_duplicate_row(folder, table):
    source = write_export(folder, TABLES)
    add_file(source, table, TABLES[table][:1])
    return source


def raises_duplicate_key_error(table):
    return pytest.raises(
        Exception, match=f"{table} has 2 rows with {FIRST_KEYS[table]}\\b"
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (job, table)
        for job in (teacher_class_report, answer_wide_table)
        for table in FIRST_KEYS
    ]
    + [(school_usage_report, table) for table in ("users", "assignments", "schools")],
)
def test_duplicate_key_error_identifies_table_and_key(spark, tmp_path, job, table):
    with raises_duplicate_key_error(table):
        job(spark, write_export_with_duplicate_row(tmp_path, table)).collect()


def test_uniqueness_check_adds_no_scan_or_shuffle_to_join(spark, edge, no_broadcast):
    tables = load_tables(spark, edge)

    def count_scans_and_shuffles(users_df):
        plan = get_executed_plan(tables.activations.join(users_df, "user_id"))
        return [len(list(nodes(plan, prefix))) for prefix in ("Scan", "Exchange")]

    assert (
        count_scans_and_shuffles(unique("users", tables.users))
        == count_scans_and_shuffles(tables.users)
        == [2, 2]
    )


def test_wide_table_is_unchanged_after_failure_and_rerun(
    spark, edge, no_broadcast, tmp_path
):
    original_rows = to_multiset(answer_wide_table(spark, edge, str(tmp_path)))

    with raises_duplicate_key_error("users"):
        answer_wide_table(
            spark,
            write_export_with_duplicate_row(tmp_path / "export", "users"),
            str(tmp_path),
        )

    assert (
        to_multiset(StoredTable(spark, f"{tmp_path}/answers_wide").read())
        == original_rows
    )
    assert to_multiset(answer_wide_table(spark, edge, str(tmp_path))) == original_rows
    assert original_rows.total() == len(TABLES["answers"])
    assert (
        original_rows[
            1,
            201,
            1,
            NOON_MS,
            1,
            NOON_MS,
            101,
            10,
            1,
            DAY_START_MS,
            77,
            5,
            7,
            1,
            1,
            1,
            1,
            11,
            111,
        ]
        == 1
    )


def test_join_coverage_is_computed_during_wide_table_write(spark, edge, tmp_path):
    answer_wide_table(spark, edge, str(tmp_path))

    coverage_df = answer_wide_coverage(spark, "no source is opened", str(tmp_path))

    assert coverage_df.inputFiles() == []
    assert {("class_id", 10, 2), ("student_school_id", 10, 2)} <= set(
        coverage_df.collect()
    )
