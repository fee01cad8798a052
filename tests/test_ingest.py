"""Tests for loading, merging, validating and storing the source tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chalkline import StoredTable, Tables, load_tables
from chalkline.operators import changes
from chalkline.plans.history import answer_history
from chalkline.plans.history_sql import ANSWER_HISTORY_SQL
from chalkline.plans.metrics import school_registrations
from chalkline.plans.quality import ACCEPTED, answer_validation
from chalkline.plans.reports import school_usage_report
from chalkline.sources.schemas import ANSWER_COLUMNS, SourceError
from chalkline.streaming.daily_counts import stream_school_submissions
from tests.support.compare import to_multiset
from tests.support.edge import TABLES
from tests.support.tables import add_file, write_export

SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "32k"}


@pytest.fixture
def without_areas(tmp_path):
    export_dir = tmp_path / "export"
    for name, rows in TABLES.items():
        if name != "areas":
            add_file(export_dir, name, rows)
    return export_dir


def test_tables_load_from_dataframes_or_catalog(spark, edge):
    users = load_tables(spark, edge).users
    users.selectExpr("*", "1 AS extra").createOrReplaceGlobalTempView("users")
    expected = to_multiset(school_registrations(spark, edge))

    for tables in (
        Tables.from_frames({"users": users}),
        Tables.from_catalog(spark, "global_temp"),
    ):
        assert to_multiset(school_registrations(spark, tables)) == expected
    with pytest.raises(SourceError, match="users.role is missing"):
        school_registrations(spark, Tables.from_frames({"users": users.drop("role")}))


def test_union_of_accepted_and_quarantined_answers_equals_input(spark, messy, tmp_path):
    quarantined = answer_validation(spark, messy, str(tmp_path))
    accepted = StoredTable(spark, f"{tmp_path}/validated_answers").read([ACCEPTED])

    combined = to_multiset(accepted.select(ANSWER_COLUMNS)) + to_multiset(
        quarantined.select(ANSWER_COLUMNS)
    )
    assert combined == to_multiset(load_tables(spark, messy).answers)
    assert accepted.filter("reason IS NOT NULL").count() == 0
    assert quarantined.select("reason").distinct().count() == 7


@pytest.mark.parametrize("job", [school_usage_report, stream_school_submissions])
def test_missing_column_raises_error_with_column_name(spark, tmp_path, job):
    source = write_export(tmp_path, TABLES)
    (file,) = (tmp_path / "answers.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("is_uploaded"), file)

    with pytest.raises(SourceError, match="answers.is_uploaded is missing"):
        job(spark, source)


def test_late_arriving_put_is_inserted_between_answer_versions(spark, tmp_path):
    def merge_history(export_name, *change_log):
        source = write_export(
            tmp_path / export_name,
            answers=[(1, 7, 0, 0, 0, 0)],
            answer_changes=change_log,
        )
        return {
            row[6:] for row in answer_history(spark, source, str(tmp_path)).collect()
        }

    assert merge_history("first", (20, "delete", 2000, 1, 7)) == {
        (None, None, 2000, "delete")
    }
    assert merge_history("second", (10, "put", 1000, 1, 7), (30, "put", 900, 1, 7)) == {
        (None, None, 1000, "put"),
        (10, 1000, 2000, "delete"),
        (30, 900, None, None),
    }
