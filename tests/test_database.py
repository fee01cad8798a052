"""JDBC round-trip tests against an embedded, process-local database."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chalkline import load_tables
from chalkline.plans.metrics import school_submissions
from chalkline.plans.metrics_sql import SCHOOL_SUBMISSIONS_SQL
from chalkline.sources.database import Database
from chalkline.sources.schemas import SOURCE_SCHEMAS
from tests.support.compare import to_multiset, collect_sorted_column


def test_read_maps_source_names_and_widens_types(spark, edge):
    classes_df = load_tables(spark, edge).classes
    database = Database.embedded(spark)
    int_df = classes_df.select(
        *(F.col(name).cast("int") for name in classes_df.columns)
    )
    database.insert(
        int_df.toDF("ID", "SCHOOL", "GRADE"), "forms", batch_size=10, connections=1
    )
    subquery = '(SELECT ID AS "class_id", SCHOOL AS "school_id", GRADE AS "grade_id" FROM forms) f'

    mapped_database = replace(database, relations={"classes": subquery})
    actual_df = mapped_database.read(
        spark, "classes", SOURCE_SCHEMAS["classes"], "class_id", connections=2
    )

    assert actual_df.dtypes == classes_df.dtypes
    assert to_multiset(actual_df) == to_multiset(classes_df)


def test_append_deduplicates_task_retries_but_preserves_source_duplicates(
    spark, monkeypatch
):
    df = spark.range(4).selectExpr("id % 2 AS n")
    database = Database.embedded(spark)
    original_insert = Database.insert

    def insert_twice(*args, **kwargs):
        for _ in range(2):
            original_insert(*args, **kwargs)

    monkeypatch.setattr(Database, "insert", insert_twice)
    database.append_once(df, "numbers", batch_size=100, connections=2)

    assert to_multiset(
        database.read(spark, "numbers", df.schema, "n", connections=1)
    ) == to_multiset(df)


def test_failed_append_leaves_no_rows_or_staging_table(spark):
    df = spark.range(4).selectExpr("id * 20000 AS n")
    database = Database.embedded(spark)
    empty_smallint_df = df.limit(0).selectExpr("smallint(n) AS n")
    database.insert(empty_smallint_df, "numbers", batch_size=1, connections=1)

    with pytest.raises(Exception, match="outside the range"):
        database.append_once(df, "numbers", batch_size=1, connections=2)

    assert database.read(spark, "numbers", df.schema, "n", connections=1).count() == 0
    catalog_df = spark.read.jdbc(
        database.url, "SYS.SYSTABLES", properties=dict(database.options)
    )
    assert collect_sorted_column(catalog_df.filter("TABLETYPE = 'T'"), "TABLENAME") == [
        "NUMBERS"
    ]


def test_repr_omits_connection_settings():
    # The address and password are made up for the test.
    database = Database(
        "jdbc:mysql://db.invalid/school", {"password": "not-a-real-one"}
    )
    assert "not-a-real-one" not in repr(database) and "db.invalid" not in repr(database)
