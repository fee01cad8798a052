"""School and teacher reports over arbitrary periods."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.numbers import null_to_zero
from chalkline.functions.search import is_filter, name_matches
from chalkline.operators.checks import unique
from chalkline.operators.class_metrics import class_measures, with_class_location
from chalkline.operators.joins import lookup_join
from chalkline.operators.periods import Periods
from chalkline.operators.school_metrics import school_measures
from chalkline.operators.scopes import prune_tables_by_teachers
from chalkline.sources.tables import Tables

SCHOOL_MEASURES = [
    "activated_teachers",
    "activated_students",
    "registrations",
    "activated_parents",
    "assigning_teachers",
    "assigned_seats",
    "submissions",
    "submitting_students",
    "gradings",
    "graded_students",
    "active_students",
    "student_actions",
    "active_teachers",
    "teacher_actions",
]
SCHOOL_REPORT_COLUMNS = ["province_id", "city_id", "school_id", *SCHOOL_MEASURES]

TEACHER_REPORT_COLUMNS = [
    "province_id",
    "city_id",
    "school_id",
    "teacher_id",
    "phone",
    "grade_id",
    "class_id",
    "subject_id",
    "assignments",
    "submissions",
    "gradings",
    "graded_students",
    "platform_assignments",
]


def school_usage_report(
    tables: Tables,
    periods: Periods,
    province: str | None = None,
    city: str | None = None,
    school: str | None = None,
) -> DataFrame:
    """Return one row per period and active school, optionally filtered by name substrings.

    ``assigned_seats`` is null where homework was assigned but no seats were recorded.
    ``teacher_actions`` is seats plus gradings if the school has an uploaded answer whose check
    time falls in the period, and 0 otherwise. All measures are attributed through the school's
    accounts, so a school without accounts never appears.
    """
    matched_schools = find_schools_by_name(tables, province, city, school)
    measures = school_measures(tables, periods, matched_schools)
    return build_school_report(
        measures,
        tables.schools if matched_schools is None else matched_schools,
        periods,
    )


def find_schools_by_name(
    tables: Tables, province: str | None, city: str | None, school: str | None
) -> DataFrame | None:
    """Return the schools matching all three name filters, or ``None`` if no filter is active."""
    if not any(map(is_filter, (province, city, school))):
        return None
    schools = tables.schools
    for key, search_text in (("province_id", province), ("city_id", city)):
        if is_filter(search_text):
            schools = filter_by_name(schools, key, tables.areas, search_text)
    if is_filter(school):
        schools = schools.filter(name_matches("school_name", F.lit(school)))
    return schools


def build_school_report(
    measures: DataFrame, schools: DataFrame, periods: Periods
) -> DataFrame:
    """Add derived columns and location to the seven school metrics, and drop inactive schools."""
    locations = unique("schools", schools.select("school_id", "province_id", "city_id"))
    seats = F.col("assigned_seats")
    gradings = F.col("gradings")
    derived_columns = {
        "assigned_seats": F.when(F.col("assigning_teachers") > 0, seats).otherwise(0),
        "gradings": null_to_zero("gradings"),
        "active_students": F.col("submitting_students"),
        "student_actions": F.col("submissions"),
        "teacher_actions": F.coalesce(
            F.coalesce(seats, F.lit(0.0)) + gradings, F.lit(0.0)
        ),
    }
    return (
        measures.withColumns(derived_columns)
        .filter(_any_nonzero(SCHOOL_MEASURES))
        .join(locations, "school_id")
        .select(*periods.keys, *SCHOOL_REPORT_COLUMNS)
    )


def teacher_class_report(
    tables: Tables, periods: Periods, teacher: str | None = None
) -> DataFrame:
    """Return one row per period, teacher and class with assignments or submissions, uncapped.

    The school comes from the class, not the teacher. Rows with a null or unknown teacher are kept
    with an empty ``phone``. ``teacher`` is trimmed and matched as a substring of the name.
    """
    return named_teacher_report(tables, periods, teacher).drop("full_name")


def named_teacher_report(
    tables: Tables, periods: Periods, teacher: str | None = None
) -> DataFrame:
    """Return the teacher report with ``full_name`` included for downstream filtering."""
    if not is_filter(teacher):
        return build_teacher_report(class_measures(tables, periods), tables, periods)
    matched_users = tables.users.filter(
        name_matches("full_name", F.lit(teacher), trim=True)
    )
    tables = prune_tables_by_teachers(tables, matched_users)
    return build_teacher_report(
        class_measures(tables, periods), tables, periods, only=matched_users
    )


def build_teacher_report(
    measures: DataFrame, tables: Tables, periods: Periods, only: DataFrame | None = None
) -> DataFrame:
    """Build the named report from the three class metrics; ``only`` limits it to given users."""
    active_pairs = measures.filter(
        _any_nonzero(["assignments", "submissions", "gradings"])
    )
    users, join_type = (tables.users, "left") if only is None else (only, "inner")
    teachers = users.selectExpr(
        "user_id AS teacher_id", "bound_phone", "subject_id", "full_name"
    )
    teachers = unique("users", teachers).withColumn("known", F.lit(True))
    return (
        lookup_join(
            with_class_location(active_pairs, tables),
            teachers,
            "teacher_id",
            join_type,
            spot_in=tables.assignments,
        )
        .withColumn("phone", F.when(F.col("known"), F.col("bound_phone")).otherwise(""))
        .select(*periods.keys, *TEACHER_REPORT_COLUMNS, "full_name")
    )


def filter_by_name(
    df: DataFrame, key: str, name_lookup: DataFrame, search_text: str | None
) -> DataFrame:
    """Keep rows whose ``key`` maps to a name containing ``search_text`` in the (id, name) lookup."""
    if not is_filter(search_text):
        return df
    matched_keys = (
        name_lookup.toDF(key, "name")
        .filter(name_matches("name", F.lit(search_text)))
        .select(key)
    )
    return lookup_join(df, matched_keys, key, "left_semi").select(df.columns)


def _any_nonzero(measures: Iterable[str]) -> Column:
    return reduce(or_, (F.col(measure) != 0 for measure in measures))
