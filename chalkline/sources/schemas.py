"""Schemas of the platform's tables. ``*_ms`` columns hold epoch milliseconds."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_BIGINT = LongType()
_INT = IntegerType()
_STRING = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ANSWER_COLUMNS = {
    "assignment_id": _BIGINT,
    "student_id": _BIGINT,
    "is_uploaded": _INT,
    "uploaded_ms": _BIGINT,
    "is_checked": _INT,
    "checked_ms": _BIGINT,
}

SOURCE_SCHEMAS = {
    "answers": _build_schema(**_ANSWER_COLUMNS),
    "assignments": _build_schema(
        assignment_id=_BIGINT,
        teacher_id=_BIGINT,
        class_id=_BIGINT,
        homework_id=_BIGINT,
        member_total=_BIGINT,
        created_ms=_BIGINT,
    ),
    "homeworks": _build_schema(homework_id=_BIGINT, platform_id=_BIGINT),
    "users": _build_schema(
        user_id=_BIGINT,
        school_id=_BIGINT,
        role=_INT,
        status=_INT,
        created_ms=_BIGINT,
        phone=_STRING,
        child_phone=_STRING,
        bound_phone=_STRING,
        full_name=_STRING,
        subject_id=_BIGINT,
    ),
    "activations": _build_schema(user_id=_BIGINT, first_ms=_BIGINT),
    "class_members": _build_schema(user_id=_BIGINT, class_id=_BIGINT),
    "classes": _build_schema(class_id=_BIGINT, school_id=_BIGINT, grade_id=_BIGINT),
    "schools": _build_schema(
        school_id=_BIGINT,
        school_name=_STRING,
        province_id=_BIGINT,
        city_id=_BIGINT,
        county_id=_BIGINT,
    ),
    "areas": _build_schema(area_id=_BIGINT, area_name=_STRING),
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "answer_changes": _build_schema(
        change_id=_BIGINT, change_kind=_STRING, changed_ms=_BIGINT, **_ANSWER_COLUMNS
    ),
    "report_requests": _build_schema(
        request_id=_BIGINT,
        report_kind=_STRING,
        start_s=_BIGINT,
        end_s=_BIGINT,
        province_text=_STRING,
        city_text=_STRING,
        school_text=_STRING,
        teacher_text=_STRING,
        sort_by=_STRING,
        page_no=_INT,
    ),
}

ANSWER_COLUMNS = list(_ANSWER_COLUMNS)
ANSWER_KEY = ["assignment_id", "student_id"]
# Flags tombstone rows in the merge-on-read table.
DELETED = "deleted"


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


def find_schema_problems(table: str, actual_schema: StructType) -> list[str]:
    """List missing columns and type mismatches in ``actual_schema``. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    problems = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            problems.append(f"column {table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            problems.append(
                f"column {table}.{field.name} is {actual_types[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    return problems
