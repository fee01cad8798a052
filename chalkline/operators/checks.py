"""Inline data quality checks on the rows that a job already reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.sources.schemas import SCHEMAS
from chalkline.sources.sizes import fits_one_task


def unique(table_name: str, df: DataFrame) -> DataFrame:
    """Return lookup rows with a uniqueness check on the first column, the table's key.

    A duplicate key would silently double-count every metric joined to it, so it fails the job with
    an error naming the table and key. Rows with a null key are dropped, since they never match.
    The check needs no extra scan and shares the join's shuffle. A broadcast table is shuffled just
    for the check, unless all of its keys fit in one task.
    """
    key_col, *value_cols = df.columns
    df = df.filter(F.col(key_col).isNotNull())
    row_count = F.col("_found")
    if fits_one_task(df):
        # These rows will be gathered in one place anyway, so coalesce to avoid a shuffle.
        df = df.coalesce(1)
    template = f"ambiguous lookup: {table_name} has %d rows with {SCHEMAS[table_name].names[0]} %d"
    message = F.format_string(template, row_count, key_col)
    return (
        df.groupBy(key_col)
        .agg(
            F.count("*").alias("_found"),
            *(F.first(name).alias(name) for name in value_cols),
        )
        .filter(F.when(row_count == 1, True).otherwise(F.raise_error(message)))
        .drop("_found")
    )
