"""Daily time series per school. Window partition size is bounded by the number of days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import local_date, in_date_range
from chalkline.functions.flags import is_answer_uploaded
from chalkline.functions.numbers import sum_columns
from chalkline.operators.activity import get_student_schools
from chalkline.operators.joins import lookup_join
from chalkline.sources.tables import Tables


def daily_school_submissions(
    tables: Tables, start: date, end: date, tz: str
) -> DataFrame:
    """Count ``submissions`` per full local day for each school that has any, filling gaps with 0."""
    uploads = tables.answers.filter(
        is_answer_uploaded() & in_date_range("uploaded_ms", start, end, tz)
    ).select("student_id", local_date("uploaded_ms", tz).alias("stat_day"))
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("stat_day", "count")))
    submissions = F.coalesce(F.try_element_at("by_day", "stat_day"), F.lit(0))
    return (
        lookup_join(uploads, get_student_schools(tables), "student_id")
        .groupBy("school_id", "stat_day")
        .count()
        .groupBy("school_id")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("stat_day", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .select("school_id", "stat_day", submissions.alias("submissions"))
    )


def compute_running_totals(
    deltas: DataFrame, key: str, measures: Sequence[str], start: date, end: date
) -> DataFrame:
    """Compute daily running totals from dated deltas, keeping days where any total is positive.

    An interval is encoded as +1 and -1 on two ``stat_day`` rows rather than as one row per day.
    Deltas before ``start`` form the opening balance.
    """
    window = Window.partitionBy(key).orderBy("stat_day")
    valid_until = F.coalesce(F.date_sub(F.lead("stat_day").over(window), 1), F.lit(end))
    return (
        deltas.filter(F.col("stat_day") <= end)
        .groupBy(key, F.greatest("stat_day", F.lit(start)).alias("stat_day"))
        .agg(*sum_columns(*measures))
        .select(
            key,
            "stat_day",
            valid_until.alias("until"),
            *(F.sum(measure).over(window).alias(measure) for measure in measures),
        )
        .filter(
            (F.greatest(F.lit(0), *measures) > 0)
            & (F.col("stat_day") <= F.col("until"))
        )
        .select(
            key, F.explode(F.sequence("stat_day", "until")).alias("stat_day"), *measures
        )
    )
