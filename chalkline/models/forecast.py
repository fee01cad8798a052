"""Forecast each school's daily submissions for the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import ONE_WEEK_BEFORE_TERM_END
from chalkline.functions.dates import UTC
from chalkline.operators.series import daily_school_submissions
from chalkline.sources.scratch import eager_checkpoint
from chalkline.sources.tables import Source, load_tables

HISTORY_WEEKS = 4

# Candidate decay factors: the weight of a week relative to the following week.
_DECAY_CANDIDATES = (0.1, 0.25, 0.5, 0.75, 1.0)


def school_submission_forecast(
    spark: SparkSession,
    source: Source,
    cut: date = ONE_WEEK_BEFORE_TERM_END,
    tz: str = UTC,
) -> DataFrame:
    """Forecast the seven days starting at ``cut`` for schools active in the previous four weeks.

    Each forecast is the school's smoothed weekly volume times the weekday's share of weekly volume.
    Shares are pooled across all schools, since a single school's daily counts are mostly noise.
    The decay factor is the candidate with the lowest squared error on the last observed week.
    ``submissions`` and ``week_before`` are included for model evaluation.
    """
    start_date = cut - timedelta(weeks=HISTORY_WEEKS)
    end_date = cut + timedelta(days=6)
    daily_submissions = daily_school_submissions(
        load_tables(spark, source), start_date, end_date, tz
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("stat_day", "submissions")))
    schools = eager_checkpoint(
        daily_submissions.groupBy("school_id")
        .agg(sorted_days["submissions"].alias("days"))
        .withColumn("weeks", F.array(*map(_week_total, range(HISTORY_WEEKS))))
        .filter(F.array_max("weeks") > 0)
    )
    weekday_shares, decay = _fit_forecast_params(schools)

    weekday = F.col("weekday")
    return schools.withColumn(
        "weekday", F.explode(F.sequence(F.lit(0), F.lit(6)))
    ).select(
        "school_id",
        F.date_add(F.lit(cut), weekday).alias("stat_day"),
        F.get("days", weekday + 7 * HISTORY_WEEKS).alias("submissions"),
        F.get("days", weekday + 7 * (HISTORY_WEEKS - 1)).alias("week_before"),
        (
            _weighted_weekly_mean(HISTORY_WEEKS, decay)
            * F.get(F.lit(weekday_shares), weekday)
        ).alias("forecast"),
    )


def _fit_forecast_params(schools: DataFrame) -> tuple[list[float], float]:
    """Fit the weekday shares and decay factor in a single aggregation over the observed weeks."""
    last_week = HISTORY_WEEKS - 1
    weekday_totals = [
        F.sum(sum(F.col("days")[7 * week + weekday] for week in range(HISTORY_WEEKS)))
        for weekday in range(7)
    ]
    squared_errors = [
        F.sum(
            (_weighted_weekly_mean(last_week, decay) - F.col("weeks")[last_week]) ** 2
        )
        for decay in _DECAY_CANDIDATES
    ]
    volumes, errors = schools.agg(
        F.array(*weekday_totals), F.array(*squared_errors)
    ).first()
    if None in volumes:
        return [1 / 7] * 7, 1.0
    return [volume / sum(volumes) for volume in volumes], min(
        zip(errors, _DECAY_CANDIDATES)
    )[1]


def _week_total(week: int) -> Column:
    return sum(F.col("days")[7 * week + weekday] for weekday in range(7))


def _weighted_weekly_mean(weeks: int, decay: float) -> Column:
    """Average the first ``weeks`` weekly totals, exponentially down-weighting older weeks."""
    weights = [decay ** (weeks - 1 - week) for week in range(weeks)]
    return sum(
        F.col("weeks")[week] * weight for week, weight in enumerate(weights)
    ) / sum(weights)
