"""Predict which active students are about to stop submitting homework."""

from __future__ import annotations

from datetime import date
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import TWO_WEEKS_BEFORE_TERM_END
from chalkline.functions.dates import DAY_MS, midnight_ms
from chalkline.functions.flags import is_answer_graded, is_answer_uploaded
from chalkline.operators.frames import explode_variants
from chalkline.sources.scratch import eager_checkpoint
from chalkline.sources.tables import Source, load_tables

HISTORY_DAYS = 28
HORIZON_DAYS = 14


def student_lapse_risk(
    spark: SparkSession, source: Source, cut: date = TWO_WEEKS_BEFORE_TERM_END
) -> DataFrame:
    """Predict each active student's ``risk`` of submitting nothing in the 14 days from ``cut``.

    A student is active if they submitted in the 28 days before the cutoff. A logistic regression is
    trained on a snapshot from 14 days earlier, so all its labels are known by the cutoff.
    ``lapsed`` is the observed outcome, returned for evaluation; it is not a feature.
    """
    snapshots = eager_checkpoint(
        _build_snapshots(load_tables(spark, source).answers, midnight_ms(cut))
    )
    risk = _fit_risk_model(snapshots.filter("training"))
    return snapshots.filter("NOT training").select(
        "student_id", "recent_submissions", "lapsed", risk.alias("risk")
    )


def _build_snapshots(answers: DataFrame, cut_ms: int) -> DataFrame:
    """Build features and labels for active students at the training and prediction cutoffs."""
    cutoffs = {True: cut_ms - HORIZON_DAYS * DAY_MS, False: cut_ms}
    in_time_range = F.col("uploaded_ms").between(
        cutoffs[True] - HISTORY_DAYS * DAY_MS, cut_ms + HORIZON_DAYS * DAY_MS - 1
    )
    # 0 for the day before the cutoff, negative from the cutoff onward.
    days_ago = F.floor((F.col("cut_ms") - 1 - F.col("uploaded_ms")) / DAY_MS).cast(
        "int"
    )
    before_cutoff = F.col("days_ago") >= 0
    graded_before_cutoff = is_answer_graded() & F.col("checked_ms").between(
        1, F.col("cut_ms") - 1
    )
    return (
        answers.filter(
            is_answer_uploaded() & in_time_range & F.col("student_id").isNotNull()
        )
        .select(
            "*",
            explode_variants(
                *({"training": key, "cut_ms": ms} for key, ms in cutoffs.items())
            ),
        )
        .withColumn("days_ago", days_ago)
        .filter(F.col("days_ago").between(-HORIZON_DAYS, HISTORY_DAYS - 1))
        .groupBy("training", "student_id")
        .agg(
            F.count_if(before_cutoff).alias("recent_submissions"),
            F.count_if(before_cutoff & graded_before_cutoff).alias("recent_gradings"),
            F.min(F.when(before_cutoff, F.col("days_ago"))).alias("silent_days"),
            F.bit_or(F.when(before_cutoff, F.expr("shiftleft(1, days_ago)"))).alias(
                "day_bits"
            ),
            F.bool_and(before_cutoff).alias("lapsed"),
        )
        .filter(F.col("recent_submissions") > 0)
    )


def _feature_columns() -> list[Column]:
    weekly_active_days = [
        F.bit_count(F.shiftright("day_bits", 7 * week).bitwiseAND(0b1111111))
        for week in range(HISTORY_DAYS // 7)
    ]
    return [
        F.log("recent_submissions"),
        F.col("recent_gradings") / F.col("recent_submissions"),
        F.col("silent_days").cast("double"),
        *map(F.log1p, weekly_active_days),
    ]


def _fit_risk_model(training: DataFrame) -> Column:
    student_count, lapse_count = training.agg(
        F.count("*"), F.count_if("lapsed")
    ).first()
    if lapse_count in (0, student_count):
        return F.lit((lapse_count + 1) / (student_count + 2))
    features = _feature_columns()
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(examples)
    # Round for reproducibility: the trailing digits depend on task completion order.
    intercept, *weights = (
        round(float(w), 6) for w in [model.intercept, *model.coefficients]
    )
    log_odds = sum(map(mul, features, weights), F.lit(intercept))
    return 1 / (1 + F.exp(-log_odds))
