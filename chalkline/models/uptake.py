"""Predict how many students will submit a new assignment within a week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.defaults import THREE_WEEKS_BEFORE_TERM_END
from chalkline.functions.dates import DAY_MS, midnight_ms
from chalkline.functions.flags import is_answer_uploaded
from chalkline.operators.activity import TEACHER_CLASS_KEYS
from chalkline.operators.joins import lookup_join
from chalkline.sources.schemas import ANSWER_KEY
from chalkline.sources.scratch import materialize
from chalkline.sources.tables import Source, Tables, load_tables

UPTAKE_WINDOW_MS = 7 * DAY_MS

# Attributes known when an assignment is created, from least to most predictive.
_GROUPING_LEVELS = ["member_total", "teacher_id", "class_id"]
# Pseudo-count: the prior estimate is weighted as this many assignments at each level.
_PRIOR_WEIGHT = 3


def assignment_uptake_prediction(
    spark: SparkSession,
    source: Source,
    cut: date = THREE_WEEKS_BEFORE_TERM_END,
    days: int = 14,
) -> DataFrame:
    """Predict first-week uptake for assignments created in the ``days`` starting at ``cut``.

    The model applies hierarchical shrinkage: the global median is refined by the medians of past
    assignments with the same ``member_total``, then teacher, then class. A level with no history
    leaves the estimate unchanged. Medians are blended on a log scale to limit the effect of
    outliers such as open drills. Training uses only assignments whose first week ended before the
    cutoff. ``uptake`` is the observed outcome, returned for evaluation.
    """
    cut_ms = midnight_ms(cut)
    assignments = materialize(
        _compute_uptakes(load_tables(spark, source), cut_ms + days * DAY_MS)
    )
    training = assignments.filter(F.col("created_ms") < cut_ms - UPTAKE_WINDOW_MS)

    log_median = F.log1p(F.median("uptake"))
    (global_log_median,) = training.agg(log_median).first()
    new_assignments = assignments.filter(F.col("created_ms") >= cut_ms)
    predictions = new_assignments.withColumn(
        "estimate", F.lit(global_log_median or 0.0)
    )
    level_weight = F.col("seen") / (F.col("seen") + _PRIOR_WEIGHT)
    updated_estimate = level_weight * F.col("typical") + (1 - level_weight) * F.col(
        "estimate"
    )
    for level in _GROUPING_LEVELS:
        level_stats = training.groupBy(level).agg(
            log_median.alias("typical"), F.count("*").alias("seen")
        )
        predictions = (
            lookup_join(
                predictions, level_stats, level, "left", spot_in=new_assignments
            )
            .withColumn("estimate", F.coalesce(updated_estimate, "estimate"))
            .drop("typical", "seen")
        )
    return predictions.select(
        "assignment_id", "uptake", F.expm1("estimate").alias("predicted_uptake")
    )


def _compute_uptakes(tables: Tables, until_ms: int) -> DataFrame:
    """Count distinct first-week submitters for each assignment created before ``until_ms``."""
    assignments = tables.assignments.filter(
        F.col("created_ms").between(1, until_ms - 1)
    ).select("assignment_id", *TEACHER_CLASS_KEYS, "member_total", "created_ms")
    uploads = tables.answers.filter(
        is_answer_uploaded()
        & F.col("uploaded_ms").between(1, until_ms + UPTAKE_WINDOW_MS)
    ).select(*ANSWER_KEY, "uploaded_ms")
    student_counts = (
        lookup_join(
            uploads, assignments.select("assignment_id", "created_ms"), "assignment_id"
        )
        .filter(
            (F.col("uploaded_ms") - F.col("created_ms")).between(0, UPTAKE_WINDOW_MS)
        )
        .groupBy("assignment_id")
        .agg(F.count_distinct("student_id").alias("uptake"))
    )
    return assignments.join(student_counts, "assignment_id", "left").fillna(
        0, ["uptake"]
    )
