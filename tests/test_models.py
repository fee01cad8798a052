"""Tests that models beat their baselines on held-out data, with no leakage from after the cutoff."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline import Tables, load_tables
from chalkline.models import outcomes_sql
from chalkline.models.forecast import school_submission_forecast
from chalkline.models.lapse import student_lapse_risk
from chalkline.models.recommendations import platform_content_recommendations
from chalkline.models.segments import SHARE_COLUMNS, school_usage_segments
from chalkline.models.uptake import assignment_uptake_prediction
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.tables import ms, write_export


@pytest.mark.parametrize(
    ("model", "learned", "highest", "observed_sql"),
    [
        (student_lapse_risk, "risk", 1, outcomes_sql.STUDENT_LAPSES_SQL),
        (school_submission_forecast, "forecast", 1e6, outcomes_sql.FORECAST_WEEK_SQL),
        (school_usage_segments, "segment", 3, outcomes_sql.SCHOOL_USAGE_SHARES_SQL),
        (
            assignment_uptake_prediction,
            "predicted_uptake",
            1e6,
            outcomes_sql.NEW_ASSIGNMENT_UPTAKES_SQL,
        ),
    ],
    ids=["lapse", "forecast", "segments", "uptake"],
)
def test_observed_columns_match_sql_and_predictions_are_in_range(
    spark, any_source, model, learned, highest, observed_sql
):
    result = model(spark, any_source)

    assert_matches_sql(result.drop(learned), any_source, observed_sql)
    assert all(0 <= row[learned] <= highest for row in result.collect())


@pytest.mark.parametrize(
    ("model", "cut", "columns"),
    [
        (student_lapse_risk, "2024-03-04", ["student_id", "risk"]),
        (
            assignment_uptake_prediction,
            "2024-02-26",
            ["assignment_id", "predicted_uptake"],
        ),
        (
            school_submission_forecast,
            "2024-03-11",
            ["school_id", "stat_day", "forecast"],
        ),
    ],
)
def test_no_leakage_from_uploads_and_gradings_at_or_after_cutoff(
    spark, sample, model, cut, columns
):
    tables = load_tables(spark, sample)
    masked_answers = tables.answers
    for flag_col, time_col in (
        ("is_uploaded", "uploaded_ms"),
        ("is_checked", "checked_ms"),
    ):
        is_holdout = F.col(time_col) >= ms(cut)
        masked_cols = {
            name: F.when(is_holdout, 0).otherwise(F.col(name))
            for name in (flag_col, time_col)
        }
        masked_answers = masked_answers.withColumns(masked_cols)

    def predict(source):
        return {
            row[:-1]: row[-1] for row in model(spark, source).select(columns).collect()
        }

    assert predict(tables.with_answers(masked_answers)) == pytest.approx(
        predict(tables), abs=1e-6
    )


def roc_auc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_lapse_risk_beats_submission_count_and_constant_baselines(spark, sample):
    pdf = student_lapse_risk(spark, sample).toPandas()

    baseline_auc = roc_auc(-pdf.recent_submissions, pdf.lapsed)
    assert roc_auc(pdf.risk, pdf.lapsed) > baseline_auc
    assert ((pdf.risk - pdf.lapsed) ** 2).mean() < pdf.lapsed.var(ddof=0)


def test_lapse_risk_defaults_to_half_without_training_data(spark, tmp_path):
    source = write_export(tmp_path, answers=[(1, 7, 1, ms("2024-03-03"))])
    assert student_lapse_risk(spark, source).collect() == [(7, 1, True, 0.5)]


def test_lapse_risk_equals_base_rate_for_identical_features(spark, tmp_path):
    training_answers = [(1, student, 1, ms("2024-02-18")) for student in range(4)]
    source = write_export(
        tmp_path, answers=[*training_answers, (1, 0, 1, ms("2024-03-03"))]
    )

    risks = [row.risk for row in student_lapse_risk(spark, source).collect()]

    assert risks == pytest.approx([0.75] * 4, abs=1e-3)


def test_uptake_prediction_beats_mean_baseline(spark, sample):
    train_mean_sql = f"SELECT avg(uptake) FROM ({outcomes_sql.UPTAKES_SQL}) WHERE created < '2024-02-19'"
    [(train_mean,)] = run_sql(sample, train_mean_sql)

    pdf = assignment_uptake_prediction(spark, sample).toPandas()

    mae = (pdf.predicted_uptake - pdf.uptake).abs().mean()
    assert mae <= 0.75 * (train_mean - pdf.uptake).abs().mean()


def test_forecast_beats_previous_week_baseline(spark, sample):
    pdf = school_submission_forecast(spark, sample).toPandas()

    mse = ((pdf.forecast - pdf.submissions) ** 2).mean()
    assert mse < ((pdf.week_before - pdf.submissions) ** 2).mean()


def test_segments_are_compact(spark, sample):
    pdf = school_usage_segments(spark, sample).toPandas()
    points = pdf[SHARE_COLUMNS].to_numpy()
    centroids = pdf.groupby("segment")[SHARE_COLUMNS].mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert len(centroids) == 4
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    inertia = squared_distances[np.arange(len(pdf)), pdf.segment].sum()
    assert inertia <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("graded", [[1], [1, 1, 1, 1, 1], [1, 0, 1]])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, tmp_path, graded):
    source = write_export(
        tmp_path,
        classes=[(school, school) for school in range(len(graded))],
        assignments=[(school, None, school) for school in range(len(graded))],
        answers=[
            (school, None, 1, 1, is_checked, 2)
            for school, is_checked in enumerate(graded)
        ],
    )

    rows = school_usage_segments(spark, source).collect()

    assert len(rows) == len(graded)
    assert (
        len({row.segment for row in rows})
        == len({row[1:] for row in rows})
        == len(set(graded))
    )


def split_usage_by_time(source):
    usage = {True: defaultdict(set), False: defaultdict(set)}
    for teacher, item, is_past in run_sql(source, outcomes_sql.PAST_AND_LATER_USES_SQL):
        usage[is_past][teacher].add(item)
    return usage[True], usage[False]


def get_recommendation_lists(spark, source):
    recommendations = defaultdict(list)
    for teacher, rank, item in sorted(
        platform_content_recommendations(spark, source).collect()
    ):
        recommendations[teacher].append(item)
        assert rank == len(recommendations[teacher])
    return recommendations


def test_recommends_up_to_ten_unseen_items_per_teacher(spark, any_source):
    train_usage, _ = split_usage_by_time(any_source)
    catalog = set().union(*train_usage.values())

    recommendations = get_recommendation_lists(spark, any_source)

    assert recommendations.keys() <= train_usage.keys()
    for teacher, seen in train_usage.items():
        assert (
            len(set(recommendations[teacher]))
            == len(recommendations[teacher])
            == min(10, len(catalog - seen))
        )
        assert set(recommendations[teacher]) <= catalog - seen


def test_recommendations_beat_popularity_baseline_without_leakage(spark, sample):
    train_usage, holdout_usage = split_usage_by_time(sample)
    teacher_counts = Counter(item for seen in train_usage.values() for item in seen)
    popular_items = sorted(
        teacher_counts, key=lambda item: (-teacher_counts[item], item)
    )
    baseline = {
        teacher: [item for item in popular_items if item not in seen][:10]
        for teacher, seen in train_usage.items()
    }
    tables = load_tables(spark, sample)
    train_assignments = tables.assignments.where(F.col("created_ms") < ms("2024-02-26"))

    def count_hits(recommendations):
        return sum(
            not holdout_usage[teacher].isdisjoint(items)
            for teacher, items in recommendations.items()
        )

    recommendations = get_recommendation_lists(spark, tables)

    assert count_hits(recommendations) >= 1.5 * count_hits(baseline)
    train_tables = Tables.from_frames(
        {"assignments": train_assignments, "homeworks": tables.homeworks}
    )
    assert get_recommendation_lists(spark, train_tables) == recommendations


def test_universally_popular_item_does_not_mask_group_preferences(spark, tmp_path):
    def get_group_items(teacher: int) -> set[int]:
        return {10 * (teacher // 4 + 1) + offset for offset in range(4)}

    def get_holdout_item(teacher: int) -> int:
        return sorted(get_group_items(teacher))[teacher % 4]

    interactions = [
        (t, item)
        for t in range(80)
        for item in get_group_items(t) - {get_holdout_item(t)} | {1}
    ]
    source = write_export(
        tmp_path,
        homeworks=[(item, item) for item in range(1, 300)],
        assignments=[
            (i, teacher, 1, item, 1, 1)
            for i, (teacher, item) in enumerate(interactions)
        ],
    )

    recommendations = get_recommendation_lists(spark, source)

    assert [recommendations[teacher][0] for teacher in range(80)] == list(
        map(get_holdout_item, range(80))
    )
