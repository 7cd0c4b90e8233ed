import pytest

from musterkit.ml.metrics import (
    MAX_LABELS,
    accuracy,
    confusion_by_cutoff,
    confusion_matrix,
    calibration_report,
)
from tests.helpers import assert_rows, make_df


@pytest.fixture
def scored(spark):
    rows = [(0, 0, 5), (0, 0, 1), (1, 0, 1), (1, 2, 1), (None, 1, 9)]
    return make_df(spark, "label int, predicted int, copies bigint", rows)


def test_accuracy_counts_only_labelled_rows(scored):
    assert_rows(accuracy(scored, "label"), [(4, 2, 0.5, "50.0%")])
    assert_rows(accuracy(scored, "label", weight="copies"), [(8, 6, 0.75, "75.0%")])
    assert_rows(accuracy(scored.limit(0), "label"), [(0, 0, None, None)])


def test_confusion_matrix_includes_zero_counts_and_predicted_only_labels(scored):
    counts = {(0, 0): 2, (1, 0): 1, (1, 2): 1}
    expected = [(a, p, counts.get((a, p), 0)) for a in range(3) for p in range(3)]
    assert_rows(confusion_matrix(scored, "label"), expected)


def test_confusion_matrix_rejects_high_cardinality_label(spark):
    with pytest.raises(Exception, match="labels in a confusion matrix"):
        confusion_matrix(spark.range(MAX_LABELS + 1), "id", "id").collect()


def test_positive_prediction_requires_probability_above_cutoff(spark):
    scored_df = make_df(
        spark, "label int, probability double", [(0, 0.0), (1, 0.35), (1, 1.0)]
    )
    expected = [(0, 1, 0, 0, 2), (35, 1, 0, 1, 1), (100, 1, 0, 2, 0)]
    assert_rows(confusion_by_cutoff(scored_df, "label", [0, 35, 100]), expected)


def test_max_labels_is_configurable(spark):
    scored_df = make_df(spark, "label int, predicted int", [(0, 1), (2, 2)])
    assert confusion_matrix(scored_df, "label", max_labels=3).count() == 9
    with pytest.raises(Exception, match="more than 2 labels"):
        confusion_matrix(scored_df, "label", max_labels=2).collect()


def test_calibration_report_matches_brute_force(spark):
    rows = [(0.0, 0), (0.2, 0), (0.2, 1), (0.2, 0), (0.8, 0), (0.75, 1), (1.0, 1)]
    pair_scores = [
        (p > q) + (p == q) / 2
        for p, p_label in rows
        if p_label
        for q, q_label in rows
        if not q_label
    ]
    overall_metrics = (
        7,
        sum((p - label) ** 2 for p, label in rows) / 7,
        sum(pair_scores) / len(pair_scores),
    )
    bins = [(0, 4, 1, 0.15), (1, 0, 0, None), (2, 0, 0, None), (3, 3, 2, 0.85)]
    scored_df = make_df(spark, "probability double, label int", rows)
    assert_rows(
        calibration_report(scored_df, "label", bins=4),
        [(*row, *overall_metrics) for row in bins],
    )
    assert (
        calibration_report(scored_df.filter("label = 1"), "label").first().auc is None
    )
