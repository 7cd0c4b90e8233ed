"""Check that random forest jobs report consistent counts and beat the baseline on held-out data."""

import math
from itertools import product
from random import Random

import pandas as pd
import pytest

from musterkit.ml.forest import ForestSettings
from musterkit.plans import evaluation, scoring, workflows
from musterkit.plans.ingest_sql import CSV_RECORDS
from musterkit.plans.profiling_sql import EXPLORATION_REPORT
from musterkit.plans.selection_sql import FIRST_ROWS
from musterkit.sources.tables import MODEL_INPUTS
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    read_rows,
    write_rows,
)

MIN_ACCURACY_GAIN = 0.08


@pytest.fixture(scope="module")
def labelled(medium_dir):
    return pd.DataFrame(read_rows(medium_dir, "passengers")).query("survived in (0, 1)")


@pytest.fixture(scope="module")
def unlabelled(medium_dir):
    return pd.DataFrame(read_rows(medium_dir, "new_passengers"))


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return scoring.score_new_passengers(spark, medium_dir)


@pytest.fixture(scope="module")
def explored_dir(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("explored")
    workflows.explore_export_train(spark, medium_dir, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def holdout(labelled, explored_dir):
    """Return labelled passengers with their split and prediction. All holdout jobs share a seed."""
    predictions = pd.read_parquet(explored_dir / "predictions")
    assert len(predictions) == len(labelled)
    return labelled.merge(predictions, validate="1:1")


def compute_accuracy(pdf, prediction_col="predicted"):
    return (pdf[prediction_col] == pdf.survived).mean()


def compute_baseline_accuracy(pdf):
    return pdf.survived.value_counts(normalize=True).max()


def cells(pdf):
    label_pairs = product((0, 1), repeat=2)
    return [
        int(((pdf.survived == a) & (pdf.predicted == p)).sum()) for a, p in label_pairs
    ]


def test_csv_report_counts_are_consistent(spark, medium_dir, tmp_path):
    (report,) = workflows.csv_to_model_report(
        spark, medium_dir, str(tmp_path)
    ).collect()
    records = connect_duckdb(medium_dir).execute(CSV_RECORDS).df()
    labelled_records = records[records.survived.isin([0, 1])]

    assert report.n_records == len(records)
    assert report.n_bad_names == (records.full_name.dropna().str.count(",") != 1).sum()
    assert report.n_missing_survived == records.survived.isna().sum()
    assert report.n_missing_age == records.age.isna().sum()
    assert (
        report.n_test
        == math.ceil(len(labelled_records) / 10)
        == len(labelled_records) - report.n_train
    )
    assert report.tn + report.fp + report.fn + report.tp == report.n_test
    assert report.test_accuracy == (report.tn + report.tp) / report.n_test
    assert report.accuracy_text == f"{report.test_accuracy:.1%}"
    baseline_accuracy = (
        max(report.tn + report.fp, report.fn + report.tp) / report.n_test
    )
    assert (
        min(report.test_accuracy, report.train_accuracy)
        >= baseline_accuracy + MIN_ACCURACY_GAIN
    )
    assert len(pd.read_parquet(tmp_path / "unlabelled")) == len(records) - len(
        labelled_records
    )
    assert len(pd.read_parquet(tmp_path / "quarantine")) > 0


def test_holdout_report_matches_holdout_predictions(spark, medium_dir, holdout):
    (report,) = workflows.forest_holdout_report(spark, medium_dir).collect()
    train = holdout.query("side == 'train'")
    test = holdout.query("side == 'test'")
    assert [report.tn, report.fp, report.fn, report.tp] == cells(test)
    assert report.train_accuracy == pytest.approx(compute_accuracy(train))
    for column in ("embarked", "sex"):
        assert report[f"{column}_covered"] == (
            set(train[column].dropna()) <= set(test[column])
        )


def test_explore_export_train_beats_baseline_and_writes_outputs(
    spark, medium_dir, explored_dir, holdout
):
    def read_output(name):
        return spark.read.parquet(str(explored_dir / name))

    test = holdout.query("side == 'test'")
    assert len(test) == math.ceil(len(holdout) / 10)
    assert compute_accuracy(test) >= compute_baseline_accuracy(test) + MIN_ACCURACY_GAIN
    assert (
        holdout.groupby(list(MODEL_INPUTS), dropna=False).predicted.nunique().max() == 1
    )

    assert_matches_sql(read_output("preview"), FIRST_ROWS, medium_dir)
    exploration_df = read_output("exploration").select("section", "item", "n", "figure")
    assert_matches_sql(exploration_df, EXPLORATION_REPORT, medium_dir)
    assert [
        row.n for row in sorted(read_output("confusion_matrix").collect())
    ] == cells(test)
    accuracies = {row.side: row.accuracy for row in read_output("accuracy").collect()}
    for split, group in holdout.groupby("side"):
        assert accuracies[split] == pytest.approx(compute_accuracy(group))
        exported = pd.concat(map(pd.read_csv, (explored_dir / split).glob("*.csv")))
        assert sorted(exported.passenger_id) == sorted(group.passenger_id)


def test_group_accuracy_matches_holdout_predictions(spark, medium_dir, holdout):
    expected = []
    for (pclass, sex), group in holdout.groupby(["pclass", "sex"], dropna=False):
        test = group.query("side == 'test'")
        key = (None if pd.isna(pclass) else int(pclass), None if pd.isna(sex) else sex)
        accuracy = float(compute_accuracy(test)) if len(test) else None
        expected.append((*key, len(group), len(test), *cells(test), accuracy))
    assert_rows(evaluation.forest_accuracy_by_group(spark, medium_dir), expected)


def test_higher_cutoff_predicts_fewer_survivors(spark, medium_dir, holdout):
    result = evaluation.forest_threshold_confusion(spark, medium_dir).toPandas()
    result = result.set_index("cutoff_pct").sort_index()
    test = holdout.query("side == 'test'")
    assert list(result.index) == list(range(0, 101, 5))
    assert set(result.n_test) == {len(test)} and set(result.tp + result.fn) == {
        test.survived.sum()
    }
    assert result.tp.is_monotonic_decreasing and result.fp.is_monotonic_decreasing
    assert result.tp[100] == result.fp[100] == 0
    assert list(result.loc[50, ["tn", "fp", "fn", "tp"]]) == cells(test)


def test_grid_search_covers_all_combinations_and_flags_first_best(
    spark, medium_dir, holdout
):
    rows = evaluation.forest_parameter_search(spark, medium_dir).collect()
    rows_by_params = {row[:3]: row for row in rows}
    param_grid = list(product((10, 20), ("5", "none"), ("sqrt", "all")))
    test = holdout.query("side == 'test'")
    assert sorted(rows_by_params) == sorted(param_grid)
    assert {(row.n_train, row.n_test) for row in rows} == {
        (len(holdout) - len(test), len(test))
    }
    assert (
        min(row.test_accuracy for row in rows)
        >= compute_baseline_accuracy(test) + MIN_ACCURACY_GAIN
    )
    assert rows_by_params[20, "none", "sqrt"].test_accuracy == pytest.approx(
        compute_accuracy(test)
    )
    best_params = max(param_grid, key=lambda params: rows_by_params[params].n_correct)
    assert [row[:3] for row in rows if row.is_best] == [best_params]


def test_cross_validation_predicts_every_row_once(
    spark, medium_dir, labelled, tmp_path
):
    result = evaluation.forest_cross_validation(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    assert sorted(result.passenger_id) == sorted(labelled.passenger_id)
    fold_sizes = result.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    saved_accuracies = (
        pd.read_parquet(tmp_path / "fold_accuracy").set_index("fold").accuracy
    )
    for fold, group in result.groupby("fold"):
        assert saved_accuracies[fold] == pytest.approx(compute_accuracy(group))
        assert (
            compute_accuracy(group)
            >= compute_baseline_accuracy(group) + MIN_ACCURACY_GAIN
        )
    mean_accuracy = pd.read_parquet(tmp_path / "mean_accuracy").mean_accuracy.item()
    assert mean_accuracy == pytest.approx(saved_accuracies.mean())


def test_cross_validation_has_no_data_leakage(spark, tmp_path):
    """Each row has unique features and a random label, so only memorization can beat chance."""
    rng = Random(1)
    constant_fields = {"sex": "male", "embarked": "S"}
    rows = [
        {
            "passenger_id": i,
            "survived": rng.randrange(2),
            "age": i % 20,
            "fare": i // 20,
        }
        | constant_fields
        for i in range(400)
    ]
    write_rows(tmp_path / "passengers.parquet", "passengers", rows)
    settings = ForestSettings(n_trees=3, max_features="all")
    report = workflows.forest_holdout_report(spark, str(tmp_path), settings).first()
    cv_df = evaluation.forest_cross_validation(
        spark, str(tmp_path), settings=settings, n_folds=2
    )
    assert report.train_accuracy > 0.8
    assert all(
        compute_accuracy(group) < 0.62 for _, group in cv_df.toPandas().groupby("fold")
    )


def test_probabilities_are_calibrated_with_high_auc(spark, medium_dir, holdout):
    result = evaluation.forest_probability_quality(spark, medium_dir).toPandas()
    test = holdout.query("side == 'test'")
    assert list(result.bin_no) == list(range(10))
    assert set(result.n_test) == {result.n.sum()} == {len(test)}
    assert result.n_survived.sum() == test.survived.sum()
    assert result.n[5:].sum() == test.predicted.sum()
    assert (result.mean_probability - result.n_survived / result.n).abs().max() < 0.1
    assert result.auc.min() > 0.8 and result.brier.max() < 0.19


def test_rows_are_independently_out_of_bag_for_about_a_third_of_trees(
    spark, medium_dir, labelled, tmp_path
):
    result = evaluation.forest_out_of_bag(spark, medium_dir, str(tmp_path)).toPandas()
    result = labelled.merge(result, validate="1:1")
    assert len(result) == len(labelled)
    for subset in (result, result[result.ticket == result.ticket.mode()[0]]):
        assert (
            7.0 < subset.n_trees_out.mean() < 7.7
            and 1.9 < subset.n_trees_out.std() < 2.4
        )
    oob_rows = result[result.n_trees_out > 0]
    assert (
        compute_baseline_accuracy(oob_rows) + MIN_ACCURACY_GAIN
        <= compute_accuracy(oob_rows)
        < 0.9
    )
    assert pd.read_parquet(tmp_path / "accuracy").accuracy.item() == pytest.approx(
        compute_accuracy(oob_rows)
    )


def test_forest_uses_only_selected_features(spark, medium_dir, holdout):
    result = evaluation.forest_chosen_inputs(spark, medium_dir).toPandas()
    result = holdout.drop(columns="predicted").merge(result, validate="1:1")
    test = result.query("side == 'test'")
    prob_by_class = result.groupby("pclass").probability.mean()
    feature_cols = ["age", "sibsp", "parch", "pclass", "sex"]
    assert len(result) == len(holdout)
    assert result.groupby(feature_cols, dropna=False).probability.nunique().max() == 1
    assert (
        compute_accuracy(test) >= compute_baseline_accuracy(test) + MIN_ACCURACY_GAIN
        and prob_by_class[1] >= prob_by_class[3] + 0.3
    )


@pytest.mark.parametrize(
    "choice", [{"label": "deck"}, {"numeric": ["deck"]}, {"categorical": ["deck"]}]
)
def test_unknown_selected_column_raises_with_column_name(spark, small_dir, choice):
    with pytest.raises(ValueError, match="no such column: deck"):
        evaluation.forest_chosen_inputs(spark, small_dir, **choice)


@pytest.mark.parametrize(("min_share", "n_wrong"), [(0.0001, 0), (0.2, 40)])
def test_rare_titles_are_grouped_separately_from_missing_titles(
    spark, tmp_path, min_share, n_wrong
):
    passengers = (
        [("A, Mr. B", 0)] * 300
        + [("A, Dr. B", 0)] * 80
        + [("A, Sir. B", 1), (None, 1)] * 40
    )
    constant_fields = {
        "age": 1,
        "fare": 1,
        "pclass": 1,
        "sibsp": 1,
        "parch": 1,
        "sex": "",
        "embarked": "",
    }
    rows = [
        {"passenger_id": i, "full_name": name, "survived": label} | constant_fields
        for i, (name, label) in enumerate(passengers)
    ]
    write_rows(tmp_path / "passengers.parquet", "passengers", rows)
    result_df = evaluation.forest_engineered_features(
        spark,
        str(tmp_path),
        None,
        ForestSettings(n_trees=2, max_features="all"),
        min_share,
    )
    assert result_df.where("rich_predicted != survived").count() == n_wrong


def test_base_and_engineered_feature_models_beat_baseline(
    spark, medium_dir, holdout, tmp_path
):
    result = evaluation.forest_engineered_features(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    result = result.merge(holdout, validate="1:1")
    assert len(result) == len(holdout) and result.base_predicted.equals(
        result.predicted
    )
    assert (result.base_predicted != result.rich_predicted).any()
    saved_accuracies = (
        pd.read_parquet(tmp_path / "accuracy").set_index(["forest", "side"]).accuracy
    )
    prediction_cols = ["base_predicted", "rich_predicted"]
    for prediction_col, (split, group) in product(
        prediction_cols, result.groupby("side")
    ):
        assert saved_accuracies[prediction_col, split] == pytest.approx(
            compute_accuracy(group, prediction_col)
        )
        assert (
            compute_accuracy(group, prediction_col)
            >= compute_baseline_accuracy(group) + MIN_ACCURACY_GAIN
        )


def test_scores_reflect_known_survival_patterns(labelled, unlabelled, scores):
    result = scores.toPandas()
    assert sorted(result.passenger_id) == sorted(unlabelled.passenger_id)
    result = unlabelled.merge(result.drop_duplicates(), validate="m:1")
    unseen_masks = [
        ~result[column].isin([None, *labelled[column]])
        for column in ("sex", "embarked")
    ]
    assert result.refused.any() and result.refused.equals(
        unseen_masks[0] | unseen_masks[1]
    )
    assert result.refused.equals(result.probability.isna())
    assert result.refused.equals(result.predicted.isna())

    result = result[~result.refused]
    assert result.probability.between(0, 1).all()
    assert (result.predicted == (result.probability > 0.5)).all()
    assert result.probability.mean() == pytest.approx(labelled.survived.mean(), abs=0.1)
    for mask in (result.sex == "female", result.fare > 30, result.age < 13):
        assert result.probability[mask].mean() >= result.probability[~mask].mean() + 0.1


def test_saved_forest_has_valid_trees_and_reproduces_scores(
    spark, medium_dir, scores, tmp_path
):
    nodes = scoring.forest_train(spark, medium_dir, str(tmp_path)).collect()
    node_keys = {(node.tree_no, node.node_path) for node in nodes}
    assert len(node_keys) == len(nodes)
    assert {tree_no for tree_no, path in node_keys if not path} == set(range(1, 21))
    assert (
        len({(node.feature, node.threshold) for node in nodes if not node.node_path})
        > 1
    )
    for node in nodes:
        is_leaf = node.probability is not None
        assert is_leaf == (node.feature is None) == (node.threshold is None)
        assert all(
            ((node.tree_no, node.node_path + branch) in node_keys) != is_leaf
            for branch in "LR"
        )
    rescored_df = scoring.score_new_passengers(
        spark, medium_dir, model_dir=str(tmp_path / "model")
    )
    assert_rows(rescored_df, scores.collect())


def test_mean_tree_probability_equals_forest_probability(spark, medium_dir, scores):
    votes = (
        scoring.forest_tree_votes(spark, medium_dir).toPandas().groupby("passenger_id")
    )
    expected = dict(
        scores.where("NOT refused").select("passenger_id", "probability").collect()
    )
    assert set(votes.size()) == set(votes.tree_no.nunique()) == {20}
    assert votes.tree_probability.mean().to_dict() == pytest.approx(expected)
    assert votes.forest_probability.max().to_dict() == expected
    assert votes.tree_probability.nunique().max() > 1


def test_feature_importance_ranks_fare_first_and_sex_above_embarked(
    spark, medium_dir, labelled
):
    result = (
        scoring.forest_feature_importance(spark, medium_dir)
        .toPandas()
        .set_index("column_name")
    )
    assert set(result.n_train) == {len(labelled)}
    assert result.importance.min() > 0 and result.importance.sum() == pytest.approx(1)
    ranks = result.importance_rank
    assert (ranks == result.importance.rank(ascending=False)).all()
    assert ranks["fare"] == 1 and ranks["sex"] < ranks["embarked"]


@pytest.mark.parametrize(
    "job",
    [
        workflows.csv_to_model_report,
        workflows.explore_export_train,
        evaluation.forest_engineered_features,
        scoring.forest_tree_votes,
    ],
    ids=lambda job: job.__name__,
)
def test_edge_case_inputs_produce_no_nulls(spark, awkward_dir, job):
    result = job(
        spark, awkward_dir, settings=ForestSettings(n_trees=3, max_depth=3)
    ).toPandas()
    assert len(result) > 0 and result.notna().all(axis=None)
