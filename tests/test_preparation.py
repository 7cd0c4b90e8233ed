from math import inf, nan

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import array, concat

from musterkit.ml.preparation import Preprocessor, PreprocessorModel
from musterkit.ml.steps import CategoryEncoder, ExactImputer, RangeScaler
from musterkit.plans.features import (
    feature_matrix,
    fit_preparation,
    build_standard_preprocessor,
)
from musterkit.sources.tables import load_new_passengers, load_passengers
from tests.helpers import assert_rows, collect_column, make_df


@pytest.mark.parametrize(("strategy", "fill"), [("median", 2.5), ("mean", 4.0)])
def test_numeric_imputation_uses_only_finite_values(spark, strategy, fill):
    df = make_df(spark, "x double", [1.0, 2.0, 3.0, 10.0, None, nan, inf])
    model = ExactImputer(inputCols=["x"], strategy=strategy).fit(df)
    assert collect_column(model.transform(df), "x") == [1, 2, 3, 10, fill, fill, fill]


@pytest.mark.parametrize(
    ("smaller", "larger"), [("C", "S"), ("", " "), ("～", "\U0001f600")]
)
def test_mode_imputation_breaks_ties_by_lowest_code_point(spark, smaller, larger):
    df = make_df(
        spark, "c string", [larger, smaller, larger, smaller, "A", None, None, None]
    )
    imputer = ExactImputer(inputCols=["c"], strategy="most_frequent")
    for estimator in (imputer, Preprocessor(categoricalCols=["c"])):
        assert estimator.fit(df).getOrDefault("fills") == {"c": smaller}


@pytest.mark.parametrize(
    ("step", "params"),
    [
        (ExactImputer, {"inputCols": ["full", "hollow"], "strategy": "median"}),
        (ExactImputer, {"inputCols": ["full", "hollow"], "strategy": "mean"}),
        (ExactImputer, {"inputCols": ["full", "hollow"], "strategy": "most_frequent"}),
        (RangeScaler, {"inputCols": ["full", "hollow"]}),
        (CategoryEncoder, {"inputCols": ["full", "hollow"]}),
        (Preprocessor, {"numericCols": ["hollow"], "categoricalCols": ["full"]}),
    ],
)
def test_fit_on_all_missing_column_raises_with_column_name(spark, step, params):
    df = make_df(spark, "full double, hollow double", [(1.0, None), (2.0, nan)])
    with pytest.raises(ValueError, match="column hollow$"):
        step(**params).fit(df)


@pytest.mark.parametrize(
    ("train", "wanted"), [([1, 3], [2, 3, None]), ([5, 5], [0, 2, None])]
)
def test_scaler_does_not_clip_and_treats_zero_range_as_one(spark, train, wanted):
    model = RangeScaler(inputCols=["x"]).fit(make_df(spark, "x int", train))
    assert (
        collect_column(model.transform(make_df(spark, "x int", [5, 7, None])), "x")
        == wanted
    )


def encode(spark, values, unseen):
    train_df = make_df(spark, "c string", ["S", "S", "C", "Q"])
    model = CategoryEncoder(inputCols=["c"], unseen=unseen).fit(train_df)
    return collect_column(model.transform(make_df(spark, "c string", values)), "c")


def test_encoder_applies_unseen_category_policy(spark):
    assert encode(spark, "CQS", "error") == [[1, 0, 0], [0, 1, 0], [0, 0, 1]]
    assert encode(spark, "SZ", "ignore") == [[0, 0, 1], [0, 0, 0]]
    assert encode(spark, "SZ", "refuse") == [[0, 0, 1], None]
    with pytest.raises(Exception, match="unseen category in column c: Z"):
        encode(spark, "SZ", "error")


def test_preprocessor_matches_equivalent_saved_pipeline(spark, awkward_dir, tmp_path):
    train_df = load_passengers(spark, awkward_dir)
    new_df = load_new_passengers(spark, awkward_dir)
    numeric_cols = ["age", "fare"]
    categorical_cols = ["embarked", "sex"]
    stages = [
        Pipeline(
            stages=[
                ExactImputer(inputCols=numeric_cols),
                RangeScaler(inputCols=numeric_cols),
            ]
        ),
        ExactImputer(inputCols=categorical_cols, strategy="most_frequent"),
        CategoryEncoder(inputCols=categorical_cols, unseen="ignore"),
    ]
    Pipeline(stages=stages).fit(train_df).save(str(tmp_path / "steps"))
    pipeline_df = PipelineModel.load(str(tmp_path / "steps")).transform(new_df)

    preprocessed_df = (
        build_standard_preprocessor(unseen="ignore").fit(train_df).transform(new_df)
    )
    expected = collect_column(
        pipeline_df, concat(array(*numeric_cols), *categorical_cols)
    )
    assert collect_column(preprocessed_df, "features") == expected


def test_preprocessor_works_in_pipeline_with_mllib_classifier(spark, tmp_path):
    rows = [(float(i), "ab"[i % 2], i % 2) for i in range(20)]
    df = make_df(spark, "x double, c string, label int", [*rows, (None, None, 0)])
    preprocessor = Preprocessor(numericCols=["x"], categoricalCols=["c"], asVector=True)
    model = Pipeline(stages=[preprocessor, DecisionTreeClassifier()]).fit(df)
    model.save(str(tmp_path / "model"))
    scored_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert collect_column(scored_df, "prediction") == collect_column(df, "label")


def test_saved_preprocessor_transforms_new_data(spark, awkward_dir, tmp_path):
    feature_metadata_df = fit_preparation(spark, awkward_dir, str(tmp_path))
    model = PreprocessorModel.load(str(tmp_path / "preparation"))
    assert_rows(model.describe(spark), feature_metadata_df.collect())

    preprocessed_df = model.transform(
        load_new_passengers(spark, awkward_dir), {model.unseen: "refuse"}
    )
    expected_df = feature_matrix(spark, awkward_dir).filter("origin = 'new_passengers'")
    columns = ["passenger_id", "features"]
    assert_rows(preprocessed_df.select(columns), expected_df.select(columns).collect())
