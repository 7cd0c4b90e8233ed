"""Tests for the random forest, using synthetic data with a known labeling rule."""

import random
from dataclasses import replace
from math import nan, sqrt

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, expr, lit

from musterkit.functions.bootstrap import row_bootstrap_weights
from musterkit.ml.forest import (
    Forest,
    ForestModel,
    ForestSettings,
    train_forest,
    train_forest_by_key,
)
from musterkit.ml.inspection import (
    column_importances,
    out_of_bag_scores,
    tree_nodes,
    tree_votes,
)
from musterkit.ml.metrics import accuracy
from musterkit.ml.preparation import Preprocessor
from tests.helpers import assert_rows, collect_column, make_df

SCHEMA_DDL = "id int, size double, noise double, colour string, label int"
SMALL_FOREST_SETTINGS = ForestSettings(n_trees=5, max_depth=6)


def generate_labeled_rows(n, seed):
    """Yield rows labeled 1 if colour is red or size >= 8. Missing sizes are imputed below 8."""
    rng = random.Random(seed)
    for i in range(n):
        size = rng.choice([None, nan, *map(float, range(10))])
        colour = rng.choice(["red", "green", "green", "green", "blue", None])
        yield i, size, rng.random(), colour, int(colour == "red" or (size or 0) >= 8)


def train_model(df, settings=SMALL_FOREST_SETTINGS, **options):
    preprocessor = Preprocessor(
        numericCols=["size", "noise"], categoricalCols=["colour"]
    )
    return train_forest(df, "label", preprocessor, settings, **options)


def probabilities(model, df, **options):
    return dict(model.score(df, **options).select("id", "probability").collect())


@pytest.fixture(scope="module")
def training(spark):
    return make_df(spark, SCHEMA_DDL, generate_labeled_rows(2_000, seed=1))


@pytest.fixture(scope="module")
def unseen_rows(spark):
    return make_df(spark, SCHEMA_DDL, generate_labeled_rows(300, seed=2))


@pytest.fixture(scope="module")
def model(training):
    return train_model(training)


@pytest.fixture(scope="module")
def default_model(training):
    return train_model(training, ForestSettings())


def test_default_forest_learns_labeling_rule(default_model, unseen_rows):
    assert accuracy(default_model.score(unseen_rows), "label").first().accuracy == 1


@pytest.mark.parametrize("copies", [1, 1_000_000])
def test_learns_labeling_rule_with_small_and_large_weights(
    training, unseen_rows, copies
):
    weighted_df = training.withColumn("copies", lit(copies))
    model = train_model(
        weighted_df, ForestSettings(max_features="all"), weight="copies"
    )
    assert accuracy(model.score(unseen_rows), "label").first().accuracy == 1
    importances = column_importances(model)
    assert importances["noise"] == 0 and sum(importances.values()) == pytest.approx(1)


@pytest.mark.parametrize("n_rows", [4_000, 400_000])
def test_vote_variance_matches_row_level_bootstrap(spark, n_rows):
    """Leaf votes are bootstrap means of noisy labels, so their std matches the standard error."""
    # MLlib merges sibling leaves that predict the same label, so alternate the majority class.
    label_expr = "int(id DIV 4 % 10 < array(2, 7, 3, 8)[int(id % 4)]) AS y"
    df = spark.range(n_rows).selectExpr("id", "id % 4 AS x", label_expr)
    model = train_forest(df, "y", Preprocessor(numericCols=["x"]))
    votes = (
        tree_votes(model, df.where("id < 4"), "id")
        .toPandas()
        .groupby("id")
        .tree_probability
    )
    std_errors = [sqrt(p * (1 - p) / (n_rows / 4)) for p in (0.2, 0.7, 0.3, 0.8)]
    assert (votes.std() / std_errors).mean() == pytest.approx(1, abs=0.25)


def test_out_of_bag_scores_use_only_trees_not_trained_on_row(spark):
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS x", "int(id % 10 IN (0, 1, 3, 5)) AS y"
    )
    settings = ForestSettings(n_trees=4)
    model = train_forest_by_key(
        df, "y", ["id"], Preprocessor(numericCols=["x"]), settings
    )
    weighted_rows = df.withColumn(
        "draws", row_bootstrap_weights(["id"], 4, settings.seed)
    ).collect()

    def compute_vote(tree_idx, x):
        labels = [
            row.y
            for row in weighted_rows
            if row.x == x
            for _ in range(row.draws[tree_idx])
        ]
        return sum(labels) / len(labels)

    expected = []
    for row in weighted_rows:
        votes = [
            compute_vote(tree_idx, row.x)
            for tree_idx in range(4)
            if not row.draws[tree_idx]
        ]
        mean = sum(votes) / len(votes) if votes else None
        expected.append(
            (*row[:3], len(votes), mean, int(mean > 0.5) if votes else None)
        )
    assert {row[3] for row in expected} == set(range(5))
    assert_rows(out_of_bag_scores(model, df, "id", settings), expected)


def test_all_trees_train_on_single_row(spark):
    df = make_df(spark, SCHEMA_DDL, [(1, 1.0, 1.0, "red", 1)])
    assert probabilities(train_model(df, ForestSettings(n_trees=8)), df) == {1: 1}


def test_seeded_training_is_independent_of_order_and_partitioning(
    training, unseen_rows, model
):
    expected = probabilities(model, unseen_rows)
    assert (
        probabilities(
            train_model(training.orderBy("noise").repartition(3)), unseen_rows
        )
        == expected
    )
    reseeded_model = train_model(
        training, ForestSettings(n_trees=5, max_depth=6, seed=7)
    )
    assert probabilities(reseeded_model, unseen_rows) != expected


def test_tree_size_is_limited_only_when_min_leaf_share_is_set(training):
    noisy_df = training.withColumn("label", col("id") % 2)
    settings = ForestSettings(n_trees=2, max_features="all")
    limited_model = train_model(noisy_df, replace(settings, min_leaf_share=0.1))
    assert all(1 < tree.numNodes < 2 * 10 for tree in limited_model.trees.trees)
    assert all(
        tree.numNodes > 500 for tree in train_model(noisy_df, settings).trees.trees
    )


def test_n_bins_and_max_categories_are_configurable(training):
    assert (
        train_model(training, ForestSettings(n_trees=1, n_bins=4)).cells.shape[1] == 4
    )
    with pytest.raises(ValueError, match="more than 2 categories in column colour"):
        train_model(training, ForestSettings(max_categories=2))


def test_high_cardinality_column_is_encoded_as_sparse_vectors(spark):
    train_df = spark.range(6_000).selectExpr(
        "id", "concat('é', least(id, 3000)) AS kind"
    )
    train_df = train_df.withColumn("label", expr("int(id >= 3000)"))
    settings = ForestSettings(n_trees=1, max_features="all")
    model = Forest(settings, categoricalCols=["kind"]).fit(train_df)
    test_df = make_df(
        spark, "id int, kind string", [(0, "é0"), (1, "é3000"), (2, "unseen")]
    )
    vectors = collect_column(model.cells.assign(test_df), model.cells.vector())
    assert [(v.size, list(v.values)) for v in vectors] == [
        (3_001, [1]),
        (3_001, [1]),
        (3_001, [0]),
    ]
    assert probabilities(model, test_df) == {0: 0, 1: 1, 2: 0}


@pytest.mark.parametrize("inputs", ["raw", "array", "vector"])
def test_pipeline_save_and_load_preserves_predictions(
    training, unseen_rows, tmp_path, inputs
):
    column_params = {"numericCols": ["size", "noise"], "categoricalCols": ["colour"]}
    settings = ForestSettings(n_trees=2, max_features="all")
    stages = [Forest(settings, **column_params)]
    if inputs != "raw":
        preprocessor = Preprocessor(asVector=inputs == "vector", **column_params)
        stages = [preprocessor, Forest(settings, featuresCol="features")]
    Pipeline(stages=stages).save(f"{tmp_path}/recipe")
    pipeline_model = Pipeline.load(f"{tmp_path}/recipe").fit(training)
    pipeline_model.save(f"{tmp_path}/fitted")
    scored_df = (
        PipelineModel.load(f"{tmp_path}/fitted").transform(unseen_rows).drop("features")
    )
    assert_rows(
        scored_df, pipeline_model.transform(unseen_rows).drop("features").collect()
    )
    assert scored_df.columns == [*unseen_rows.columns, "probability", "predicted"]
    assert accuracy(scored_df, "label").first().accuracy == 1


def test_row_weights_are_equivalent_to_duplicate_rows(training, unseen_rows):
    weighted_model = train_model(training.withColumn("copies", lit(2)), weight="copies")
    duplicated_model = train_model(training.union(training))
    assert probabilities(weighted_model, unseen_rows) == probabilities(
        duplicated_model, unseen_rows
    )


def test_cell_lookup_matches_tree_traversal(spark, unseen_rows, model):
    outlier_rows = [(-1, -50.0, 9.0, "violet", 0), (-2, 1e9, -9.0, "", 0)]
    df = unseen_rows.union(make_df(spark, SCHEMA_DDL, outlier_rows))
    assert probabilities(model, df) == probabilities(model, df, max_grid=0)
    assert_rows(model.score_distinct_cells(df, "id"), model.score(df).collect())
    assert model.score(df).columns == [*df.columns, "probability", "predicted"]


def test_missing_values_score_same_as_imputed_values(spark, model):
    median = model.preparation.slots()[0].fill_value
    rows = [
        (1, None, 0.5, None, 0),
        (2, nan, 0.5, "green", 0),
        (3, median, 0.5, "green", 0),
    ]
    assert (
        len(set(probabilities(model, make_df(spark, SCHEMA_DDL, rows)).values())) == 1
    )


def test_score_or_refuse_rejects_only_unseen_categories(spark, default_model):
    df = make_df(spark, SCHEMA_DDL, [(1, 1.0, 0.5, "Red", 0), (2, 99.0, 0.5, None, 0)])
    scored_df = default_model.score_or_refuse(df).select("id", "refused", "predicted")
    assert_rows(scored_df, [(1, True, None), (2, False, 1)])


def test_model_save_and_load_preserves_scores(unseen_rows, model, tmp_path):
    model.save(str(tmp_path / "model"))
    reloaded_model = ForestModel.load(str(tmp_path / "model"))
    assert probabilities(reloaded_model, unseen_rows) == probabilities(
        model, unseen_rows
    )


def test_traversing_tree_nodes_reproduces_tree_votes(spark, training, model):
    nodes = {
        (node.tree_no, node.node_path): node
        for node in tree_nodes(spark, model).collect()
    }
    feature_names = [slot.feature for slot in model.preparation.slots()]
    expected = []
    for row in model.preparation.transform(training).collect():
        feature_values, votes = dict(zip(feature_names, row.features, strict=True)), []
        for tree_no in range(1, 6):
            node = nodes[tree_no, ""]
            while node.feature is not None:
                branch = "L" if feature_values[node.feature] <= node.threshold else "R"
                node = nodes[tree_no, node.node_path + branch]
            votes.append(node.probability)
        expected += [
            (row.id, i + 1, vote, sum(votes) / 5) for i, vote in enumerate(votes)
        ]
    assert_rows(tree_votes(model, training, "id"), expected)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_predicts_that_class(spark, training, unseen_rows, label):
    model = train_model(training.where(col("label") == label))
    assert set(probabilities(model, unseen_rows).values()) == {label}
    assert collect_column(tree_nodes(spark, model), "probability") == [label] * 5
    assert set(column_importances(model).values()) == {0}


@pytest.mark.parametrize("label", [None, 2])
def test_rejects_null_or_non_binary_label(spark, training, label):
    with pytest.raises(ValueError, match="label must be 0 or 1"):
        train_model(
            training.union(make_df(spark, SCHEMA_DDL, [(0, 1.0, 1.0, "red", label)]))
        )


@pytest.mark.parametrize(
    "wrong",
    [
        {"n_trees": 0},
        {"max_depth": 31},
        {"max_features": "half"},
        {"n_bins": 1},
        {"min_leaf_share": 0.5},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ForestSettings(**wrong)


def test_scoring_works_after_session_uses_observation(spark, unseen_rows, model):
    spark.range(3).observe(Observation(), count("*")).collect()
    assert len(probabilities(model, unseen_rows)) == 300
