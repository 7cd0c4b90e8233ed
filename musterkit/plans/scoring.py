"""Train the random forest on the full labelled dataset, score passengers, and explain the model."""

from pyspark.sql import DataFrame, SparkSession

from musterkit.ml.forest import ForestModel, ForestSettings, train_forest
from musterkit.ml.inspection import column_importances, tree_nodes, tree_votes
from musterkit.operators.frames import create_small_dataframe
from musterkit.plans.features import build_standard_preprocessor
from musterkit.sources.tables import (
    KEY,
    LABEL,
    MODEL_INPUTS,
    load_new_passengers,
    load_passengers,
    filter_valid_labels,
)
from musterkit.storage import new_staging_path, write_table


def train_survival_model(
    passengers: DataFrame, settings: ForestSettings
) -> ForestModel:
    """Train a random forest with the standard preprocessor on rows with a valid label."""
    return train_forest(
        filter_valid_labels(passengers), LABEL, build_standard_preprocessor(), settings
    )


def score_passengers(model: ForestModel, passengers: DataFrame) -> DataFrame:
    """Score a batch or streaming DataFrame.

    Returns ``passenger_id, refused, probability, predicted``.
    """
    return model.score_or_refuse(passengers).select(
        KEY, "refused", "probability", "predicted"
    )


def forest_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the forest, save it with its preprocessor to ``model``, and return its tree nodes.

    Returns ``tree_no, node_path, feature, threshold, probability``. Each split appends ``L`` to the
    path if the preprocessed value is at most the threshold, and ``R`` otherwise.
    """
    output_dir = output_dir or new_staging_path(spark, "forest_train")
    model = train_survival_model(load_passengers(spark, data_dir), settings)
    model_dir = f"{output_dir}/model"
    model.save(model_dir)
    return tree_nodes(spark, model, saved_in=model_dir)


def score_new_passengers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    model_dir: str | None = None,
) -> DataFrame:
    """Write each unlabelled passenger's survival probability and predicted label to ``scores``.

    Loads the model from ``model_dir`` if given, and otherwise trains one on the labelled dataset.
    Passengers with a port or sex unseen in training are marked ``refused`` without failing the job.
    """
    output_dir = output_dir or new_staging_path(spark, "score_new_passengers")
    if model_dir:
        model = ForestModel.load(model_dir)
    else:
        model = train_survival_model(load_passengers(spark, data_dir), settings)
    scores = score_passengers(model, load_new_passengers(spark, data_dir))
    return write_table(scores, f"{output_dir}/scores")


def forest_tree_votes(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Break each score down into per-tree probabilities, excluding rows with unseen categories.

    Returns ``passenger_id, tree_no, tree_probability, forest_probability``, one row per passenger
    and tree. Disagreement between trees indicates an uncertain prediction.
    """
    model = train_survival_model(load_passengers(spark, data_dir), settings)
    passengers = (
        load_new_passengers(spark, data_dir).select(KEY, *MODEL_INPUTS).distinct()
    )
    scorable_df = passengers.filter(~model.preparation.has_unseen_category(passengers))
    return tree_votes(model, scorable_df, KEY)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank the model inputs by their share of the forest's decrease in Gini impurity.

    Returns ``column_name, n_train, importance, importance_rank``.
    """
    train_df = filter_valid_labels(load_passengers(spark, data_dir))
    importances = column_importances(train_survival_model(train_df, settings))
    ranked_columns = sorted(importances, key=lambda name: (-importances[name], name))
    n_train = train_df.count()
    return create_small_dataframe(
        spark,
        [
            (name, n_train, importances[name], rank)
            for rank, name in enumerate(ranked_columns, start=1)
        ],
        "column_name string, n_train bigint, importance double, importance_rank int",
    )
