"""Rule-based survival models: baselines, best single-feature splits and a shallow decision tree."""

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from musterkit.functions.columns import explode_rows
from musterkit.ml.decision_tree import best_split_per_column, grow_tree
from musterkit.ml.metrics import confusion_matrix, add_accuracy
from musterkit.ml.steps import ExactImputer
from musterkit.operators.relational import drop_missing
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    load_passengers,
    filter_valid_labels,
)


def _female_survives() -> Column:
    return col("sex").eqNullSafe("female").cast("int")


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the majority-class and "female survives" baselines that a model must beat.

    Returns ``baseline, n, n_correct, accuracy, accuracy_text`` over the labelled rows.
    """
    label_counts_df = (
        drop_missing(load_passengers(spark, data_dir), [LABEL])
        .groupBy(LABEL)
        .agg(
            count("*").alias("n"),
            count_if(_female_survives() == col(LABEL)).alias("n_by_sex"),
        )
    )
    n_correct_by_baseline = {
        "commonest_label": F.max("n"),
        "female_survives": F.sum("n_by_sex"),
    }
    explode_expr = explode_rows(
        {"baseline": baseline, "n": F.sum("n"), "n_correct": n_correct}
        for baseline, n_correct in n_correct_by_baseline.items()
    )
    return add_accuracy(label_counts_df.agg(explode_expr).fillna(0))


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the "female survives" baseline.

    Returns ``actual, predicted, n`` for every pair of observed labels, including zero counts.
    """
    return confusion_matrix(load_passengers(spark, data_dir), LABEL, _female_survives())


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split on each feature that best separates survivors from non-survivors.

    Returns the ``threshold`` or ``category`` for each ``column_name``, the left and right row
    counts, and the Gini ``impurity``. Lower impurity means the feature is more predictive on its own.
    """
    labelled_df = filter_valid_labels(load_passengers(spark, data_dir))
    numeric_columns = [*NUMERIC_INPUTS, "pclass", "sibsp", "parch"]
    return best_split_per_column(
        labelled_df, LABEL, numeric_columns, CATEGORICAL_INPUTS
    )


def grow_decision_tree(
    spark: SparkSession, data_dir: str, max_depth: int = 4
) -> DataFrame:
    """Fit an exact decision tree on the imputed features and return it as human-readable rules.

    Node ``i`` tests its ``feature`` against a ``threshold`` or a ``category``, and routes a row to
    node ``2i`` if the test is true, else to ``2i + 1``. ``n`` and ``n_survived`` are per-node counts.
    """
    labelled_df = filter_valid_labels(load_passengers(spark, data_dir))
    imputers = [
        ExactImputer(inputCols=NUMERIC_INPUTS, strategy="median"),
        ExactImputer(inputCols=CATEGORICAL_INPUTS, strategy="most_frequent"),
    ]
    imputed_df = Pipeline(stages=imputers).fit(labelled_df).transform(labelled_df)
    tree_df = grow_tree(
        imputed_df, LABEL, NUMERIC_INPUTS, CATEGORICAL_INPUTS, max_depth
    )
    return tree_df.withColumnRenamed("n_positive", "n_survived")
