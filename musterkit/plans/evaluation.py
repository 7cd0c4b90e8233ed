"""Evaluate the random forest on held-out passengers.

Only rows labelled 0 or 1 are used. Imputation values, scaling ranges, categories and bins are
always fitted on the training rows only.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from musterkit.functions.columns import to_column
from musterkit.ml.forest import (
    Forest,
    ForestModel,
    ForestSettings,
    fit_forest_bins,
    grow_forest,
    train_forest,
    train_forest_by_key,
)
from musterkit.ml.inspection import out_of_bag_scores
from musterkit.ml.metrics import (
    CONFUSION_OUTCOMES,
    accuracy,
    confusion_by_cutoff,
    confusion_count_exprs,
    calibration_report,
)
from musterkit.ml.preparation import Preprocessor
from musterkit.operators.frames import (
    require_columns,
    create_small_dataframe,
    repartition_if_needed,
)
from musterkit.operators.profile import get_frequent_values
from musterkit.operators.sampling import assign_folds, assign_splits, filter_split
from musterkit.plans.features import (
    build_standard_preprocessor,
    with_cabin_flag_and_title,
)
from musterkit.session import run_concurrently
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    KEY,
    LABEL,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    VALID_LABELS,
    load_passengers,
    filter_valid_labels,
)
from musterkit.storage import (
    checkpoint_dataframe,
    materialize,
    new_staging_path,
    write_table,
)

# Candidate values for n_trees, max_depth and max_features. Ties go to the earlier candidate.
PARAM_GRID = ((10, 20), (5, None), ("sqrt", "all"))

EXTENDED_NUMERIC_INPUTS = (*NUMERIC_INPUTS, "pclass", "sibsp", "parch", "has_cabin")
EXTENDED_CATEGORICAL_INPUTS = (*CATEGORICAL_INPUTS, "title")

# Titles never contain a period, so these sentinel values cannot collide with a real title.
RARE_TITLE = "rare."
NO_TITLE = "none."


def split_labelled_passengers(passengers: DataFrame, seed: int) -> DataFrame:
    """Keep passengers with a valid label and add ``side``, a 90/10 train/test split."""
    return assign_splits(filter_valid_labels(passengers), [KEY], seed=seed)


def train_and_score_holdout(
    split_df: DataFrame, settings: ForestSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Train the standard forest and score the data aggregated by cell, split, label and group.

    A cell is a combination of feature bins. The row counts ``n`` are computed once and reused for
    both training and testing.
    """
    bins = fit_forest_bins(
        filter_split(split_df, "train"), build_standard_preprocessor(), settings
    )
    counts = checkpoint_dataframe(bins.count(split_df, [*by, "side", LABEL]))
    train_counts = filter_split(counts, "train")
    if by:
        train_counts = train_counts.groupBy(LABEL, *bins.columns).agg(
            F.sum("n").alias("n")
        )
    return grow_forest(bins, train_counts, LABEL, settings).score_cells(counts)


def _with_test_accuracy(counts: DataFrame, *leading_cols: str) -> DataFrame:
    n_test = " + ".join(CONFUSION_OUTCOMES)
    return counts.selectExpr(
        *leading_cols,
        f"{n_test} AS n_test",
        *CONFUSION_OUTCOMES,
        f"try_divide(tn + tp, {n_test}) AS accuracy",
    )


def forest_accuracy_by_group(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute the test confusion matrix and accuracy by passenger class and sex.

    Good overall accuracy can mask poor performance on a subgroup. ``n`` counts a group's rows in
    both splits, while ``tn, fp, fn, tp`` cover only its ``n_test`` test rows.
    """
    split_df = split_labelled_passengers(
        load_passengers(spark, data_dir), settings.seed
    )
    group_cols = ["pclass", "sex"]
    scored_df = train_and_score_holdout(split_df, settings, group_cols)
    test_label = when(col("side") == "test", col(LABEL))
    counts = scored_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), *confusion_count_exprs(test_label, weight="n")
    )
    return _with_test_accuracy(counts, *group_cols, "n")


def forest_threshold_confusion(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Compute the test confusion matrix and accuracy at decision thresholds in 5% steps.

    A row is predicted to survive when its probability exceeds ``cutoff_pct``, so the result shows
    the trade-off between false negatives and false positives.
    """
    split_df = split_labelled_passengers(
        load_passengers(spark, data_dir), settings.seed
    )
    scored_df = filter_split(train_and_score_holdout(split_df, settings), "test")
    counts = confusion_by_cutoff(scored_df, LABEL, range(0, 101, 5), weight="n")
    return _with_test_accuracy(counts, "cutoff_pct")


def forest_probability_quality(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate the ranking quality and calibration of survival probabilities on the test split.

    Returns one row per probability bin of width 0.1, with its passenger count ``n``,
    ``n_survived`` and ``mean_probability``. The overall ``n_test``, ``brier`` score and ``auc``
    are repeated on every row.
    """
    split_df = split_labelled_passengers(
        load_passengers(spark, data_dir), settings.seed
    )
    scored_df = filter_split(train_and_score_holdout(split_df, settings), "test")
    report_df = calibration_report(scored_df, LABEL, weight="n")
    return report_df.withColumnsRenamed(
        {"n_positive": "n_survived", "n_total": "n_test"}
    )


def forest_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run out-of-bag validation, scoring each training row with the trees that did not sample it.

    This needs neither a test split nor a second model. Writes ``predictions``, and the
    ``accuracy`` over passengers that are out-of-bag for at least one tree.
    """
    output_dir = output_dir or new_staging_path(spark, "forest_out_of_bag")
    train_df = filter_valid_labels(load_passengers(spark, data_dir))
    model = train_forest_by_key(
        train_df, LABEL, [KEY], build_standard_preprocessor(), settings
    )
    scored_df = out_of_bag_scores(model, train_df, KEY, settings)
    scored_df = scored_df.select(KEY, LABEL, "n_trees_out", "probability", "predicted")
    predictions = write_table(scored_df, f"{output_dir}/predictions")
    accuracy(predictions.filter("n_trees_out > 0"), LABEL).write.parquet(
        f"{output_dir}/accuracy"
    )
    return predictions


def forest_chosen_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    label: str = LABEL,
    numeric: Sequence[str] = ("age", "sibsp", "parch"),
    categorical: Sequence[str] = ("pclass", "sex"),
) -> DataFrame:
    """Train on the given columns, save the full ``model``, then reload it and score the data.

    Returns each passenger whose label is 0 or 1, with ``side``, ``probability`` and ``predicted``.
    """
    output_dir = output_dir or new_staging_path(spark, "forest_chosen_inputs")
    passengers = load_passengers(spark, data_dir)
    require_columns(passengers, [label, *numeric, *categorical])
    labelled_df = passengers.filter(to_column(label).isin(*VALID_LABELS))
    split_df = assign_splits(labelled_df, [KEY], seed=settings.seed)
    forest = Forest(
        settings, labelCol=label, numericCols=numeric, categoricalCols=categorical
    )
    forest.fit(filter_split(split_df, "train")).save(f"{output_dir}/model")
    scored_df = ForestModel.load(f"{output_dir}/model").transform(split_df)
    return scored_df.select(KEY, to_column(label), "side", "probability", "predicted")


def forest_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    n_folds: int = 5,
) -> DataFrame:
    """Run k-fold cross-validation and return an out-of-fold prediction per labelled passenger.

    Writes ``predictions``, ``fold_accuracy`` and ``mean_accuracy``.
    """
    output_dir = output_dir or new_staging_path(spark, "forest_cross_validation")
    labelled_df = filter_valid_labels(load_passengers(spark, data_dir))
    folds_df = assign_folds(labelled_df, [KEY], n_folds, settings.seed)
    # Materialize the aggregated rows so that all folds train from a single scan of the table.
    counts = materialize(folds_df.groupBy("fold", LABEL, *MODEL_INPUTS).count())

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        train_df = counts.filter(~is_held_out)
        model = train_forest(
            train_df, LABEL, build_standard_preprocessor(), settings, weight="count"
        )
        return model.score(folds_df.filter(is_held_out)).select(
            KEY, LABEL, "fold", "predicted"
        )

    fold_predictions = run_concurrently(
        spark, *(partial(predict_fold, i + 1) for i in range(n_folds))
    )
    predictions = write_table(
        reduce(DataFrame.unionByName, fold_predictions), f"{output_dir}/predictions"
    )
    fold_accuracy = write_table(
        accuracy(predictions, LABEL, by=["fold"]), f"{output_dir}/fold_accuracy"
    )
    mean_accuracy = fold_accuracy.agg(avg("accuracy").alias("mean_accuracy"))
    mean_accuracy.write.parquet(f"{output_dir}/mean_accuracy")
    return predictions


def forest_parameter_search(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    grid: Sequence[Sequence] = PARAM_GRID,
) -> DataFrame:
    """Grid search ``n_trees``, ``max_depth`` and ``max_features`` on one split and flag the best.

    ``grid`` overrides those three ``settings``. All candidates are trained and evaluated on the
    same binned counts, so they share the table scans.
    """
    candidates = [
        replace(
            settings, n_trees=n_trees, max_depth=max_depth, max_features=max_features
        )
        for n_trees, max_depth, max_features in product(*grid)
    ]
    split_df = split_labelled_passengers(
        load_passengers(spark, data_dir), settings.seed
    )
    bins = fit_forest_bins(
        filter_split(split_df, "train"), build_standard_preprocessor(), settings
    )
    counts = checkpoint_dataframe(bins.count(split_df, ["side", LABEL]))

    def evaluate(candidate: ForestSettings) -> dict[str, Row]:
        model = grow_forest(bins, filter_split(counts, "train"), LABEL, candidate)
        split_accuracy = accuracy(
            model.score_cells(counts), LABEL, by=["side"], weight="n"
        )
        return {row.side: row for row in split_accuracy.collect()}

    results = run_concurrently(
        spark, *(partial(evaluate, candidate) for candidate in candidates)
    )
    best = max(results, key=lambda result: result["test"].n_correct)
    rows = [
        (
            candidate.n_trees,
            str(candidate.max_depth).lower(),
            candidate.max_features,
            result["train"].n,
            result["test"].n,
            result["test"].n_correct,
            result["test"].accuracy,
            result["train"].accuracy,
            result is best,
        )
        for candidate, result in zip(candidates, results, strict=True)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "n_trees int, max_depth string, max_features string, n_train bigint, n_test bigint, "
        "n_correct bigint, test_accuracy double, train_accuracy double, is_best boolean",
    )


def forest_engineered_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    min_title_share: float = 0.01,
) -> DataFrame:
    """Compare a baseline forest with one that adds class, family, cabin flag and title features.

    Both use the same split, and the extended model imputes numeric columns with the mean. Titles
    are free text, so those in less than ``min_title_share`` of the training rows are grouped into
    one category, and missing titles into another. Writes ``predictions`` and ``accuracy``.
    """
    output_dir = output_dir or new_staging_path(spark, "forest_engineered_features")
    features_df = with_cabin_flag_and_title(
        repartition_if_needed(load_passengers(spark, data_dir))
    )
    # Materialize so that the long name strings are read once, not at every step of both models.
    inputs_df = materialize(
        features_df.select(
            KEY, LABEL, *EXTENDED_NUMERIC_INPUTS, *EXTENDED_CATEGORICAL_INPUTS
        )
    )
    split_df = split_labelled_passengers(inputs_df, settings.seed)
    frequent_titles = get_frequent_values(
        filter_split(split_df, "train"), "title", min_title_share
    )
    title = col("title")
    grouped_title = (
        when(title.isNull(), NO_TITLE)
        .when(title.isin(frequent_titles), title)
        .otherwise(RARE_TITLE)
    )
    split_df = split_df.withColumn("title", grouped_title)

    extended_preprocessor = Preprocessor(
        numericCols=EXTENDED_NUMERIC_INPUTS,
        categoricalCols=EXTENDED_CATEGORICAL_INPUTS,
        strategy="mean",
    )
    train_fn = partial(
        train_forest, filter_split(split_df, "train"), LABEL, settings=settings
    )
    base_model, extended_model = run_concurrently(
        spark,
        partial(train_fn, build_standard_preprocessor()),
        partial(train_fn, extended_preprocessor),
    )
    scored_df = extended_model.score_distinct_cells(split_df, KEY).withColumnRenamed(
        "predicted", "rich_predicted"
    )
    scored_df = base_model.score(scored_df.drop("probability")).withColumnRenamed(
        "predicted", "base_predicted"
    )

    prediction_cols = ["base_predicted", "rich_predicted"]
    scored_df = scored_df.select(KEY, LABEL, "side", *prediction_cols)
    predictions = write_table(scored_df, f"{output_dir}/predictions")
    unpivoted_df = predictions.unpivot(
        [LABEL, "side"], prediction_cols, "forest", "predicted"
    )
    accuracy(unpivoted_df, LABEL, by=["forest", "side"]).write.parquet(
        f"{output_dir}/accuracy"
    )
    return predictions
