"""End-to-end pipelines, from raw input to an evaluated random forest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from musterkit.functions.columns import explode_rows
from musterkit.functions.text import format_percent
from musterkit.ml.forest import ForestSettings
from musterkit.ml.metrics import (
    CONFUSION_OUTCOMES,
    accuracy,
    confusion_matrix,
    count_where,
    confusion_count_exprs,
)
from musterkit.operators.relational import head
from musterkit.operators.sampling import (
    DEFAULT_TEST_SHARE,
    random_split_expr,
    filter_split,
)
from musterkit.plans.checks import record_checks
from musterkit.plans.evaluation import (
    split_labelled_passengers,
    train_and_score_holdout,
)
from musterkit.plans.holdout import export_splits
from musterkit.plans.ingest import land_lines
from musterkit.plans.profiling import build_exploration_report
from musterkit.plans.scoring import train_survival_model
from musterkit.session import run_concurrently
from musterkit.sources.csv_lines import LINE_KEY
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    KEY,
    LABEL,
    VALID_LABELS,
    load_manifest_lines,
    load_passengers,
    filter_valid_labels,
    filter_invalid_labels,
)
from musterkit.storage import new_staging_path, write_table


def _compute_check_results(records: DataFrame, side: Column) -> dict[str, int | bool]:
    """Return data quality check counts and a test-set coverage flag per categorical column."""
    checks = {"n_records": lit(True)}
    checks |= {name: check.violated for name, check in record_checks(records).items()}
    side = when(col(LABEL).isin(*VALID_LABELS), side)
    category_values = explode_rows(
        {"column_name": name, "category": col(name)} for name in CATEGORICAL_INPUTS
    )
    category_counts = (
        records.groupBy(side.alias("side"), *CATEGORICAL_INPUTS)
        .agg(*(count_if(violated).alias(name) for name, violated in checks.items()))
        .select("side", *checks, category_values)
        .groupBy("column_name", "category")
        .agg(
            F.min("side").alias("first_side"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
    column_filters = {name: col("column_name") == name for name in CATEGORICAL_INPUTS}
    is_train_only = col("category").isNotNull() & (col("first_side") == "train")
    report = category_counts.agg(
        *(
            count_where(column_filters[CATEGORICAL_INPUTS[0]], name).alias(name)
            for name in checks
        ),
        *(
            (count_if(column_filter & is_train_only) == 0).alias(f"{name}_covered")
            for name, column_filter in column_filters.items()
        ),
    )
    return report.first().asDict()


def _holdout_counts(split_df: DataFrame, settings: ForestSettings) -> DataFrame:
    is_test = col("side") == "test"
    return train_and_score_holdout(split_df, settings).agg(
        count_where(~is_test, "n").alias("n_train"),
        count_where(is_test, "n").alias("n_test"),
        count_where(~is_test & (col(LABEL) == col("predicted")), "n").alias(
            "n_train_correct"
        ),
        *confusion_count_exprs(when(is_test, col(LABEL)), weight="n"),
    )


def build_model_report(
    records: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Validate passenger records, split them by ``keys``, then train and evaluate the forest.

    Returns one row with the data quality check counts, the train and test set sizes, whether the
    test set covers the training categories, the test confusion counts, and train and test accuracy.
    """
    labelled_df = filter_valid_labels(records)
    split_expr = random_split_expr(labelled_df, keys, test_share, settings.seed)
    holdout_counts, check_results = run_concurrently(
        records.sparkSession,
        lambda: _holdout_counts(labelled_df.withColumn("side", split_expr), settings),
        lambda: _compute_check_results(records, split_expr),
    )
    coverage_flags = {
        name: check_results.pop(name)
        for name in list(check_results)
        if name.endswith("_covered")
    }
    n_correct = col("tn") + col("tp")
    return holdout_counts.select(
        *(lit(n).cast("bigint").alias(name) for name, n in check_results.items()),
        "n_train",
        "n_test",
        *(lit(covered).alias(name) for name, covered in coverage_flags.items()),
        *CONFUSION_OUTCOMES,
        try_divide(n_correct, "n_test").alias("test_accuracy"),
        format_percent(n_correct, "n_test").alias("accuracy_text"),
        try_divide("n_train_correct", "n_train").alias("train_accuracy"),
    )


def csv_to_model_report(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Ingest, validate and split raw CSV data, train the forest, and report evaluation metrics.

    Writes ``records``, ``report``, ``quarantine`` (lines that cannot be parsed) and ``unlabelled``
    (records without a valid label).
    """
    output_dir = output_dir or new_staging_path(spark, "csv_to_model_report")
    records = land_lines(load_manifest_lines(spark, source), output_dir).records
    report, _ = run_concurrently(
        spark,
        lambda: build_model_report(records, LINE_KEY, settings, test_share),
        lambda: filter_invalid_labels(records).write.parquet(
            f"{output_dir}/unlabelled"
        ),
    )
    return write_table(report, f"{output_dir}/report")


def forest_holdout_report(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = ForestSettings(),
    test_share: float = DEFAULT_TEST_SHARE,
) -> DataFrame:
    """Validate and split the labelled table, train the forest, and report evaluation metrics.

    Returns one row with the check counts, the test confusion counts, and train and test accuracy.
    """
    return build_model_report(
        load_passengers(spark, data_dir), [KEY], settings, test_share
    )


def explore_export_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Profile, split and export the labelled table, train the forest, and score both splits.

    Writes ``preview``, ``exploration`` (partitioned by section), the CSV directories ``train`` and
    ``test``, ``predictions``, ``accuracy`` and the test set's ``confusion_matrix``.
    """
    output_dir = output_dir or new_staging_path(spark, "explore_export_train")
    passengers = load_passengers(spark, data_dir)
    split_df = split_labelled_passengers(passengers, settings.seed)

    def write_exploration_report() -> None:
        build_exploration_report(passengers).write.partitionBy("section").parquet(
            f"{output_dir}/exploration"
        )

    def train_and_evaluate() -> DataFrame:
        model = train_survival_model(filter_split(split_df, "train"), settings)
        scored_df = model.score(split_df).select(KEY, LABEL, "side", "predicted")
        predictions = write_table(scored_df, f"{output_dir}/predictions")
        table_builders = {
            "preview": lambda: head(passengers, KEY, subset=predictions),
            "accuracy": lambda: accuracy(predictions, LABEL, by=["side"]),
            "confusion_matrix": lambda: confusion_matrix(
                filter_split(predictions, "test"), LABEL
            ),
        }

        def write_output(name: str) -> None:
            table_builders[name]().write.parquet(f"{output_dir}/{name}")

        run_concurrently(
            spark, *(partial(write_output, name) for name in table_builders)
        )
        return predictions

    predictions, *_ = run_concurrently(
        spark,
        train_and_evaluate,
        write_exploration_report,
        lambda: export_splits(split_df, output_dir),
    )
    return predictions
