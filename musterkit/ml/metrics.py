"""Classification metrics. An optional ``weight`` column gives each row's frequency weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    raise_error,
    size,
    try_divide,
    when,
    zeroifnull,
)

from musterkit.functions.columns import ColumnOrName, to_column, to_columns
from musterkit.functions.text import format_percent
from musterkit.operators.order_statistics import running_totals
from musterkit.storage import checkpoint_dataframe

# Maps each binary classification outcome to its (actual, predicted) labels.
CONFUSION_OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# Default limit on distinct labels, since a confusion matrix has one row per pair of labels.
MAX_LABELS = 1_000


def count_where(condition: Column, weight: str | None = None) -> Column:
    """Return an aggregate that counts the rows matching the condition; 0, not null, if none do."""
    if weight is None:
        return count_if(condition)
    return coalesce(F.sum(when(condition, col(weight))), lit(0))


def add_accuracy(counts_df: DataFrame) -> DataFrame:
    """Add ``accuracy`` and ``accuracy_text`` from ``n`` and ``n_correct``; null when ``n`` is 0."""
    return counts_df.withColumns(
        {
            "accuracy": try_divide("n_correct", "n"),
            "accuracy_text": format_percent("n_correct", "n"),
        }
    )


def accuracy(
    scored_df: DataFrame,
    label_col: str,
    prediction_col: str = "predicted",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n, n_correct, accuracy, accuracy_text`` per group, ignoring null labels."""
    counts_df = scored_df.groupBy(*to_columns(by)).agg(
        count_where(to_column(label_col).isNotNull(), weight).alias("n"),
        count_where(to_column(label_col) == to_column(prediction_col), weight).alias(
            "n_correct"
        ),
    )
    return add_accuracy(counts_df)


def confusion_count_exprs(
    label_col: ColumnOrName,
    prediction_col: ColumnOrName = "predicted",
    weight: str | None = None,
) -> list[Column]:
    """Return the aggregates ``tn``, ``fp``, ``fn`` and ``tp``, with 1 as the positive label."""
    label_col, prediction_col = to_column(label_col), to_column(prediction_col)
    return [
        count_where(
            (label_col == actual) & (prediction_col == predicted), weight
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_OUTCOMES.items()
    ]


def confusion_matrix(
    scored_df: DataFrame,
    label_col: ColumnOrName,
    prediction_col: ColumnOrName = "predicted",
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``(actual, predicted, n)`` for every pair of observed labels, including zero counts.

    Exceeding ``max_labels`` distinct labels raises an error rather than truncating the matrix.
    """
    grouped = scored_df.groupBy(
        to_column(label_col).alias("actual"),
        to_column(prediction_col).alias("predicted"),
    )
    counts_df = grouped.agg(count("*").alias("n")).dropna(
        subset=["actual", "predicted"]
    )
    # Referencing n keeps this branch's aggregation identical to the one above, so they share a scan.
    observed_df = counts_df.filter("n > 0").selectExpr(
        "explode(array(actual, predicted)) AS label"
    )
    labels_df = (
        observed_df.distinct()
        .limit(max_labels + 1)
        .agg(collect_list("label").alias("labels"))
    )
    validated_labels = when(size("labels") <= max_labels, col("labels")).otherwise(
        raise_error(f"more than {max_labels} labels in a confusion matrix")
    )
    zero_counts_df = labels_df.select(
        "labels", explode(validated_labels).alias("actual")
    ).select("actual", explode("labels").alias("predicted"), lit(0).alias("n"))
    matrix_df = (
        counts_df.unionByName(zero_counts_df)
        .groupBy("actual", "predicted")
        .agg(F.sum("n").alias("n"))
    )
    return matrix_df.orderBy("actual", "predicted")


def confusion_by_cutoff(
    scored_df: DataFrame,
    label_col: str,
    cutoff_pcts: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Return ``cutoff_pct, tn, fp, fn, tp``, predicting 1 for ``probability`` above each cutoff."""
    exploded_df = scored_df.withColumn("cutoff_pct", explode(lit(list(cutoff_pcts))))
    predicted = (col("probability") > col("cutoff_pct") / 100).cast("int")
    return exploded_df.groupBy("cutoff_pct").agg(
        *confusion_count_exprs(label_col, predicted, weight)
    )


def calibration_report(
    scored_df: DataFrame, label_col: str, bins: int = 10, weight: str | None = None
) -> DataFrame:
    """Compute the calibration curve, Brier score and ROC AUC of ``probability`` for a 0/1 label.

    Returns ``bin_no, n, n_positive, mean_probability`` for equal-width bins, including empty ones.
    Each row repeats ``n_total``, the ``brier`` score and the exact ``auc``, in which ties count as
    half. Concordant pairs are counted from running totals over the distinct probabilities.
    """
    counts_df = checkpoint_dataframe(
        scored_df.groupBy(col("probability").alias("value")).agg(
            count_where(to_column(label_col) == 1, weight).alias("ones"),
            count_where(to_column(label_col) == 0, weight).alias("zeros"),
        )
    )
    cumulative_df = running_totals(
        counts_df.withColumn("_all", lit(0)), ["_all"], ["ones", "zeros"]
    )
    terms_df = cumulative_df.selectExpr(
        f"least(int(floor({bins} * value)), {bins - 1}) AS bin_no",
        "ones",
        "zeros",
        "value * (ones + zeros) AS chances",
        "ones * pow(1 - value, 2) + zeros * pow(value, 2) AS errors",
        "ones * (zeros_below + zeros / 2) AS wins",
    )
    all_bins_df = scored_df.sparkSession.range(bins).selectExpr("int(id) AS bin_no")
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in terms_df.columns[1:]]
    bin_totals_df = (
        terms_df.unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("bin_no")
        .agg(*sum_exprs)
    )
    bin_struct = expr(
        "struct(bin_no, ones + zeros AS n, ones AS n_positive, "
        "try_divide(chances, ones + zeros) AS mean_probability)"
    )
    return bin_totals_df.agg(
        collect_list(bin_struct).alias("bins"), *sum_exprs
    ).selectExpr(
        "inline(sort_array(bins))",
        "ones + zeros AS n_total",
        "try_divide(errors, ones + zeros) AS brier",
        "try_divide(wins, double(ones) * zeros) AS auc",
    )
