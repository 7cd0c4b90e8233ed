"""Data profiling jobs for the passenger tables: missing values, categories and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, zeroifnull

from musterkit.functions.columns import explode_rows
from musterkit.functions.missing import finite, is_missing, nan_to_null
from musterkit.functions.text import format_percent
from musterkit.operators.binning import equal_width_edges
from musterkit.operators.frames import create_small_dataframe
from musterkit.operators.profile import (
    DEFAULT_BINS,
    column_summary,
    compare_distributions,
    histogram_from_edges,
    distinct_values,
    histogram,
    value_counts,
)
from musterkit.operators.relational import missing_mask, union_with_origin
from musterkit.operators.sketches import (
    approx_distinct,
    approx_frequent,
    approx_quantiles,
)
from musterkit.plans.text import token_count_exprs
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    KEY,
    LABEL,
    NUMERIC_INPUTS,
    load_passenger_tables,
    load_new_passengers,
    load_passengers,
)
from musterkit.storage import checkpoint_dataframe

PROFILE_PERCENTS = (1, 25, 50, 75, 99)


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column of the labelled dataset with a numeric flag and its non-missing count.

    Returns ``column_name, column_no, is_numeric, n_rows, n_present``.
    """
    summary_df = column_summary(load_passengers(spark, data_dir))
    return summary_df.withColumn("n_present", col("n_rows") - col("n_missing")).drop(
        "n_missing"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of both passenger tables.

    Shows which columns need imputation. Returns one row per ``table_name`` and ``column_name``,
    with the missing count, the missing fraction, and that fraction formatted as a percentage.
    """
    tables = load_passenger_tables(spark, data_dir)
    return union_with_origin(
        {name: column_summary(df) for name, df in tables.items()}, "table_name"
    ).select(
        "table_name",
        "column_name",
        "n_missing",
        try_divide("n_missing", "n_rows").alias("missing_share"),
        format_percent("n_missing", "n_rows").alias("missing_text"),
    )


def missing_value_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every missing value in the labelled dataset.

    Returns the ID and a ``<column>_missing`` flag for every other column, to show which columns
    tend to be missing together.
    """
    return missing_mask(load_passengers(spark, data_dir), keep=[KEY])


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct ``sex``, ``embarked`` and ``cabin`` values in each passenger table.

    Returns ``table_name, column_name, category``. Spelling variants appear as separate categories.
    """
    tables = load_passenger_tables(spark, data_dir)
    columns = ["sex", "embarked", "cabin"]
    return union_with_origin(
        {name: distinct_values(df, columns) for name, df in tables.items()},
        "table_name",
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger counts and proportions for each class, sex, port and ticket.

    Returns ``column_name, category, n, n_share``. Nulls are excluded, so ``n_share`` sums to 1
    per column.
    """
    return value_counts(
        load_passengers(spark, data_dir), ["pclass", "sex", "embarked", "ticket"]
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute equal-width histograms of ``age``, ``fare``, ``sibsp`` and ``parch``.

    Returns ``column_name, bin_no, lower_edge, upper_edge, n``, including empty bins. Only finite
    values are counted.
    """
    return histogram(
        load_passengers(spark, data_dir), ["age", "fare", "sibsp", "parch"], bins
    )


def compare_feature_distributions(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compare feature distributions between the training data and new data to detect drift.

    A model is only reliable on data similar to its training data. Returns one row per
    ``column_name`` and ``band``, with the count and proportion for each dataset.
    """
    train_df = load_passengers(spark, data_dir)
    new_df = load_new_passengers(spark, data_dir)
    return compare_distributions(
        train_df, new_df, NUMERIC_INPUTS, CATEGORICAL_INPUTS, bins
    )


def build_exploration_report(passengers: DataFrame) -> DataFrame:
    """Compute exploratory statistics for a labelled dataset as ``section, item, n, figure``.

    The sections are ``missing``, ``ticket_pieces``, ``name_pieces``, ``class_count``,
    ``class_survival`` (figure: the survival rate) and ``age_bin`` (figure: the lower edge).
    One scan computes the age range and every section except ``age_bin``, which needs a second scan.
    """
    token_counts = token_count_exprs()
    label = nan_to_null(passengers, LABEL)
    age = finite("age")
    missing_aliases = {
        column: f"_missing_{i}" for i, column in enumerate(passengers.columns)
    }
    grouped_df = checkpoint_dataframe(
        passengers.withColumns(token_counts)
        .groupBy("pclass", *token_counts)
        .agg(
            count("*").alias("n"),
            count(label).alias("n_labels"),
            F.sum(label).alias("label_sum"),
            F.min(age).alias("youngest"),
            F.max(age).alias("oldest"),
            *(
                count_if(is_missing(passengers, column)).alias(alias)
                for column, alias in missing_aliases.items()
            ),
        )
    )
    pclass = col("pclass").cast("string")
    section_specs = [
        *((column, col(column).cast("string"), "n", None) for column in token_counts),
        ("class_count", pclass, "n", None),
        ("class_survival", pclass, "n_labels", col("label_sum")),
    ]
    explode_expr = explode_rows(
        {"section": section, "item": item, "count": col(count_column), "total": total}
        for section, item, count_column, total in section_specs
    )
    counts_df = (
        grouped_df.select(explode_expr)
        .dropna(subset="item")
        .groupBy("section", "item")
        .agg(
            expr("sum(count) AS n"),
            expr("try_divide(sum(total), sum(count)) AS figure"),
        )
    )
    missing_sums = (zeroifnull(F.sum(alias)) for alias in missing_aliases.values())
    min_age, max_age, *missing_counts = grouped_df.agg(
        F.min("youngest"), F.max("oldest"), *missing_sums
    ).first()
    missing_df = create_small_dataframe(
        passengers.sparkSession,
        [
            ("missing", column, n, None)
            for column, n in zip(missing_aliases, missing_counts, strict=True)
        ],
        "section string, item string, n bigint, figure double",
    )
    bin_edges = (
        {}
        if min_age is None
        else {"age": equal_width_edges(min_age, max_age, DEFAULT_BINS)}
    )
    age_histogram_df = histogram_from_edges(passengers, bin_edges).selectExpr(
        "'age_bin' AS section", "string(bin_no) AS item", "n", "lower_edge AS figure"
    )
    return missing_df.unionByName(counts_df).unionByName(age_histogram_df)


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, token counts, class sizes and survival rates, and the age histogram.

    Returns ``section, item, n, figure``, where ``figure`` is a class's survival rate or a bin's
    lower edge.
    """
    return build_exploration_report(load_passengers(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and other percentiles of age and fare in one scan.

    Returns ``column_name, pct, n, estimate``. The rank error is at most 0.01% of ``n``.
    """
    return approx_quantiles(
        load_passengers(spark, data_dir), NUMERIC_INPUTS, PROFILE_PERCENTS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish categorical columns from identifiers.

    Returns ``column_name``, the exact ``n_present``, and ``n_distinct`` to within a few percent.
    """
    return approx_distinct(load_passengers(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency above 1% in each string column, such as a group ticket.

    These are likely fill values and hot keys. Returns ``column_name, category, n_present,
    n_estimate``.
    """
    passengers = load_passengers(spark, data_dir)
    string_columns = [
        column for column, dtype in passengers.dtypes if dtype == "string"
    ]
    return approx_frequent(passengers, string_columns)
