"""Preprocessing and feature engineering. All estimators are fitted on the labelled table only."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    try_divide,
)

from musterkit.functions.columns import explode_rows
from musterkit.functions.missing import finite, presence_flag
from musterkit.functions.text import title
from musterkit.ml.preparation import Preprocessor
from musterkit.ml.steps import CategoryEncoder, ExactImputer, RangeScaler
from musterkit.operators.groups import fill_with_group_median
from musterkit.operators.joins import lookup_join
from musterkit.operators.relational import union_with_origin
from musterkit.sources.tables import (
    CATEGORICAL_INPUTS,
    KEY,
    LABEL,
    NUMERIC_INPUTS,
    load_passenger_tables,
    load_new_passengers,
    load_passengers,
)
from musterkit.storage import new_staging_path, write_table


def build_standard_preprocessor(unseen: str = "error") -> Preprocessor:
    """Build the standard preprocessor.

    Age and fare are median-imputed and scaled. Port and sex are mode-imputed and one-hot encoded.
    """
    return Preprocessor(
        numericCols=NUMERIC_INPUTS, categoricalCols=CATEGORICAL_INPUTS, unseen=unseen
    )


def with_cabin_flag_and_title(passengers: DataFrame) -> DataFrame:
    """Add the two engineered features, ``has_cabin`` and ``title``."""
    return passengers.withColumns(
        {"has_cabin": presence_flag(passengers, "cabin"), "title": title("full_name")}
    )


def _impute(
    spark: SparkSession, data_dir: str, names: Sequence[str], strategy: str
) -> DataFrame:
    imputer = ExactImputer(inputCols=names, strategy=strategy).fit(
        load_passengers(spark, data_dir)
    )
    unlabelled_df = load_new_passengers(spark, data_dir).select(KEY, *names)
    return imputer.transform(imputer.with_flags(unlabelled_df))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare in the unlabelled table with the labelled table's exact medians.

    The median is robust to outliers. ``age_imputed`` and ``fare_imputed`` flag the imputed values.
    """
    return _impute(spark, data_dir, NUMERIC_INPUTS, "median")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare in the unlabelled table with the labelled table's means.

    ``age_imputed`` and ``fare_imputed`` flag the imputed values.
    """
    return _impute(spark, data_dir, NUMERIC_INPUTS, "mean")


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute port and sex in the unlabelled table with the labelled table's modes.

    ``embarked_imputed`` and ``sex_imputed`` flag the imputed values. Unseen categories are left
    unchanged.
    """
    return _impute(spark, data_dir, CATEGORICAL_INPUTS, "most_frequent")


def impute_age_by_title_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median age of passengers with the same title and class.

    A single global value would give children an adult age. ``age_source`` is ``given`` for an
    original value, ``group`` for the group median, or ``overall`` for the global median, which is
    the fallback when there is no matching group.
    """
    passengers = load_passengers(spark, data_dir).select(
        KEY, title("full_name").alias("title"), "pclass", "age"
    )
    return fill_with_group_median(passengers, "age", ["title", "pclass"], KEY).drop(
        "pclass"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale age and fare in the unlabelled table using the labelled table's ranges.

    Values are not clipped, so ``age_scaled`` and ``fare_scaled`` may fall outside [0, 1]. They are
    null for missing values.
    """
    scaler = RangeScaler(inputCols=NUMERIC_INPUTS).fit(load_passengers(spark, data_dir))
    scaled_df = scaler.transform(load_new_passengers(spark, data_dir))
    return scaled_df.select(
        KEY, *(col(name).alias(f"{name}_scaled") for name in NUMERIC_INPUTS)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode port and sex in the unlabelled table using the labelled table's categories.

    Missing values are imputed first. An unseen category yields null indicators for its column.
    """
    stages = [
        ExactImputer(inputCols=CATEGORICAL_INPUTS, strategy="most_frequent"),
        CategoryEncoder(inputCols=CATEGORICAL_INPUTS, unseen="refuse"),
    ]
    model = Pipeline(stages=stages).fit(load_passengers(spark, data_dir))
    encoded_rows = explode_rows(
        {"column_name": name, "categories": categories, "block": col(name)}
        for name, categories in model.stages[-1].getCategories().items()
    )
    return (
        model.transform(load_new_passengers(spark, data_dir))
        .select(KEY, encoded_rows)
        .select("*", posexplode("categories").alias("slot", "category"))
        .select(
            KEY,
            "column_name",
            "category",
            "slot",
            expr("int(block[slot]) AS indicator"),
        )
    )


def fit_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the standard preprocessor, save it as ``preparation``, and describe its output features.

    Each row holds the fitted parameters for one slot of the feature vector. Use
    ``PreparationModel.load`` to apply the saved model to other tables.
    """
    output_dir = output_dir or new_staging_path(spark, "fit_preparation")
    model = build_standard_preprocessor().fit(load_passengers(spark, data_dir))
    model.save(f"{output_dir}/preparation")
    return model.describe(spark)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for both tables. Rows with an unseen category get a null vector.

    The preprocessor is fitted on the labelled table. Returns ``origin, passenger_id, survived,
    features``.
    """
    tables = load_passenger_tables(spark, data_dir)
    model = build_standard_preprocessor(unseen="refuse").fit(tables["passengers"])
    return model.transform(union_with_origin(tables, "origin")).select(
        "origin", KEY, LABEL, "features"
    )


def engineered_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``features`` for both tables, with imputed inputs, the cabin flag and the title.

    Age and fare are mean-imputed, and port is mode-imputed. The output has one row per input row,
    with its source table in ``origin``.
    """
    output_dir = output_dir or new_staging_path(spark, "engineered_feature_table")
    tables = load_passenger_tables(spark, data_dir)
    stages = [
        ExactImputer(inputCols=NUMERIC_INPUTS, strategy="mean"),
        ExactImputer(inputCols=["embarked"], strategy="most_frequent"),
    ]
    imputed_df = (
        Pipeline(stages=stages)
        .fit(tables["passengers"])
        .transform(union_with_origin(tables, "origin"))
    )
    features_df = with_cabin_flag_and_title(imputed_df).select(
        "origin", KEY, LABEL, "sex", "age", "fare", "embarked", "has_cabin", "title"
    )
    return write_table(features_df, f"{output_dir}/features")


def ticket_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's ticket group size, fare per person and leave-one-out survival rate.

    Each group is reduced to three aggregates, and the passenger's own label is then subtracted,
    so the cost per row does not grow with the group size.
    """
    tables = load_passenger_tables(spark, data_dir)
    ticket_holders = union_with_origin(tables, "origin").filter(
        col("ticket").isNotNull()
    )
    ticket_stats = ticket_holders.groupBy("ticket").agg(
        count_distinct(KEY).alias("n_holders"),
        count(LABEL).alias("n_labelled"),
        F.sum(LABEL).alias("label_sum"),
    )
    passengers = tables["passengers"].select(KEY, LABEL, "ticket", "fare")
    joined_df = lookup_join(
        passengers, ticket_stats.filter("n_holders > 1"), ["ticket"], spread_by=KEY
    )

    group_size = coalesce("n_holders", lit(1))
    others_label_sum = col("label_sum") - coalesce(LABEL, lit(0))
    n_others = col("n_labelled") - presence_flag(passengers, LABEL)
    return joined_df.select(
        KEY,
        group_size.alias("group_size"),
        (finite("fare") / group_size).alias("fare_per_person"),
        try_divide(others_label_sum, n_others).alias("others_survival_rate"),
    )
