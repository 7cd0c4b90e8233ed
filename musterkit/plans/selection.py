"""Row filtering and column selection jobs for the passenger tables."""

from pyspark.sql import DataFrame, SparkSession

from musterkit.operators.relational import (
    drop_missing,
    except_values,
    filter_missing,
    head,
    select_columns,
    split_features_and_label,
    union_with_origin,
)
from musterkit.sources.tables import (
    KEY,
    LABEL,
    MODEL_INPUTS,
    load_passenger_tables,
    load_new_passengers,
    load_passengers,
)
from musterkit.storage import new_staging_path


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five labelled passengers with the smallest ids."""
    return head(load_passengers(spark, data_dir), KEY)


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, the label and the four model inputs.

    All rows are returned unchanged, and the other columns are pruned from the scan.
    """
    return select_columns(load_passengers(spark, data_dir), [KEY, LABEL, *MODEL_INPUTS])


def separate_features_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all columns except the label, and write the labels, keyed by id, to ``labels``.

    This prevents target leakage into features built from the result. Joining the two outputs on
    the id restores the original table.
    """
    output_dir = output_dir or new_staging_path(spark, "separate_features_label")
    features, labels = split_features_and_label(
        load_passengers(spark, data_dir), LABEL, KEY
    )
    labels.write.parquet(f"{output_dir}/labels")
    return features


def rows_missing_age_or_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers with a missing label or age.

    Includes all columns. An age of zero or a label other than 0 or 1 does not count as missing.
    """
    return filter_missing(load_passengers(spark, data_dir), [LABEL, "age"])


def complete_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the passengers whose label and model inputs are all present.

    These rows need no imputation. All columns are returned, and the others may have missing values.
    """
    return drop_missing(load_passengers(spark, data_dir), [LABEL, *MODEL_INPUTS])


def tickets_only_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that appear in the labelled table but not in the unlabelled table.

    Returns distinct ``ticket`` values. Nothing learned from these tickets applies at scoring time.
    """
    labelled_df = load_passengers(spark, data_dir)
    unlabelled_df = load_new_passengers(spark, data_dir)
    return except_values(labelled_df, unlabelled_df, "ticket")


def stack_passenger_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both passenger tables by column name, recording the source table in ``origin``.

    The label is null for unlabelled passengers. Duplicate rows and overlapping ids are preserved.
    """
    return union_with_origin(load_passenger_tables(spark, data_dir), "origin")
