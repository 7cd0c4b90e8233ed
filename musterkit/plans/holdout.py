"""Train/test splitting and CSV export jobs for the labelled dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from musterkit.functions.columns import explode_rows
from musterkit.functions.missing import nan_to_null
from musterkit.operators.relational import union_with_origin
from musterkit.operators.sampling import DEFAULT_SEED, DEFAULT_TEST_SHARE, assign_splits
from musterkit.sources.csv_files import (
    read_exported_csv,
    write_csv,
    write_partitioned_csv,
)
from musterkit.sources.tables import KEY, load_passengers
from musterkit.storage import new_staging_path

SPLIT_NAMES = ("train", "test")


def export_splits(split_df: DataFrame, output_dir: str) -> None:
    """Write each split's features and label to a new CSV directory named after the split."""
    write_partitioned_csv(split_df, "side", SPLIT_NAMES, output_dir)


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each passenger to a reproducible train or test split of exact size.

    Returns ``passenger_id, side``. The test split is an unstratified random sample of
    ``test_share`` of the rows, with the row count rounded up.
    """
    return assign_splits(
        load_passengers(spark, data_dir).select(KEY), [KEY], test_share, seed
    )


def split_export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled dataset, export both splits as CSV, and return the reloaded rows.

    Writes the ``train`` and ``test`` directories; ``side`` identifies each row's split. NaN and
    empty strings are read back as null, and all other values round-trip unchanged.
    """
    output_dir = output_dir or new_staging_path(spark, "split_export_csv")
    passengers = load_passengers(spark, data_dir)
    export_splits(assign_splits(passengers, [KEY], test_share, seed), output_dir)
    exported_dfs = {
        split: read_exported_csv(spark, f"{output_dir}/{split}", passengers.schema)
        for split in SPLIT_NAMES
    }
    return union_with_origin(exported_dfs, "side").select(*passengers.columns, "side")


def export_reload_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the labelled dataset as CSV, reload it with the standard loader, and reconcile values.

    ``output_dir`` becomes a data directory containing ``passengers.csv``. For each ``column_name``,
    reloaded values are counted as kept, missing (also missing before the export) or lost (empty
    strings and null tokens such as ``NA``). ``n_line_breaks`` counts the reloaded values that
    contain a line break.
    """
    output_dir = output_dir or new_staging_path(spark, "export_reload_check")
    passengers = load_passengers(spark, data_dir)
    write_csv(passengers, f"{output_dir}/passengers.csv")

    def prepare_for_comparison(df: DataFrame, alias: str) -> DataFrame:
        """Normalize NaN to null, flag line breaks, and hash strings to avoid shuffling long values."""
        select_exprs = []
        for column, dtype in df.dtypes:
            value = nan_to_null(df, column)
            has_line_break = lit(False)
            if dtype == "string":
                has_line_break = value.rlike("[\r\n]")
                value = when(value.isNotNull(), xxhash64(value))
            select_exprs += [
                value.alias(column),
                has_line_break.alias(f"{column}_has_break"),
            ]
        return df.select(*select_exprs).alias(alias)

    loaded_df = prepare_for_comparison(load_passengers(spark, output_dir), "loaded")
    count_exprs = []
    for column in passengers.columns:
        loaded_col = col(f"loaded.{column}")
        original_col = col(f"original.{column}")
        count_exprs.append(
            {
                "column_name": column,
                "n_loaded": count("*"),
                "n_kept": count_if(loaded_col == original_col),
                "n_missing": count_if(loaded_col.isNull() & original_col.isNull()),
                "n_lost": count_if(loaded_col.isNull() & original_col.isNotNull()),
                "n_line_breaks": count_if(col(f"loaded.{column}_has_break")),
            }
        )
    join_condition = col(f"loaded.{KEY}") == col(f"original.{KEY}")
    joined_df = loaded_df.join(
        prepare_for_comparison(passengers, "original"), join_condition, "left"
    )
    return joined_df.agg(explode_rows(count_exprs))
