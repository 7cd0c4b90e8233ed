"""Deduplication and upserts for keyed tables with versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from musterkit.functions.columns import to_column, to_columns
from musterkit.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Nulls sort as oldest.

    Spark also applies the one-row limit before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(to_column(key)).orderBy(
        *map(desc, to_columns(version_cols))
    )
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def merge_latest(
    target: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into a table with one row per key, keeping the latest row for each key.

    The version columns are retained, so the merge is idempotent and independent of the order and
    batching of updates. As long as the updated keys are small enough to broadcast, unaffected
    rows are never shuffled.
    """
    updated_keys = broadcast_if_small(updates.select(to_column(key)).distinct())
    # Any update supersedes an unversioned row, so those rows need not be read for deduplication.
    versioned = target.filter(to_column(version_cols[0]).isNotNull())
    candidates = versioned.join(updated_keys, key, "left_semi").unionByName(updates)
    unchanged = target.join(updated_keys, key, "left_anti")
    return unchanged.unionByName(latest_per_key(candidates, key, version_cols))
