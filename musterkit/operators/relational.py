"""Relational operators: filtering, projection, unions and set comparisons."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from musterkit.functions.columns import to_column, to_columns
from musterkit.functions.missing import is_missing, nan_to_null
from musterkit.operators.frames import require_columns


def head(
    df: DataFrame, order_by: str, n: int = 5, subset: DataFrame | None = None
) -> DataFrame:
    """Return the first ``n`` rows in ascending order of ``order_by``, nulls first.

    The sort column is scanned on its own to find an upper bound. Predicate pushdown on that bound
    then lets a columnar source skip most of the wide rows. Pass a ``subset`` of the rows that is
    cheaper to scan than ``df`` to compute the bound from it instead.
    """
    key = to_column(order_by)
    smallest_keys = (df if subset is None else subset).select(key).orderBy(key).limit(n)
    upper_bound, n_found = smallest_keys.agg(F.max(key), count("*")).first()
    candidates = (
        df.filter(key.isNull() | (key <= lit(upper_bound))) if n_found == n else df
    )
    return candidates.orderBy(key).limit(n)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by their exact names."""
    require_columns(df, columns)
    return df.select(*to_columns(columns))


def split_features_and_label(
    df: DataFrame, label: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return all columns except the label, and ``(key, label)``. The two can be joined on key."""
    return df.drop(label), select_columns(df, [key, label])


def _any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    require_columns(df, columns)
    return reduce(operator.or_, (is_missing(df, name) for name in columns), lit(False))


def filter_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a missing value in any of the given columns."""
    return df.filter(_any_missing(df, columns))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows with a missing value in any of the given columns."""
    return df.filter(~_any_missing(df, columns))


def missing_mask(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace every column not in ``keep`` with a boolean ``<column>_missing`` flag."""
    mask_cols = [name for name in df.columns if name not in keep]
    return df.select(
        *to_columns(keep),
        *(is_missing(df, name).alias(f"{name}_missing") for name in mask_cols),
    )


def union_with_origin(dfs: Mapping[str, DataFrame], origin_col: str) -> DataFrame:
    """Union DataFrames by column name, recording each row's source in ``origin_col``.

    Missing columns are filled with null. Duplicate rows are kept.
    """
    tagged_dfs = (
        df.select(lit(name).alias(origin_col), "*") for name, df in dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def set_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames with ``in_left`` and ``in_right`` flags.

    One aggregation gives both set differences, and partial aggregation before the shuffle
    prevents skew from frequent values.
    """
    combined = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    return combined.groupBy(*to_columns(left.columns)).agg(
        bool_or("_left").alias("in_left"), bool_or(~col("_left")).alias("in_right")
    )


def except_values(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-missing values that are in ``left`` but not in ``right``."""
    dfs = (df.select(nan_to_null(df, column).alias(column)) for df in (left, right))
    left_only = set_membership(*dfs).filter(
        ~col("in_right") & to_column(column).isNotNull()
    )
    return left_only.select(to_column(column))
