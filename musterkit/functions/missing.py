"""Column expressions for detecting and imputing missing values.

A value is *missing* when it is null or NaN. Statistics also exclude infinities, so they use only
*finite* values. Empty strings are not considered missing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, isnull, lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType

from musterkit.functions.columns import ColumnOrName, to_column


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType | FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """Return true where the column is null or NaN. The result is never null."""
    value = to_column(name)
    return isnull(value) | isnan(value) if _is_floating(df, name) else isnull(value)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN values in the column with null."""
    value = to_column(name)
    return nanvl(value, lit(None)) if _is_floating(df, name) else value


def as_category(df: DataFrame, name: str) -> Column:
    """Cast the column to string, with null for missing values."""
    return nan_to_null(df, name).cast("string")


def presence_flag(df: DataFrame, name: str) -> Column:
    """Return 1 where the column has a value and 0 where it is missing."""
    return (~is_missing(df, name)).cast("int")


def finite(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = to_column(number).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def coerce_like(df: DataFrame, name: str, reference: float | str) -> Column:
    """Cast the column to a category if ``reference`` is a string, otherwise to a finite double."""
    return as_category(df, name) if isinstance(reference, str) else finite(name)


def filled(df: DataFrame, name: str, fill_value: float | str) -> Column:
    """Impute missing categories, or missing and infinite numbers, with ``fill_value``."""
    return coalesce(coerce_like(df, name, fill_value), lit(fill_value))
