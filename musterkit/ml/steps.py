"""Imputation, scaling and encoding stages for ``pyspark.ml`` that replace their input columns.

The MLlib equivalents behave differently: its imputer only approximates the median and does not
support strings, and its scaler maps a constant column to 0.5. A fitted stage stores a few
constants per column and applies them row by row, so it also supports streaming DataFrames.
"""

import json
import zlib
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    crc32,
    expr,
    from_json,
    get,
    lit,
    nullifzero,
    raise_error,
    try_element_at,
    when,
    zeroifnull,
)

from musterkit.functions.missing import as_category, filled, finite, coerce_like
from musterkit.operators.profile import means, most_frequent, value_ranges
from musterkit.operators.summary import MAX_CATEGORIES, require_values, summarize

UNSEEN_POLICIES = ("error", "ignore", "refuse")
CATEGORIES_PER_BUCKET = 16

FILL_STRATEGIES = {
    "median": lambda df, columns: summarize(df, columns).medians(),
    "mean": means,
    "most_frequent": most_frequent,
}


def min_max_scale(value: Column | float, low: float, high: float) -> Column | float:
    """Scale ``low`` to 0 and ``high`` to 1, without clipping. A zero range is treated as 1."""
    return (value - low) / ((high - low) or 1.0)


def category_index(
    category: Column, name: str, categories: Sequence[str], unseen: str
) -> Column:
    """Return the 1-based index of the category in ``categories``.

    ``unseen`` controls how other values are handled: ``error`` raises, ``ignore`` returns 0 and
    ``refuse`` returns null.
    """
    if unseen not in UNSEEN_POLICIES:
        raise ValueError(f"unseen must be one of {UNSEEN_POLICIES}, not {unseen!r}")
    index = _lookup_index(category, categories)
    if unseen == "ignore":
        return index
    if unseen == "refuse":
        return nullifzero(index)
    message = concat_ws(": ", lit(f"unseen category in column {name}"), category)
    return when(index > 0, index).otherwise(raise_error(message))


def _lookup_index(category: Column, categories: Sequence[str]) -> Column:
    """Return the 1-based index of the category, or 0 if it is not found.

    Spark searches arrays and maps linearly, so long lists are split into hash buckets.
    """
    n_buckets = len(categories) // CATEGORIES_PER_BUCKET
    if n_buckets < 2:
        return array_position(lit(list(categories)), category).cast("int")
    buckets = [{} for _ in range(n_buckets)]
    for index, value in enumerate(categories, start=1):
        buckets[zlib.crc32(value.encode()) % n_buckets][value] = index
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, int>>")
    bucket = get(hash_table, (crc32(category) % n_buckets).cast("int"))
    return zeroifnull(try_element_at(bucket, category))


def indicators(place: Column, width: int) -> Column:
    """One-hot encode a `category_index` as an array. Index 0 gives all zeros; null gives null."""
    # Each result is a slice of one constant array with a single 1.0 in the middle.
    base = expr(
        f"concat(array_repeat(0D, {width - 1}), array(1D), array_repeat(0D, {width}))"
    )
    return F.slice(base, width + 1 - place, width)


def declare_param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable so the stage can be saved."""
    return Param(Params._dummy(), name, doc)


class PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that take keyword parameters and can be saved and loaded."""

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)


class HasFillValues(Params):
    """Mixin for models that store a fill value for each column."""

    fills = declare_param("fills", "the fill value of each column")

    def getFills(self) -> dict[str, float | str]:
        return self.getOrDefault(self.fills)


class HasRanges(Params):
    """Mixin for models that store the min and max of each numeric column."""

    ranges = declare_param(
        "ranges", "the least and the greatest value of each numeric column"
    )

    def getRanges(self) -> dict[str, Sequence[float]]:
        return self.getOrDefault(self.ranges)


class HasCategories(Params):
    """Mixin for models that store the categories of each categorical column."""

    categories = declare_param(
        "categories", "the sorted categories of each categorical column"
    )

    def getCategories(self) -> dict[str, list[str]]:
        return self.getOrDefault(self.categories)


class HasUnseenPolicy(Params):
    """Mixin for stages with a policy for categories not seen during fitting."""

    unseen = declare_param(
        "unseen", "error, ignore (no indicator is set) or refuse (null)"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(unseen="error")

    def getUnseen(self) -> str:
        return self.getOrDefault(self.unseen)


class HasMaxCategories(Params):
    """Mixin for estimators that raise on too many categories in a column rather than drop some."""

    maxCategories = declare_param(
        "maxCategories", "more categories in one column are an error"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(maxCategories=MAX_CATEGORIES)

    def getMaxCategories(self) -> int:
        return self.getOrDefault(self.maxCategories)


class ExactImputerModel(PersistableStage, Model, HasFillValues):
    """Imputes missing values with the fill values learned by `ExactImputer`."""

    def with_flags(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_imputed`` flags marking the values that ``transform`` will impute."""
        flags = {
            f"{name}_imputed": coerce_like(df, name, fill_value).isNull()
            for name, fill_value in self.getFills().items()
        }
        return df.withColumns(flags)

    def _transform(self, df: DataFrame) -> DataFrame:
        fill_values = self.getFills()
        return df.withColumns(
            {name: filled(df, name, fill_values[name]) for name in fill_values}
        )


class ExactImputer(PersistableStage, Estimator, HasInputCols):
    """Learns a fill value per column.

    ``median`` and ``mean`` use only finite values. ``most_frequent`` treats values as strings
    and breaks ties by choosing the smallest.
    """

    strategy = declare_param("strategy", "median, mean or most_frequent")

    def __init__(self, strategy: str = "median", **params: Any):
        super().__init__(strategy=strategy, **params)

    def _fit(self, df: DataFrame) -> ExactImputerModel:
        columns = self.getInputCols()
        strategy = self.getOrDefault(self.strategy)
        if strategy not in FILL_STRATEGIES:
            raise ValueError(
                f"strategy must be one of {tuple(FILL_STRATEGIES)}, not {strategy!r}"
            )
        fill_values = FILL_STRATEGIES[strategy](df, columns)
        require_values(columns, fill_values)
        return ExactImputerModel(fills=fill_values)


class RangeScalerModel(PersistableStage, Model, HasRanges):
    """Scales each column by the range learned by `RangeScaler`. Non-finite values become null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        ranges = self.getRanges()
        return df.withColumns(
            {name: min_max_scale(finite(name), *ranges[name]) for name in ranges}
        )


class RangeScaler(PersistableStage, Estimator, HasInputCols):
    """Learns the range of each column's finite values, for min-max scaling."""

    def _fit(self, df: DataFrame) -> RangeScalerModel:
        ranges = value_ranges(df, self.getInputCols())
        require_values(self.getInputCols(), ranges)
        return RangeScalerModel(ranges=ranges)


class CategoryEncoderModel(PersistableStage, Model, HasCategories, HasUnseenPolicy):
    """Replaces each column with its one-hot encoded array (see `indicators`)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_cols = {}
        for name, categories in self.getCategories().items():
            index = category_index(
                as_category(df, name), name, categories, self.getUnseen()
            )
            encoded_cols[name] = indicators(index, len(categories))
        return df.withColumns(encoded_cols)


class CategoryEncoder(
    PersistableStage, Estimator, HasInputCols, HasUnseenPolicy, HasMaxCategories
):
    """Learns all categories of each column for one-hot encoding, sorted by code point."""

    def _fit(self, df: DataFrame) -> CategoryEncoderModel:
        columns = self.getInputCols()
        max_categories = self.getMaxCategories()
        summary = summarize(df, categorical=columns, max_categories=max_categories)
        return CategoryEncoderModel(
            categories=summary.sorted_categories(), unseen=self.getUnseen()
        )
