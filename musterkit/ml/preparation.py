"""Build feature vectors: impute and scale numeric columns, impute and encode categorical ones."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, lit, when

from musterkit.functions.missing import filled
from musterkit.ml.steps import (
    HasCategories,
    HasFillValues,
    HasMaxCategories,
    HasRanges,
    HasUnseenPolicy,
    PersistableStage,
    category_index,
    indicators,
    declare_param,
    min_max_scale,
)
from musterkit.operators.frames import create_small_dataframe
from musterkit.operators.summary import Summary, summarize


class FeatureSlot(NamedTuple):
    """Fitted metadata for one element of the feature vector."""

    column_name: str
    category: str | None = None
    is_fill: bool | None = None
    fill_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def feature(self) -> str:
        """The feature name, e.g. ``age`` for a numeric column or ``sex=male`` for an indicator."""
        return (
            self.column_name
            if self.category is None
            else f"{self.column_name}={self.category}"
        )


class _OutputParams(HasUnseenPolicy):
    asVector = declare_param(
        "asVector", "give an MLlib vector, for any classifier, and not an array"
    )

    def __init__(self):
        super().__init__()
        self._setDefault(asVector=False)


class PreprocessorModel(
    PersistableStage, Model, HasFillValues, HasRanges, HasCategories, _OutputParams
):
    """Adds ``features``: the scaled numeric values, then a one-hot block per categorical column."""

    def _filled(self, df: DataFrame, col_name: str) -> Column:
        return filled(df, col_name, self.getFills()[col_name])

    def numbers(self, df: DataFrame) -> list[Column]:
        """Return each numeric column, imputed and min-max scaled."""
        ranges = self.getRanges()
        return [
            min_max_scale(self._filled(df, name), *bounds)
            for name, bounds in ranges.items()
        ]

    def places(self, df: DataFrame, unseen_policy: str) -> list[Column]:
        """Return each categorical column, imputed and encoded with `category_index`."""
        return [
            category_index(self._filled(df, name), name, categories, unseen_policy)
            for name, categories in self.getCategories().items()
        ]

    def assemble(
        self, numeric_values: Sequence[Column], category_indices: Sequence[Column]
    ) -> Column:
        """Build the feature array: the numeric values, then the one-hot encoded categories."""
        cardinalities = map(len, self.getCategories().values())
        return concat(
            array(*numeric_values), *map(indicators, category_indices, cardinalities)
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        features = self.assemble(self.numbers(df), self.places(df, self.getUnseen()))
        if self.getOrDefault(self.asVector):
            features = when(features.isNotNull(), array_to_vector(features))
        return df.withColumn("features", features)

    def has_unseen_category(self, df: DataFrame) -> Column:
        """Flag rows with a category not seen in training. Missing values are imputed first."""
        unseen_conditions = (
            ~self._filled(df, name).isin(categories)
            for name, categories in self.getCategories().items()
        )
        return reduce(operator.or_, unseen_conditions, lit(False))

    def slots(self) -> list[FeatureSlot]:
        """Return the metadata for each element of the feature vector, in order."""
        fill_values = self.getFills()
        numeric_slots = [
            FeatureSlot(
                name, fill_value=fill_values[name], min_value=low, max_value=high
            )
            for name, (low, high) in self.getRanges().items()
        ]
        return numeric_slots + [
            FeatureSlot(name, category, is_fill=category == fill_values[name])
            for name, categories in self.getCategories().items()
            for category in categories
        ]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return `slots` as a DataFrame with a zero-based ``slot`` index."""
        return create_small_dataframe(
            spark,
            [(index, *slot) for index, slot in enumerate(self.slots())],
            "slot int, column_name string, category string, is_fill boolean, "
            "fill_value double, min_value double, max_value double",
        )


class Preprocessor(PersistableStage, Estimator, _OutputParams, HasMaxCategories):
    """Fits imputation, min-max scaling and one-hot encoding as a single estimator.

    The result matches a ``Pipeline`` of the individual stages, but each stage is fitted from the
    `Summary` of the previous stage's output, which avoids one scan per stage.
    """

    numericCols = declare_param("numericCols", "columns to fill and scale")
    categoricalCols = declare_param(
        "categoricalCols", "columns to fill and one-hot encode"
    )
    strategy = declare_param("strategy", "how numbers are filled: median or mean")

    def __init__(self, **params: Any):
        super().__init__(**params)
        self._setDefault(numericCols=[], categoricalCols=[], strategy="median")

    def summarize(self, df: DataFrame, weight: str | None = None) -> Summary:
        """Compute summary statistics for the input columns of the training data."""
        numeric_cols, categorical_cols = map(
            self.getOrDefault, (self.numericCols, self.categoricalCols)
        )
        return summarize(
            df, numeric_cols, categorical_cols, weight, self.getMaxCategories()
        )

    def fit_summary(self, raw_summary: Summary) -> PreprocessorModel:
        """Fit fill values from the raw summary, then ranges and categories from the imputed one."""
        strategy = self.getOrDefault(self.strategy)
        if strategy not in ("median", "mean"):
            raise ValueError(f"strategy must be median or mean, not {strategy!r}")
        fill_values = (
            raw_summary.medians() if strategy == "median" else raw_summary.means()
        ) | raw_summary.modes()
        imputed_summary = raw_summary.filled(fill_values)
        return PreprocessorModel(
            fills=fill_values,
            ranges=imputed_summary.ranges(),
            categories=imputed_summary.sorted_categories(),
            unseen=self.getUnseen(),
            asVector=self.getOrDefault(self.asVector),
        )

    def _fit(self, df: DataFrame) -> PreprocessorModel:
        return self.fit_summary(self.summarize(df))
