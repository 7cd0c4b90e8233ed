"""Discretize rows into the binned features that the trees are trained on.

A row's *cell* is the combination of its quantile bin for each preprocessed numeric column and its
category index for each categorical column. The number of cells is bounded by the number of bins
and categories, regardless of the row count.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from musterkit.functions.columns import to_columns
from musterkit.ml.preparation import Preprocessor, PreprocessorModel
from musterkit.ml.steps import min_max_scale
from musterkit.operators.binning import with_bins
from musterkit.operators.frames import require_columns, row_count


@dataclass(frozen=True)
class FeatureBins:
    """A fitted preprocessor and the sorted, scaled bin edges (``cuts``) of each numeric column.

    Cut ``k`` is the inclusive upper bound of bin ``k``.
    """

    preparation: PreprocessorModel
    cuts: list[list[float]]

    @property
    def _numbers(self) -> list[str]:
        return [f"_number_{i}" for i in range(len(self.cuts))]

    @property
    def _places(self) -> list[str]:
        return [f"_place_{i}" for i in range(len(self.preparation.getCategories()))]

    @property
    def columns(self) -> list[str]:
        """The names of the integer columns that identify a cell."""
        return [f"{col_name}_bin" for col_name in self._numbers] + self._places

    @property
    def shape(self) -> list[int]:
        """The cardinality of each of the `columns`, whose values start at 0."""
        categories = self.preparation.getCategories().values()
        return [len(values) + 1 for values in [*self.cuts, *categories]]

    def grid(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row for every possible cell."""
        index_exprs = (
            f"int(id DIV {math.prod(self.shape[:i])} % {self.shape[i]}) AS {name}"
            for i, name in enumerate(self.columns)
        )
        return spark.range(math.prod(self.shape)).selectExpr(*index_exprs)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the cell columns to each row. An unseen category sets no one-hot indicator."""
        require_columns(df, self.preparation.getFills())
        exprs = self.preparation.numbers(df) + self.preparation.places(df, "ignore")
        preprocessed_df = df.withColumns(
            dict(zip(self._numbers + self._places, exprs, strict=True))
        )
        lower_bounds = {
            col_name: [math.nextafter(cut, math.inf) for cut in cuts]
            for col_name, cuts in zip(self._numbers, self.cuts, strict=True)
        }
        return with_bins(preprocessed_df, lower_bounds).drop(*self._numbers)

    def count(
        self, df: DataFrame, group_cols: Sequence[str], weight_col: str | None = None
    ) -> DataFrame:
        """Return the row count ``n``, grouped by ``group_cols`` and cell."""
        grouped = self.assign(df).groupBy(*to_columns(group_cols), *self.columns)
        return grouped.agg(row_count(weight_col).alias("n"))

    def vector(self) -> Column:
        """Build the trees' feature vector for a cell, with bin indices in place of numeric values.

        The vector is sparse, so it stores one entry per input column regardless of cardinality.
        """
        n_numeric = len(self._numbers)
        offsets = list(
            accumulate((size - 1 for size in self.shape[n_numeric:]), initial=n_numeric)
        )
        # An unseen category (index 0) is stored as a zero in the first slot of its one-hot block.
        slots = [
            f"{offset} + greatest({index_col} - 1, 0)"
            for offset, index_col in zip(offsets, self._places)
        ]
        indices = ", ".join([*map(str, range(n_numeric)), *slots])
        values = ", ".join(
            [*self.columns[:n_numeric], *(f"sign({c})" for c in self._places)]
        )
        fields = f"'type', 0, 'size', {offsets[-1]}, "
        fields += f"'indices', array({indices}), 'values', array({values})"
        # Spark has no function that builds a sparse vector, but it can parse one from JSON.
        vector_json = expr(f"to_json(named_struct('vector', named_struct({fields})))")
        return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    def to_json(self) -> str:
        """Serialize the fitted preprocessor params and bin edges to JSON."""
        params = {
            param.name: value
            for param, value in self.preparation.extractParamMap().items()
        }
        return json.dumps({"preparation": params, "cuts": self.cuts})

    @classmethod
    def from_json(cls, json_str: str) -> Self:
        """Deserialize an instance from the output of `to_json`."""
        state = json.loads(json_str)
        return cls(PreprocessorModel(**state["preparation"]), state["cuts"])


def fit_feature_bins(
    train_df: DataFrame,
    preprocessor: Preprocessor,
    n_bins: int,
    weight_col: str | None = None,
) -> FeatureBins:
    """Fit the preprocessor and about ``n_bins`` bins per numeric column from a single summary."""
    summary = preprocessor.summarize(train_df, weight_col).refined(for_bins=True)
    preprocessor_model = preprocessor.fit_summary(summary)
    raw_cuts = summary.filled(preprocessor_model.getFills()).quantile_cuts(n_bins)
    cuts = [
        sorted({min_max_scale(cut, low, high) for cut in raw_cuts[name]})
        for name, (low, high) in preprocessor_model.getRanges().items()
    ]
    return FeatureBins(preprocessor_model, cuts)
