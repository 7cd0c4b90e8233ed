"""Binning of numeric columns."""

import math
import sys
from collections.abc import Collection, Mapping
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from musterkit.functions.missing import finite


def equal_width_edges(low: float, high: float, bins: int) -> list[float]:
    """Return ``bins + 1`` evenly spaced edges. A zero-width range is padded by 0.5 on each side."""
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    return [low, *(low + i * width for i in range(1, bins)), high]


def with_bins(df: DataFrame, splits: Mapping[str, Collection[float]]) -> DataFrame:
    """Add ``<column>_bin``: the number of split points at or below the column's finite value.

    Uses a binary search over the split points, because dividing by the bin width can assign
    values on an edge to the wrong bin.
    """
    if not splits:
        return df
    # Bucketizer needs at least one split point, so add a lower bound for all finite values.
    # It also orders -0.0 below 0.0, so a split at zero must be -0.0.
    padded = [
        sorted([-sys.float_info.max, *(x or -0.0 for x in xs)])
        for xs in splits.values()
    ]
    input_cols = [f"_bin_input_{i}" for i in range(len(splits))]
    output_cols = [f"_bin_output_{i}" for i in range(len(splits))]
    bucketizer = Bucketizer(
        splitsArray=[sorted({-math.inf, *points, math.inf}) for points in padded],
        inputCols=input_cols,
        outputCols=output_cols,
    )
    bin_cols = {}
    for name, points, in_col, out_col in zip(
        splits, padded, input_cols, output_cols, strict=True
    ):
        # Bucketizer requires distinct split points, so count the duplicates separately.
        duplicates = (
            point for point, next_point in pairwise(points) if point == next_point
        )
        offsets = ((col(in_col) >= point).cast("int") for point in duplicates)
        bin_cols[f"{name}_bin"] = sum(offsets, expr(f"int({out_col}) - 1"))
    input_df = df.withColumns(dict(zip(input_cols, map(finite, splits), strict=True)))
    return (
        bucketizer.transform(input_df)
        .withColumns(bin_cols)
        .drop(*input_cols, *output_cols)
    )
