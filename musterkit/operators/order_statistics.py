"""Exact running totals and medians for any number of groups of any size.

These operators take *value counts*: rows of ``(*keys, value, n)`` with one row per distinct finite
value in a group. Pre-aggregating removes skew from frequent values. The input is read more than
once, so cache or materialize it first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, first, lit

from musterkit.operators.binning import with_bins

ROWS_PER_SLICE = 100_000
SLICES_PER_TASK = 4
MAX_SLICES = 20_000


def window_totals(keys: Sequence[str], measures: Sequence[str]) -> dict[str, Column]:
    """Build the window expressions for `running_totals`. Each group must fit in a single task."""
    window = Window.partitionBy(*keys).orderBy("value")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {"previous_value": F.max("value").over(preceding_window)}
    for name in measures:
        totals[f"{name}_below"] = coalesce(F.sum(name).over(preceding_window), lit(0))
        totals[f"{name}_total"] = F.sum(name).over(full_window)
    return totals


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("n",),
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``previous_value``, and for each measure ``<measure>_below`` and ``<measure>_total``.

    These are the group's next smaller value, the measure's sum over all smaller values, and its
    sum over the group. Input with more than ``slice_rows`` rows is range-partitioned by value into
    slices that are summed in parallel. Each slice starts with a carry row holding the totals of
    all preceding slices, so the approximate boundaries affect load balancing but not the result.
    """
    n_rows = counts.count()
    if n_rows <= slice_rows:
        return counts.withColumns(window_totals(keys, measures))

    n_tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(
        math.ceil(n_rows / slice_rows), SLICES_PER_TASK * n_tasks, MAX_SLICES
    )
    probabilities = [i / n_slices for i in range(1, n_slices)]
    boundaries = counts.approxQuantile("value", probabilities, 0.25 / n_slices)
    sliced = with_bins(counts, {"value": set(boundaries)})

    slice_keys = [*keys, "value_bin"]
    slice_totals = sliced.groupBy(*slice_keys).agg(
        F.max("value").alias("value"), *(F.sum(name).alias(name) for name in measures)
    )
    carry_rows = slice_totals.withColumns(window_totals(keys, measures)).select(
        *slice_keys,
        lit(True).alias("_carry"),
        col("previous_value").alias("value"),
        *(col(f"{name}_below").alias(name) for name in measures),
        *(f"{name}_total" for name in measures),
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("value")
    totals = window_totals(slice_keys, measures) | {
        f"{name}_total": first(f"{name}_total").over(slice_window) for name in measures
    }
    summed = sliced.unionByName(carry_rows, allowMissingColumns=True).withColumns(
        totals
    )
    return summed.filter(col("_carry").isNull()).select(*counts.columns, *totals)


def medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for even counts."""
    middle = running_totals(counts, keys).filter(
        "n_total BETWEEN 2 * n_below AND 2 * (n_below + n)"
    )
    return middle.groupBy(*keys).agg(avg("value").alias("median"))
