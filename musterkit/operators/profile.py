"""Data profiling: missing values, categories, ranges and histograms.

The number of scans does not grow with the number of columns.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from musterkit.functions.columns import to_column
from musterkit.functions.missing import as_category, finite, is_missing
from musterkit.operators.binning import equal_width_edges, with_bins
from musterkit.operators.frames import melt, create_small_dataframe
from musterkit.operators.relational import union_with_origin

DEFAULT_BINS = 15


def column_summary(frame: DataFrame) -> DataFrame:
    """Return one row per column: ``column_name, column_no, is_numeric, n_rows, n_missing``."""
    fields = frame.schema.fields
    counts = frame.agg(
        F.count("*").alias("n_rows"),
        array(*(count_if(is_missing(frame, field.name)) for field in fields)).alias(
            "missing"
        ),
    )
    is_numeric = [isinstance(field.dataType, NumericType) for field in fields]
    return counts.select(
        "n_rows", posexplode("missing").alias("at", "n_missing")
    ).select(
        get(lit(frame.columns), "at").alias("column_name"),
        (col("at") + 1).alias("column_no"),
        get(lit(is_numeric), "at").alias("is_numeric"),
        "n_rows",
        "n_missing",
    )


def categories(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the columns to one ``(column_name, category)`` string pair per non-missing value."""
    unpivoted = melt(
        frame, {name: as_category(frame, name) for name in names}, "category"
    )
    return unpivoted.filter(col("category").isNotNull())


def distinct_values(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the distinct non-missing values of each column as ``(column_name, category)``."""
    return categories(frame, names).distinct()


def _add_shares(counts: DataFrame, share_cols: Mapping[str, str]) -> DataFrame:
    """Add each count as a fraction of its total per ``column_name``.

    ``share_cols`` maps output column names to count columns. A window would send all values of a
    column to one task, so the totals (one row per profiled column) are broadcast instead.
    """
    totals = counts.groupBy("column_name").agg(
        *(F.sum(count).alias(f"_{count}") for count in share_cols.values())
    )
    return counts.join(broadcast(totals), "column_name", "left").select(
        *counts.columns,
        *(
            try_divide(count, f"_{count}").alias(share)
            for share, count in share_cols.items()
        ),
    )


def _category_counts(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    return (
        categories(frame, names)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("n"))
    )


def value_counts(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count rows per non-missing value of each column: ``column_name, category, n, n_share``."""
    return _add_shares(_category_counts(frame, names), {"n_share": "n"})


def most_frequent(frame: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column, breaking ties by choosing the smallest value.

    Supports any cardinality. Columns with only missing values are omitted.
    """
    mode = min_by("category", struct(-col("n"), "category"))
    modes = dict(
        _category_counts(frame, names).groupBy("column_name").agg(mode).collect()
    )
    return {name: modes[name] for name in names if name in modes}


def get_frequent_values(frame: DataFrame, name: str, min_share: float) -> list[str]:
    """Return the values whose relative frequency in the column is at least ``min_share``.

    The result has at most ``1 / min_share`` values.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    frequent = value_counts(frame, [name]).filter(col("n_share") >= min_share)
    return sorted(row.category for row in frequent.collect())


def means(frame: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, omitting columns that have none."""
    row = frame.agg(*(avg(finite(name)) for name in names)).first()
    return {
        name: mean for name, mean in zip(names, row, strict=True) if mean is not None
    }


def value_ranges(
    frame: DataFrame, names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the min and max of each column's finite values, omitting columns that have none."""
    min_max = frame.agg(
        *(array(F.min(value), F.max(value)) for value in map(finite, names))
    )
    ranges = zip(names, min_max.first(), strict=True)
    return {name: (low, high) for name, (low, high) in ranges if low is not None}


def histogram_edges(
    frame: DataFrame, names: Sequence[str], bins: int = DEFAULT_BINS
) -> dict[str, list[float]]:
    """Compute equal-width bin edges for each column that has a finite value."""
    ranges = value_ranges(frame, names)
    return {
        name: equal_width_edges(low, high, bins) for name, (low, high) in ranges.items()
    }


def with_histogram_bins(
    frame: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add each column's bin index as ``<column>_bin``. The last bin includes its upper edge."""
    return with_bins(
        frame, {name: col_edges[1:-1] for name, col_edges in edges.items()}
    )


def histogram(
    frame: DataFrame, names: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count finite values in equal-width bins: ``column_name, bin_no, lower_edge, upper_edge, n``.

    Empty bins are included. Columns with no finite values are omitted.
    """
    return histogram_from_edges(frame, histogram_edges(frame, names, bins))


def histogram_from_edges(
    frame: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute a `histogram` from precomputed bin edges in a single scan."""
    empty_bins = create_small_dataframe(
        frame.sparkSession,
        [
            (name, i, *bounds, 0)
            for name in edges
            for i, bounds in enumerate(pairwise(edges[name]))
        ],
        "column_name string, bin_no int, lower_edge double, upper_edge double, n bigint",
    )
    if not edges:
        return empty_bins
    bin_columns = {name: to_column(f"{name}_bin") for name in edges}
    binned = melt(with_histogram_bins(frame, edges), bin_columns, "bin_no")
    values = binned.filter(col("bin_no").isNotNull()).withColumn("n", lit(1))
    return (
        empty_bins.unionByName(values, allowMissingColumns=True)
        .groupBy("column_name", "bin_no")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.sum("n").alias("n"),
        )
    )


def compare_distributions(
    train_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute row counts and proportions for both datasets per ``column_name`` and ``band``.

    Each category is its own band. A numeric value's band is its training histogram bin, or
    ``below`` or ``above`` if out of range. Missing and non-finite values have a null band.
    """
    edges = histogram_edges(train_df, numeric_cols, bins) if numeric_cols else {}
    bands = {name: as_category(train_df, name) for name in categorical_cols}
    for name in numeric_cols:
        if name not in edges:
            raise ValueError(
                f"column {name} has no finite training value to build bands from"
            )
        bands[name] = (
            when(finite(name) < edges[name][0], "below")
            .when(finite(name) > edges[name][-1], "above")
            .otherwise(to_column(f"{name}_bin").cast("string"))
        )
    sides = {
        side: melt(with_histogram_bins(df, edges), bands, "band")
        for side, df in {"train": train_df, "new": new_df}.items()
    }
    n_per_side = (count_if(col("side") == side).alias(f"n_{side}") for side in sides)
    counts = (
        union_with_origin(sides, "side").groupBy("column_name", "band").agg(*n_per_side)
    )
    return _add_shares(counts, {f"share_{side}": f"n_{side}" for side in sides})
