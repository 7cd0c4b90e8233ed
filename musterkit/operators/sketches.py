"""Approximate column profiling in a single scan. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from musterkit.functions.columns import explode_rows, to_column
from musterkit.functions.missing import finite, is_missing
from musterkit.operators.profile import categories

# One task merges all sketches of a column, so their number must not grow with the table.
MAX_SKETCHES = 10_000


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the finite values. Returns ``column_name, pct, n, estimate``.

    Each estimate is an actual value from its column, with a rank error of at most ``n / accuracy``.
    """
    quantiles = [pct / 100 for pct in percentiles]
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(finite(name)).alias("n"),
            percentile_approx(finite(name), quantiles, accuracy).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.coalesce(MAX_SKETCHES)
        .agg(inline(array(*sketches)))
        .select("*", posexplode(lit(list(percentiles))).alias("at", "pct"))
        .select("column_name", "pct", "n", get("estimates", "at").alias("estimate"))
    )


def approx_distinct(df: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate each column's distinct count. Returns ``column_name, n_present, n_distinct``.

    The HyperLogLog sketch has a standard error of about 0.8% at the default size.
    """
    # Hash the values first, because the sketch does not support doubles and ignores empty strings.
    hash_exprs = [
        when(~is_missing(df, name), xxhash64(to_column(name))).alias(f"hash_{i}")
        for i, name in enumerate(df.columns)
    ]
    hashed_df = df.select(*hash_exprs).coalesce(MAX_SKETCHES)
    return hashed_df.agg(
        explode_rows(
            {
                "column_name": name,
                "n_present": count(f"hash_{i}"),
                "n_distinct": hll_sketch_estimate(
                    hll_sketch_agg(f"hash_{i}", log2_buckets)
                ),
            }
            for i, name in enumerate(df.columns)
        )
    )


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's frequent values. Returns ``column_name, category, n_present, n_estimate``.

    Every value with a relative frequency above ``min_share`` is reported, and none below
    ``min_share / 2``.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must be from 0.0001 to 1, not {min_share}")
    # The sketch error is at most 3.5 / n_tracked of the row count, well within the margin on
    # either side of the cutoff.
    n_reported = int(2 / min_share)
    n_tracked = int(50 / min_share)
    cutoff = 0.75 * min_share
    grouped = categories(df.coalesce(MAX_SKETCHES), columns).groupBy("column_name")
    sketches = grouped.agg(
        count("*").alias("n_present"),
        expr(f"approx_top_k(category, {n_reported}, {n_tracked})").alias("top"),
    )
    return (
        sketches.select("*", inline("top").alias("category", "n_estimate"))
        .filter(col("n_estimate") >= cutoff * col("n_present"))
        .select("column_name", "category", "n_present", "n_estimate")
    )
