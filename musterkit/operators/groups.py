"""Grouped statistics: means, subtotals, bootstrap confidence intervals and median imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    grouping,
    grouping_id,
    lit,
    min_by,
    percentile,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from musterkit.functions.bootstrap import group_bootstrap_weights
from musterkit.functions.columns import to_column, to_columns
from musterkit.functions.missing import finite, nan_to_null
from musterkit.operators.frames import create_small_dataframe
from musterkit.operators.joins import lookup_join
from musterkit.operators.order_statistics import medians
from musterkit.operators.relational import drop_missing
from musterkit.storage import checkpoint_dataframe


def group_mean(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute each group's row count ``n``, non-missing count ``n_values`` and ``mean``.

    Rows with a missing grouping key are excluded. Supports streaming DataFrames.
    """
    value = nan_to_null(df, column)
    return (
        drop_missing(df, by)
        .groupBy(*to_columns(by))
        .agg(
            count("*").alias("n"),
            count(value).alias("n_values"),
            avg(value).alias("mean"),
        )
    )


def group_mean_subtotals(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute `group_mean` for every grouping set of the keys, labeled in ``grouped_by``.

    Null keys form their own group. The input is pre-aggregated before the cube, so its rows are
    not replicated for each grouping set.
    """
    keys = to_columns(by)
    value = nan_to_null(df, column)
    pre_aggregated = df.groupBy(*keys).agg(
        count("*").alias("_n"),
        count(value).alias("_n_values"),
        F.sum(value).alias("_sum"),
    )
    # Add a zero-count group so that empty input still produces a grand total.
    empty_group = create_small_dataframe(
        df.sparkSession, [(0, 0)], "_n bigint, _n_values bigint"
    )
    grouping_set = concat_ws(
        ",", *(when(grouping(to_column(key)) == 0, key) for key in by)
    )
    cube = pre_aggregated.unionByName(empty_group, allowMissingColumns=True).cube(*keys)
    subtotals = cube.agg(
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
        F.sum("_n").alias("n"),
        F.sum("_n_values").alias("n_values"),
        try_divide(F.sum("_sum"), F.sum("_n_values")).alias("mean"),
    )
    observed = subtotals.filter("n > 0 OR grouped_by = 'all'")
    return observed.select("grouped_by", *keys, "n", "n_values", "mean")


def group_mean_interval(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    level: float = 0.95,
    n_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Compute each group's ``mean`` and its confidence interval, ``ci_low`` to ``ci_high``.

    Only finite values are used; ``n`` is their count. The interval is the percentile interval of
    a Poisson bootstrap, which gives each row a Poisson(1) weight per resample. The k rows that
    share a value have a combined Poisson(k) weight, so resampling needs one draw per distinct
    value rather than one per row.
    """
    if not 0 < level < 1:
        raise ValueError(f"level must be between 0 and 1, not {level}")

    keys = to_columns(by)
    values = df.select(*keys, finite(column).alias("_value"))
    grouped = drop_missing(values, values.columns).groupBy(*keys, "_value")
    counts = grouped.agg(count("*").alias("_n"))
    # Sample 0 is the original data; the rest are bootstrap resamples.
    value_hash = xxhash64(lit(seed), *keys, "_value")
    weights = concat(
        array("_n"), group_bootstrap_weights(col("_n"), value_hash, n_resamples)
    )
    samples = (
        counts.select(*keys, "_value", posexplode(weights).alias("_sample", "_draws"))
        .groupBy(*keys, "_sample")
        .agg(
            F.sum("_draws").alias("_n"),
            try_divide(F.sum(col("_draws") * col("_value")), F.sum("_draws")).alias(
                "_mean"
            ),
        )
    )
    resampled_mean = when(col("_sample") > 0, col("_mean"))
    return samples.groupBy(*keys).agg(
        min_by("_n", "_sample").alias("n"),
        min_by("_mean", "_sample").alias("mean"),
        percentile(resampled_mean, (1 - level) / 2).alias("ci_low"),
        percentile(resampled_mean, (1 + level) / 2).alias("ci_high"),
    )


def fill_with_group_median(
    df: DataFrame, column: str, by: Sequence[str], id_col: str
) -> DataFrame:
    """Impute a column's missing and non-finite values with the exact median of their group.

    Rows with a null grouping key, or in a group with no finite values, get the overall median.
    ``<column>_source`` is set to ``given``, ``group`` or ``overall``. ``id_col`` identifies the
    rows and is used to salt skewed join keys.
    """
    keys = [f"_key_{i}" for i in range(len(by))]
    values = (
        df.select(*to_columns(by), finite(column))
        .toDF(*keys, "value")
        .dropna(subset="value")
    )
    counts = values.groupingSets([[*keys, "value"], ["value"]], *keys, "value").agg(
        (grouping_id() > 0).alias("_overall"), count("*").alias("n")
    )
    medians_df = checkpoint_dataframe(
        medians(checkpoint_dataframe(counts), ["_overall", *keys])
    )
    overall_median = lit(medians_df.filter("_overall").agg(F.max("median")).first()[0])
    group_medians = (
        medians_df.filter("NOT _overall").select(*keys, "median").toDF(*by, "_median")
    )
    joined = lookup_join(df, group_medians, by, spread_by=id_col)
    source = (
        when(finite(column).isNotNull(), "given")
        .when(col("_median").isNotNull(), "group")
        .otherwise("overall")
    )
    imputed = coalesce(finite(column), "_median", overall_median)
    return joined.withColumns({f"{column}_source": source, column: imputed}).select(
        *to_columns([*df.columns, f"{column}_source"])
    )
