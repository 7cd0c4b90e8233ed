"""Survival rates by class, title, cabin, age and family size.

``n`` is a group's row count and ``n_labelled`` its count of non-null labels. ``survival_rate`` is
the mean of the raw, unvalidated labels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, try_divide

from musterkit.functions.missing import finite, presence_flag
from musterkit.functions.text import title
from musterkit.operators.groups import (
    group_mean,
    group_mean_interval,
    group_mean_subtotals,
)
from musterkit.operators.order_statistics import medians
from musterkit.operators.profile import (
    DEFAULT_BINS,
    histogram_edges,
    with_histogram_bins,
)
from musterkit.operators.sampling import DEFAULT_SEED
from musterkit.sources.tables import LABEL, load_passengers
from musterkit.storage import materialize

RATE_COLUMN_ALIASES = {"n_values": "n_labelled", "mean": "survival_rate"}
UNKNOWN_AGE_BIN = -1


def survival_rates(passengers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count and survival rate per group, excluding null keys.

    Supports batch and streaming DataFrames.
    """
    return group_mean(passengers, by, LABEL).withColumnsRenamed(RATE_COLUMN_ALIASES)


def survival_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and survival rate for each passenger class."""
    return survival_rates(load_passengers(spark, data_dir), ["pclass"])


def survival_by_class_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each class's survival rate with a 95% bootstrap confidence interval.

    The interval shows whether two classes differ by more than chance. Returns ``pclass, n,
    survival_rate, ci_low, ci_high`` over the labelled rows.
    """
    intervals = group_mean_interval(
        load_passengers(spark, data_dir), ["pclass"], LABEL, seed=seed
    )
    return intervals.withColumnsRenamed(RATE_COLUMN_ALIASES)


def survival_by_cabin_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by class and by whether a cabin is recorded.

    Most cabin values are missing, so only the ``has_cabin`` indicator is usable as a feature.
    """
    passengers = load_passengers(spark, data_dir)
    flagged_df = passengers.withColumn("has_cabin", presence_flag(passengers, "cabin"))
    return survival_rates(flagged_df, ["pclass", "has_cabin"])


def survival_by_family_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by the size of the family on board, including the passenger."""
    family_size = col("sibsp").cast("bigint") + col("parch") + 1
    family_size_df = load_passengers(spark, data_dir).withColumn(
        "family_size", family_size
    )
    return survival_rates(family_size_df, ["family_size"])


def survival_by_age_bin(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute survival rates by sex and age histogram bin, with unknown ages in bin -1.

    The bins span the ages of all passengers, and ``lower_edge`` is each bin's lower bound.
    """
    passengers = load_passengers(spark, data_dir)
    edges = histogram_edges(passengers, ["age"], bins).get("age", [])
    bin_no = coalesce("age_bin", lit(UNKNOWN_AGE_BIN))
    binned_df = with_histogram_bins(passengers, {"age": edges}).withColumn(
        "bin_no", bin_no
    )
    lower_edge = get(lit(edges).cast("array<double>"), "bin_no")
    return survival_rates(binned_df, ["sex", "bin_no"]).select(
        "sex",
        "bin_no",
        lower_edge.alias("lower_edge"),
        "n",
        "n_labelled",
        "survival_rate",
    )


def survival_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate and exact median age for each title.

    Titles are case-sensitive, so ``Mr`` and ``MR`` differ. Names without a title are excluded.
    """
    by_title_and_age = load_passengers(spark, data_dir).groupBy(
        title("full_name").alias("title"), finite("age").alias("value")
    )
    # Materialize the counts so that the rates and medians share a single scan of the names.
    counts = materialize(
        by_title_and_age.agg(
            count("*").alias("n"),
            count(LABEL).alias("n_labelled"),
            F.sum(LABEL).alias("label_sum"),
        )
    ).filter(col("title").isNotNull())
    rates = counts.groupBy("title").agg(
        F.sum("n").alias("n"),
        F.sum("n_labelled").alias("n_labelled"),
        try_divide(F.sum("label_sum"), F.sum("n_labelled")).alias("survival_rate"),
    )
    median_ages = medians(counts.filter(col("value").isNotNull()), ["title"])
    return rates.join(
        median_ages.withColumnRenamed("median", "median_age"), "title", "left"
    )


def survival_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates over a cube of class, sex and port, including all subtotals.

    ``grouped_by`` lists the columns in a row's grouping set, or is ``all`` for the grand total.
    This distinguishes a subtotal from a group with a null key.
    """
    passengers = load_passengers(spark, data_dir)
    subtotals = group_mean_subtotals(passengers, ["pclass", "sex", "embarked"], LABEL)
    return subtotals.withColumnsRenamed(RATE_COLUMN_ALIASES)
