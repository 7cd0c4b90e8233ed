"""Check histograms against NumPy and approximate profiles against exact counts."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from musterkit.operators.binning import with_bins
from musterkit.operators.groups import group_mean_interval
from musterkit.operators.profile import (
    get_frequent_values,
    compare_distributions,
    histogram,
)
from musterkit.plans.profiling import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_numeric_quantiles,
)
from musterkit.plans.survival import survival_by_class_interval
from tests.helpers import assert_rows, collect_column, make_df, read_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_non_null_values(data_dir, column):
    return [
        row[column]
        for row in read_rows(data_dir, "passengers")
        if pd.notna(row[column])
    ]


@pytest.mark.parametrize("bins", [1, 15])
@pytest.mark.parametrize(
    "values", [[i / 10 for i in range(31)], [5.0, 5.0], [-3.0, -0.0, 0.0, 12.0]]
)
def test_histogram_matches_numpy(spark, values, bins):
    counts, edges = (array.tolist() for array in np.histogram(values, bins))
    df = make_df(spark, "x double", [*values, None, math.nan, math.inf])
    expected = [("x", i, edges[i], edges[i + 1], n) for i, n in enumerate(counts)]
    assert_rows(histogram(df, ["x"], bins), expected)


def test_duplicate_bin_edges_each_increment_bin_index(spark):
    df = make_df(spark, "x double", [0.5, 1.0, 2.5, 3.0, None])
    assert collect_column(with_bins(df, {"x": [1.0, 1.0, 2.0, 3.0]}), "x_bin") == [
        0,
        2,
        3,
        4,
        None,
    ]


def test_column_without_finite_values_has_empty_histogram_and_fails_comparison(spark):
    df = make_df(spark, "x double", [None, math.inf])
    assert histogram(df, ["x"]).isEmpty()
    with pytest.raises(ValueError, match="column x"):
        compare_distributions(df, df, ["x"], [])


def test_frequent_values_meet_minimum_frequency(spark):
    df = make_df(spark, "s string", [*"aaaaabbbcd", None, None])
    assert get_frequent_values(df, "s", 0.3) == ["a", "b"]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    rows = approx_numeric_quantiles(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        values = np.array(
            list(filter(math.isfinite, read_non_null_values(data_dir, row.column_name)))
        )
        assert row.n == len(values) and row.estimate in values
        assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * row.n - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = read_non_null_values(data_dir, row.column_name)
        assert row.n_present == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_approx_frequent_values_finds_heavy_hitters_within_error_bound(spark, data_dir):
    rows = approx_frequent_values(spark, data_dir).collect()
    for column in ("full_name", "sex", "ticket", "cabin", "embarked"):
        counts = Counter(read_non_null_values(data_dir, column))
        n = counts.total()
        estimates = {row.category: row for row in rows if row.column_name == column}
        assert {
            value for value in counts if counts[value] > 0.01 * n
        } <= estimates.keys()
        for value, row in estimates.items():
            assert row.n_present == n and counts[value] >= 0.005 * n
            assert abs(row.n_estimate - counts[value]) <= 0.005 * n


def test_class_confidence_intervals_match_normal_approximation(spark, data_dir):
    passengers = pd.DataFrame(read_rows(data_dir, "passengers")).dropna(
        subset=["pclass", "survived"]
    )
    rows = survival_by_class_interval(spark, data_dir).collect()
    assert {row.pclass for row in rows} == set(passengers.pclass)
    for row in rows:
        labels = passengers.survived[passengers.pclass == row.pclass]
        assert (row.n, row.survival_rate) == (len(labels), pytest.approx(labels.mean()))
        assert labels.min() <= row.ci_low <= row.ci_high <= labels.max()
        if row.n >= 200:
            std_error = labels.std(ddof=0) / math.sqrt(row.n)
            expected_bounds = [
                labels.mean() - 1.96 * std_error,
                labels.mean() + 1.96 * std_error,
            ]
            assert [row.ci_low, row.ci_high] == pytest.approx(
                expected_bounds, abs=0.45 * std_error
            )


def test_confidence_interval_depends_on_seed_not_partitioning(spark):
    rows = (
        [("varied", float(i % 7)) for i in range(200)]
        + [("same", 1.0)] * 3
        + [("one", 4.0)]
    )
    df = make_df(spark, "g string, x double", rows)

    def compute_intervals(input_df, seed):
        result = group_mean_interval(input_df, ["g"], "x", seed=seed).collect()
        return {row.g: (row.ci_low, row.ci_high) for row in result}

    intervals = compute_intervals(df, seed=1)
    assert (intervals["same"], intervals["one"]) == ((1, 1), (4, 4))
    assert (
        intervals
        == compute_intervals(df.repartition(5), seed=1)
        != compute_intervals(df, seed=2)
    )
