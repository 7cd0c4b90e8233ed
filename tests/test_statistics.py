"""Check column summaries and running totals against pure-Python reference results."""

import math
import random
import statistics
from bisect import bisect_left
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterkit.operators.order_statistics import medians, running_totals
from musterkit.operators.summary import MAX_CATEGORIES, summarize
from tests.helpers import assert_rows, make_df

RNG = random.Random(3)
SAMPLES = {
    "even": [1.0, 2.0, 3.0, 10.0],
    "single": [-4.5],
    "around zero": [-1e-320, -0.0, 0.0, 5e-324, 1e-310],
    "long tail": [RNG.lognormvariate(2, 2) for _ in range(5_001)],
    "all magnitudes": [
        RNG.choice([-1, 1]) * 10 ** RNG.uniform(-300, 300) for _ in range(2_000)
    ],
    "one bucket": [1.7e9 + RNG.random() for _ in range(4_000)],
    "adjacent doubles": [1 + i * 2**-52 for i in range(1_000)] + [1 + 2**-20, 1.005],
    "hot value": [6.4] * 2_000 + [RNG.uniform(6.3, 6.5) for _ in range(4_000)],
}


@pytest.mark.parametrize("name", SAMPLES)
def test_summary_statistics_are_exact(spark, name):
    values = SAMPLES[name]
    summary = summarize(
        make_df(spark, "x double", [*values, None, math.nan, -math.inf]), ["x"]
    )
    assert summary.medians() == {"x": statistics.median(values)}
    assert summary.ranges() == {"x": (min(values), max(values))}
    assert summary.means()["x"] == pytest.approx(statistics.fmean(values))
    assert summary.n_missing == {"x": 3}


@given(st.lists(st.tuples(st.floats(-1e300, 1e300), st.integers(1, 9)), min_size=1))
def test_weighted_median_matches_median_of_repeated_rows(spark, rows):
    summary = summarize(make_df(spark, "x double, n bigint", rows), ["x"], weight="n")
    assert summary.medians()["x"] == statistics.median(
        x for x, n in rows for _ in range(n)
    )


def test_imputed_summary_matches_summary_of_imputed_rows(spark):
    rows = [
        (1.0, "b"),
        (4.0, "a"),
        (4.0, "b"),
        (9.0, "a"),
        (None, None),
        (math.nan, None),
    ]
    raw_summary = summarize(make_df(spark, "x double, c string", rows), ["x"], ["c"])
    for fill_value in (4.0, 4.5):
        derived = raw_summary.filled({"x": fill_value} | raw_summary.modes())
        recomputed = summarize(derived.frame, ["x"], ["c"])
        assert derived.categories == recomputed.categories == {"c": {"a": 4, "b": 2}}
        assert derived.buckets == recomputed.buckets


@pytest.mark.parametrize("name", ["long tail", "one bucket", "all magnitudes"])
def test_quantile_cuts_produce_balanced_bins(spark, name):
    values = SAMPLES[name]
    bin_edges = summarize(make_df(spark, "x double", values), ["x"]).quantile_cuts(10)[
        "x"
    ]
    bin_sizes = Counter(bisect_left(bin_edges, value) for value in values)
    assert list(bin_sizes.values()) == pytest.approx([len(values) / 10] * 10, rel=0.1)


def test_quantile_cuts_separate_rare_value_from_dominant_value(spark):
    summary = summarize(make_df(spark, "x int", [0] + [1] * 999), ["x"])
    assert summary.quantile_cuts(32) == {"x": [0.5]}


def test_summarize_rejects_high_cardinality_categorical_column(spark):
    with pytest.raises(ValueError, match="categories in column id"):
        summarize(spark.range(MAX_CATEGORIES + 1), categorical=["id"])


@pytest.mark.parametrize("slice_rows", [7, 100, 10_000])
def test_running_totals_are_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(5)
    groups = {
        "hot": range(-200, 200),
        "sparse": range(-200, 200, 90),
        None: [3, 150],
        "one": [0],
    }
    rows, expected = [], []
    for key, values in groups.items():
        counts = [rng.randint(1, 50) for _ in values]
        for i, value in enumerate(values):
            rows.append((key, float(value), counts[i]))
            prev_value = float(values[i - 1]) if i else None
            expected.append((*rows[-1], prev_value, sum(counts[:i]), sum(counts)))
    df = make_df(spark, "key string, value double, n bigint", rows).repartition(5)
    assert_rows(running_totals(df, ["key"], slice_rows=slice_rows), expected)


def test_group_medians_average_two_middle_values(spark):
    rows = [
        ("even", 1.0, 2),
        ("even", 4.0, 2),
        ("odd", 1.0, 2),
        ("odd", 4.0, 3),
        ("one", 9.0, 1),
    ]
    df = make_df(spark, "key string, value double, n bigint", rows)
    assert_rows(medians(df, ["key"]), [("even", 2.5), ("odd", 4.0), ("one", 9.0)])
