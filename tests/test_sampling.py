import math
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, least, lit

from musterkit.operators import sampling
from musterkit.operators.sampling import assign_folds, assign_splits, train_test_split
from musterkit.plans.checks import holdout_coverage_check
from musterkit.plans.holdout import holdout_split
from tests.helpers import assert_rows, collect_column, make_df, read_rows


def held_out(df, **kwargs):
    return set(collect_column(train_test_split(df, ["id"], **kwargs)[1], "id"))


@pytest.mark.parametrize(
    ("n", "share", "n_test"),
    [
        (0, 0.1, 0),
        (1, 0.1, 1),
        (11, 0.1, 2),
        (891, 0.1, 90),
        (100, 0.07, 7),
        (50_000, 0.25, 12_500),
    ],
)
def test_holdout_size_is_exact(spark, n, share, n_test):
    assert len(held_out(spark.range(n), test_share=share)) == n_test


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1), st.integers(-(2**40), 2**40)
)
def test_splits_are_disjoint_and_complete(spark, ids, seed):
    train_df, test_df = train_test_split(
        make_df(spark, "id bigint", ids), ["id"], seed=seed
    )
    assert sorted(
        collect_column(train_df, "id") + collect_column(test_df, "id")
    ) == sorted(ids)
    assert test_df.count() == math.ceil(len(ids) / 10)


def test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(5_000)
    shuffled_df = df.orderBy(desc("id")).repartition(3)
    assert held_out(df, seed=1) == held_out(shuffled_df, seed=1) != held_out(df, seed=2)


def test_fold_assignment_is_independent_of_bits_per_scan(spark, monkeypatch):
    df = spark.range(3_000)
    expected = assign_folds(df, ["id"], 5).collect()
    monkeypatch.setattr(sampling, "FIRST_SCAN_BITS", 1)
    monkeypatch.setattr(sampling, "LATER_SCAN_BITS", 3)
    assert_rows(assign_folds(df, ["id"], 5), expected)


def test_duplicate_keys_are_assigned_to_same_split(spark):
    df = spark.range(300_000).select(least("id", lit(200_000)).alias("id"))
    splits_df = assign_splits(df, ["id"], test_share=0.5).distinct()
    assert splits_df.count() == 200_001


@pytest.mark.parametrize("n", [3, 5, 1_003])
def test_fold_sizes_differ_by_at_most_one(spark, n):
    fold_sizes = Counter(
        collect_column(assign_folds(spark.range(n), ["id"], 5), "fold")
    )
    assert sum(fold_sizes[fold] for fold in range(1, 6)) == n
    assert {fold_sizes[fold] for fold in range(1, 6)} <= {n // 5, n // 5 + 1}


@pytest.mark.parametrize("share", [0, 1, -0.1])
def test_out_of_range_test_share_raises(spark, share):
    with pytest.raises(ValueError, match="test_share"):
        assign_splits(spark.range(3), ["id"], share)


@pytest.fixture(scope="module")
def sided(spark, medium_dir):
    passengers = pd.DataFrame(read_rows(medium_dir, "passengers"))
    return passengers.merge(holdout_split(spark, medium_dir).toPandas(), validate="1:1")


def test_holdout_split_is_unbiased_across_groups(sided):
    assert (sided.side == "test").sum() == math.ceil(len(sided) / 10)
    for group_key in [
        "survived",
        "pclass",
        "sex",
        "ticket",
        sided.passenger_id // 1_500,
    ]:
        for _, group in sided.groupby(group_key):
            if len(group) >= 1_000:
                assert abs((group.side == "test").mean() - 0.1) <= 2.5 / math.sqrt(
                    len(group)
                )


def test_holdout_coverage_check_matches_holdout_split(spark, medium_dir, sided):
    expected = []
    for column in ("embarked", "sex"):
        train, test = (
            set(sided[column][sided.side == split].dropna())
            for split in ("train", "test")
        )
        expected.append((column, "train_only", len(train - test), train <= test))
        expected.append((column, "test_only", len(test - train), test <= train))
    assert_rows(holdout_coverage_check(spark, medium_dir), expected)
