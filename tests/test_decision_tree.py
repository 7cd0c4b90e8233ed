"""Tests the exact split search against a brute-force reference using rational arithmetic."""

import random
from fractions import Fraction
from itertools import pairwise

import pytest

from musterkit.ml.decision_tree import best_split_per_column, grow_tree
from tests.helpers import assert_rows, make_df

DDL = "x double, y double, c string, label int"
COLUMNS = ["x", "y", "c"]


def count_positives(rows):
    return sum(row[-1] for row in rows)


def side_cost(rows):
    return count_positives(rows) * (1 - Fraction(count_positives(rows), len(rows)))


def enumerate_splits(rows):
    """Yield every split as (cost, column index, threshold, category, left rows, right rows)."""
    for col_idx in range(3):
        values = sorted({row[col_idx] for row in rows})
        if col_idx < 2:
            candidates = [((low + high) / 2, None) for low, high in pairwise(values)]
        else:
            candidates = [(None, value) for value in values if len(values) > 1]
        for threshold, category in candidates:
            children = [], []
            for row in rows:
                children[
                    (
                        row[col_idx] != category
                        if threshold is None
                        else row[col_idx] > threshold
                    )
                ].append(row)
            yield sum(map(side_cost, children)), col_idx, threshold, category, *children


def build_reference_tree(rows, depth, node_id=1):
    should_split = depth > 0 and 0 < count_positives(rows) < len(rows)
    best_split = min(enumerate_splits(rows), default=None) if should_split else None
    if best_split is None:
        return [(node_id, None, None, None, len(rows), count_positives(rows))]
    _, col_idx, threshold, category, left, right = best_split
    return [
        (
            node_id,
            COLUMNS[col_idx],
            threshold,
            category,
            len(rows),
            count_positives(rows),
        ),
        *build_reference_tree(left, depth - 1, 2 * node_id),
        *build_reference_tree(right, depth - 1, 2 * node_id + 1),
    ]


def sample(name):
    rng = random.Random(name)
    if name == "ties":
        return [
            (
                float(rng.randrange(4)),
                float(rng.randrange(4)),
                rng.choice("abc"),
                rng.randrange(2),
            )
            for _ in range(24)
        ]
    if name == "no gain":
        return [
            (float(x), float(y), "a", (x + y) % 2) for x in range(4) for y in range(4)
        ] * 3
    if name == "pure":
        return [(float(i), 0.0, "a", 1) for i in range(5)]
    # Each first-pass bucket holds many values, and the best split falls inside a bucket.
    points = [(rng.uniform(100, 104), rng.uniform(-3, 3)) for _ in range(300)]
    positive_prob = (
        (lambda x: 0.5) if name == "noise" else (lambda x: 0.8 if x > 101.7 else 0.3)
    )
    return [
        (x, y, rng.choice("ab"), int(rng.random() < positive_prob(x)))
        for x, y in points
    ]


@pytest.mark.parametrize("name", ["ties", "no gain", "pure", "noise", "signal"])
def test_best_splits_match_brute_force(spark, name):
    rows = sample(name)
    expected = {}
    for cost, col_idx, threshold, category, left, right in sorted(
        enumerate_splits(rows)
    ):
        impurity = float(2 * cost / len(rows))
        expected.setdefault(
            col_idx,
            (COLUMNS[col_idx], threshold, category, len(left), len(right), impurity),
        )
    actual_df = best_split_per_column(
        make_df(spark, DDL, rows), "label", ["x", "y"], ["c"]
    )
    assert_rows(actual_df, expected.values())


@pytest.mark.parametrize("name", ["ties", "no gain", "pure", "noise", "signal"])
def test_tree_matches_brute_force(spark, name):
    rows = sample(name)
    tree_df = grow_tree(
        make_df(spark, DDL, rows), "label", ["x", "y"], ["c"], max_depth=3
    )
    assert_rows(tree_df, build_reference_tree(rows, depth=3))


def test_impure_node_without_valid_split_is_leaf(spark):
    df = make_df(spark, DDL, [(1.0, 1.0, "a", 0), (1.0, 1.0, "a", 1)])
    assert_rows(
        grow_tree(df, "label", ["x", "y"], ["c"]), [(1, None, None, None, 2, 1)]
    )


def test_threshold_separates_adjacent_doubles(spark):
    low, high = 1 + 2**-52, 1 + 2**-51
    df = make_df(spark, "x double, label int", [(low, 0), (high, 1)])
    assert_rows(
        best_split_per_column(df, "label", ["x"], []), [("x", low, None, 1, 1, 0.0)]
    )
