"""Tests that operator results do not depend on input column names."""

import pytest

from musterkit.ml.decision_tree import grow_tree
from musterkit.ml.forest import ForestSettings, train_forest
from musterkit.ml.metrics import accuracy, confusion_matrix
from musterkit.ml.preparation import Preprocessor
from musterkit.operators import groups, profile, quality, relational, sampling, sketches
from tests.helpers import assert_rows, make_df

ROWS = [
    (i, None if i % 7 == 0 else i % 5 / 2, "ab"[i % 2], int(i % 3 == 0))
    for i in range(40)
]
PLAIN_NAMES = ("key", "number", "text", "target")
EDGE_CASE_NAMES = [
    ("row.id", "Fare.paid", "home. port", "did.live"),
    ("id", "value", "category", "k"),
]


def forest_accuracy(frame, _key, number, text, target):
    preprocessor = Preprocessor(numericCols=[number], categoricalCols=[text])
    model = train_forest(
        frame, target, preprocessor, ForestSettings(n_trees=2, max_depth=1)
    )
    return accuracy(model.score(frame), target, by=[text])


# Each operator takes a DataFrame and its key (k), numeric (x), categorical (c) and label (y)
# column names.
OPERATORS = {
    "head": lambda df, k, x, c, y: relational.head(df, k),
    "mask": lambda df, k, x, c, y: relational.missing_mask(df, keep=[k]),
    "separate": lambda df, k, x, c, y: relational.split_features_and_label(df, y, k)[0],
    "except": lambda df, k, x, c, y: relational.except_values(df, df.limit(1), c),
    "summary": lambda df, k, x, c, y: profile.column_summary(df),
    "counts": lambda df, k, x, c, y: profile.value_counts(df, [c, y]),
    "histogram": lambda df, k, x, c, y: profile.histogram(df, [x]),
    "compare": lambda df, k, x, c, y: profile.compare_distributions(df, df, [x], [c]),
    "distinct": lambda df, k, x, c, y: sketches.approx_distinct(df),
    "mean": lambda df, k, x, c, y: groups.group_mean(df, [c], x),
    "interval": lambda df, k, x, c, y: groups.group_mean_interval(df, [c], x),
    "subtotals": lambda df, k, x, c, y: groups.group_mean_subtotals(df, [c], x),
    "group fill": lambda df, k, x, c, y: groups.fill_with_group_median(df, x, [c], k),
    "problems": lambda df, k, x, c, y: quality.find_input_anomalies(
        df, df, k, [x], [c]
    ),
    "checks": lambda df, k, x, c, y: quality.run_checks(
        df, [quality.not_missing_check(df, x)], [c]
    ),
    "sides": lambda df, k, x, c, y: sampling.assign_splits(df, [k]),
    "matrix": lambda df, k, x, c, y: confusion_matrix(df, y, y),
    "tree": lambda df, k, x, c, y: grow_tree(df, y, [x], [c], max_depth=2),
    "forest": forest_accuracy,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_operator_handles_dots_spaces_and_generic_column_names(spark, operator):
    df = make_df(spark, "key int, number double, text string, target int", ROWS)
    expected = OPERATORS[operator](df, *PLAIN_NAMES).collect()
    for names in EDGE_CASE_NAMES:
        name_mapping = dict(zip(PLAIN_NAMES, names, strict=True))
        actual_df = OPERATORS[operator](df.toDF(*names), *names)
        assert_rows(
            actual_df,
            [[name_mapping.get(value, value) for value in row] for row in expected],
        )
