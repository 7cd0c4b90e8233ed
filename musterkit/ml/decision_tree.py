"""Exact Gini splits for a binary label, and a small, interpretable decision tree built from them.

Unlike in MLlib's binned search, every midpoint between adjacent values is a candidate threshold. A
search takes two scans. The first prunes the ranges of each numeric column that cannot contain the
best split, following Alsabti, Ranka and Singh, "CLOUDS: A Decision Tree Classifier for Large
Datasets" (1998). The second counts the remaining values, whose running totals give the left and
right counts of each candidate split.

Throughout, ``n`` is the row count and ``k`` the positive count. The *cost* of a split is the sum
of ``k * (n - k) / n`` over its two sides.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    expr,
    least,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from musterkit.functions.columns import to_column
from musterkit.functions.missing import as_category, finite
from musterkit.operators.frames import melt, melt_fields, create_small_dataframe
from musterkit.operators.order_statistics import running_totals, window_totals
from musterkit.operators.summary import log_bucket
from musterkit.storage import checkpoint_dataframe

# Each node's split is collected to the driver, and a tree this deep is already hard to interpret.
MAX_TREE_DEPTH = 8

# Allows for floating-point error in costs, so that tied splits are never pruned.
COST_TOLERANCE_FACTOR = 1 + 1e-12

NODE_COLUMN_KEYS = ["node_id", "column_name"]


def _split_cost(n_left: str, k_left: str) -> Column:
    """Return a split's floating-point cost, given SQL for its left row and positive counts."""

    def side_cost_sql(n: str, k: str) -> str:
        return f"({k}) / greatest({n}, 1) * ({n} - ({k}))"

    right_cost = side_cost_sql(f"n_total - ({n_left})", f"k_total - ({k_left})")
    return expr(f"{side_cost_sql(n_left, k_left)} + {right_cost}")


def _find_candidate_ranges(
    df: DataFrame, numeric_cols: Sequence[str], per: str
) -> list[Row]:
    """Return the value range containing the best split for each node and unpruned numeric column.

    The cost is concave, so sending only a bucket's positives left, or only its negatives, gives a
    lower bound for any split inside that bucket. A bucket is pruned if this bound exceeds the cost
    of a split between buckets. The window partitions stay small because each column has a bounded
    number of buckets.
    """
    melted_df = melt(
        df,
        {name: finite(name) for name in numeric_cols},
        "value",
        ["node_id", "_label"],
    )
    grouped = melted_df.filter("value IS NOT NULL").groupBy(
        *NODE_COLUMN_KEYS, log_bucket(col("value"))
    )
    buckets_df = grouped.agg(
        F.min("value").alias("low"),
        F.max("value").alias("value"),
        count("*").alias("n"),
        F.sum("_label").alias("k"),
    )
    cost_before = _split_cost("n_below", "k_below")
    cost_after = _split_cost("n_below + n", "k_below + k")
    interior_bound = least(
        _split_cost("n_below + k", "k_below + k"),
        _split_cost("n_below + n - k", "k_below"),
    )
    bounds_df = buckets_df.withColumns(
        window_totals(NODE_COLUMN_KEYS, ["n", "k"])
    ).withColumns(
        {
            "bound": least(
                cost_before, cost_after, when(expr("low < value"), interior_bound)
            ),
            "to_beat": F.min(cost_after).over(Window.partitionBy(*NODE_COLUMN_KEYS)),
        }
    )
    candidate_buckets = bounds_df.filter(
        col("bound") <= col("to_beat") * COST_TOLERANCE_FACTOR
    ).groupBy(*NODE_COLUMN_KEYS)
    ranges = candidate_buckets.agg(
        *(F.min(name).alias(name) for name in ("bound", "to_beat", "low")),
        F.max("value").alias("high"),
    ).collect()
    return [
        row
        for row in ranges
        if all(
            row.bound <= other.to_beat * COST_TOLERANCE_FACTOR
            for other in ranges
            if other[per] == row[per]
        )
    ]


def _clamp_to_range(col_name: str, ranges: Sequence[Row]) -> Column:
    """Clamp a numeric column to its node's candidate range, or return null if there is no range.

    Clamping collapses the values outside the range without affecting any split within it.
    """

    def lookup_endpoint(field: str) -> Column:
        entries = [
            lit(x)
            for r in ranges
            if r.column_name == col_name
            for x in (r.node_id, r[field])
        ]
        return try_element_at(create_map(*entries).cast("map<int,double>"), "node_id")

    value = finite(col_name)
    low = lookup_endpoint("low")
    high = lookup_endpoint("high")
    return when(value < low, low).when(value <= high, value).when(value > high, high)


def _count_values(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    ranges: Sequence[Row],
) -> DataFrame:
    """Count each column's categories or clamped numeric values, per node.

    Rows are pre-aggregated by all columns before unpivoting, which costs one lookup per row
    instead of one per row and column.
    """
    value_exprs = [_clamp_to_range(name, ranges).alias(name) for name in numeric_cols]
    value_exprs += [as_category(df, name).alias(name) for name in categorical_cols]
    joint_counts_df = df.groupBy("node_id", *value_exprs).agg(
        count("*").alias("_n"), F.sum("_label").alias("_k")
    )
    fields = {name: {"value": to_column(name)} for name in numeric_cols}
    fields |= {name: {"category": to_column(name)} for name in categorical_cols}
    field_types = {"value": "double", "category": "string"}
    return (
        melt_fields(joint_counts_df, fields, field_types, ["node_id", "_n", "_k"])
        .groupBy(*NODE_COLUMN_KEYS, "value", "category")
        .agg(F.sum("_n").alias("n"), F.sum("_k").alias("k"))
    )


def _enumerate_candidate_splits(counts_df: DataFrame) -> DataFrame:
    """Return every split with two non-empty sides, with each side's row and positive counts."""
    midpoint = "previous_value / 2 + value / 2"
    # The midpoint of two adjacent doubles may round up to the larger one.
    threshold = expr(f"if({midpoint} < value, {midpoint}, previous_value)")
    numeric_df = running_totals(
        counts_df.dropna(subset="value"), NODE_COLUMN_KEYS, ["n", "k"]
    ).withColumns({"threshold": threshold, "n": col("n_below"), "k": col("k_below")})
    categorical_df = counts_df.dropna(subset="category")
    totals_df = categorical_df.groupBy(*NODE_COLUMN_KEYS).agg(
        F.sum("n").alias("n_total"), F.sum("k").alias("k_total")
    )
    categorical_df = categorical_df.join(broadcast(totals_df), NODE_COLUMN_KEYS)
    splits_df = numeric_df.unionByName(
        categorical_df, allowMissingColumns=True
    ).selectExpr(
        *NODE_COLUMN_KEYS,
        "threshold",
        "category",
        "n AS n_left",
        "k AS k_left",
        "n_total - n AS n_right",
        "k_total - k AS k_right",
    )
    return splits_df.filter("n_left > 0 AND n_right > 0")


def _select_lowest_cost(
    candidates_df: DataFrame, per: str, column_order: Sequence[str]
) -> DataFrame:
    """Select the lowest-cost candidate split for each value of ``per``.

    Costs are compared by the integer part and first twelve decimals of their exact fraction. In
    floating point, equal costs can differ in the last bit, which would break ties arbitrarily.
    """
    costs_df = candidates_df.selectExpr(
        "*",
        "CAST(k_left AS DECIMAL(38, 0)) * (n_left - k_left) * n_right"
        " + CAST(k_right AS DECIMAL(38, 0)) * (n_right - k_right) * n_left AS numerator",
        "CAST(n_left AS DECIMAL(38, 0)) * n_right AS denominator",
    )
    sort_key = struct(
        expr("numerator DIV denominator"),
        expr("numerator % denominator * 1000000000000 DIV denominator"),
        array_position(lit(list(column_order)), col("column_name")),
        "threshold",
        "category",
    )
    best_split = min_by(struct(*candidates_df.columns), sort_key)
    return costs_df.groupBy(per).agg(best_split.alias("best")).select("best.*")


def _find_best_splits(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    per: str,
) -> DataFrame:
    """Find the best split for each value of ``per``, which is ``node_id`` or ``column_name``."""
    df = df.withColumn("_label", to_column(label_col))
    ranges = _find_candidate_ranges(df, numeric_cols, per) if numeric_cols else []
    counts_df = checkpoint_dataframe(
        _count_values(df, numeric_cols, categorical_cols, ranges)
    )
    return _select_lowest_cost(
        _enumerate_candidate_splits(counts_df), per, [*numeric_cols, *categorical_cols]
    )


def best_split_per_column(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Find the split with the lowest Gini impurity for each column.

    Returns ``column_name, threshold, category, n_left, n_right, impurity``. Rows go left if their
    value is at most ``threshold`` or equals ``category``. Each column is split using only the rows
    where it has a finite value or a category. Ties go to the smallest threshold or category.
    """
    root_df = df.withColumn("node_id", lit(1))
    return _find_best_splits(
        root_df, label_col, numeric_cols, categorical_cols, per="column_name"
    ).selectExpr(
        "column_name",
        "threshold",
        "category",
        "n_left",
        "n_right",
        "2 * (k_left / n_left * (n_left - k_left) + k_right / n_right * (n_right - k_right))"
        " / (n_left + n_right) AS impurity",
    )


def _route_to_leaf(splits: Mapping[int, Row], node_id: int = 1) -> Column:
    """Return the ID of the leaf that a row reaches by following the splits from ``node_id``."""
    split = splits.get(node_id)
    if split is None:
        return lit(node_id)
    value = to_column(split.column_name)
    if split.category is None:
        goes_left = value <= split.threshold
    else:
        goes_left = value.cast("string") == split.category
    return when(goes_left, _route_to_leaf(splits, 2 * node_id)).otherwise(
        _route_to_leaf(splits, 2 * node_id + 1)
    )


def grow_tree(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    max_depth: int = 4,
) -> DataFrame:
    """Train a decision tree on columns whose missing values are already imputed.

    Returns ``node_id, feature, threshold, category, n, n_positive``. The root is node 1, and node
    ``i`` has the children ``2i`` (condition true) and ``2i + 1``. Ties go to the column listed
    first. All nodes at the same depth share the same two scans.
    """
    if not 1 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(f"max_depth must be 1 to {MAX_TREE_DEPTH}, not {max_depth}")
    node_counts = {
        1: tuple(df.agg(count("*"), count_if(to_column(label_col) == 1)).first())
    }
    splits: dict[int, Row] = {}
    for depth in range(max_depth):
        impure_nodes = [
            i for i, (n, k) in node_counts.items() if i >= 2**depth and 0 < k < n
        ]
        if not impure_nodes:
            break
        level_df = df.withColumn("node_id", _route_to_leaf(splits)).filter(
            col("node_id").isin(impure_nodes)
        )
        for split in _find_best_splits(
            level_df, label_col, numeric_cols, categorical_cols, per="node_id"
        ).collect():
            splits[split.node_id] = split
            node_counts[2 * split.node_id] = (split.n_left, split.k_left)
            node_counts[2 * split.node_id + 1] = (split.n_right, split.k_right)

    conditions = {
        i: (split.column_name, split.threshold, split.category)
        for i, split in splits.items()
    }
    return create_small_dataframe(
        df.sparkSession,
        [
            (i, *conditions.get(i, (None, None, None)), *node_counts[i])
            for i in sorted(node_counts)
        ],
        "node_id int, feature string, threshold double, category string, n long, n_positive long",
    )
