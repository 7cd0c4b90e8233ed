"""Inspect a trained forest: nodes, per-tree votes, out-of-bag scores and feature importances."""

from collections import Counter

import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from musterkit.functions.bootstrap import row_bootstrap_weights
from musterkit.ml.forest import TREES_FOLDER, ForestModel, ForestSettings
from musterkit.operators.joins import lookup_join
from musterkit.storage import new_staging_path


def _read_saved_nodes(
    spark: SparkSession, model: ForestModel, saved_in: str | None = None
) -> DataFrame:
    """Read all nodes from the saved MLlib model, which numbers each tree's nodes in preorder."""
    path = f"{saved_in or new_staging_path(spark, 'model')}/{TREES_FOLDER}"
    if saved_in is None:
        model.trees.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    return nodes_df.selectExpr(
        "treeID + 1 AS tree_no",
        "id AS node_no",
        "leftChild < 0 AS is_leaf",
        "split.featureIndex AS slot",
        "get(split.leftCategoriesOrThreshold, 0) AS split_at",
        "try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]) AS probability",
    )


def tree_nodes(
    spark: SparkSession, model: ForestModel, saved_in: str | None = None
) -> DataFrame:
    """Return one row per node: ``tree_no, node_path, feature, threshold, probability``.

    The path has an ``L`` or ``R`` for each branch taken from the root. Rows whose preprocessed
    value is at most the threshold go left. Only leaves have a probability. If the model is already
    saved, pass its directory as ``saved_in``. Each tree is processed as one pandas group.
    """

    def add_node_paths(tree_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_pdf = tree_pdf.sort_values("node_no")
        paths, stack = [], [""]
        for feature in tree_pdf["feature"]:
            paths.append(stack.pop())
            if pd.notna(feature):
                stack += [paths[-1] + "R", paths[-1] + "L"]
        return tree_pdf.assign(node_path=paths).drop(columns="node_no")

    feature_names = lit([slot.feature for slot in model.preparation.slots()])
    cuts = lit(model.cells.cuts).cast("array<array<double>>")
    # Map splits on bin indices back to bin edges. Indicators have no cuts and keep their threshold.
    threshold = coalesce(
        get(get(cuts, "slot"), col("split_at").cast("int")), "split_at"
    )
    nodes_df = _read_saved_nodes(spark, model, saved_in).select(
        "tree_no",
        "node_no",
        get(feature_names, "slot").alias("feature"),
        threshold.alias("threshold"),
        when(col("is_leaf"), col("probability")).alias("probability"),
    )
    return nodes_df.groupBy("tree_no").applyInPandas(
        add_node_paths,
        "tree_no int, node_path string, feature string, threshold double, probability double",
    )


def tree_votes(model: ForestModel, df: DataFrame, key_col: str) -> DataFrame:
    """Return ``key_col, tree_no, tree_probability, forest_probability`` per input row and tree."""
    return _compute_tree_votes(model, model.cells.assign(df), key_col)


def _compute_tree_votes(
    model: ForestModel, binned_df: DataFrame, key_col: str
) -> DataFrame:
    preorder_window = Window.partitionBy("tree_no").orderBy("node_no")
    leaves_df = (
        _read_saved_nodes(binned_df.sparkSession, model)
        .where("is_leaf")
        .select(
            "tree_no",
            (row_number().over(preorder_window) - 1).alias("leaf_no"),
            col("probability").alias("tree_probability"),
        )
    )
    leaf_assignments_df = (
        model.score_cells(binned_df, leaves="leaves")
        .select(key_col, "probability", posexplode(vector_to_array(col("leaves"))))
        .selectExpr(
            key_col,
            "pos + 1 AS tree_no",
            "int(col) AS leaf_no",
            "probability AS forest_probability",
        )
    )
    votes_df = lookup_join(
        leaf_assignments_df, leaves_df, ["tree_no", "leaf_no"], spread_by=key_col
    )
    return votes_df.select(key_col, "tree_no", "tree_probability", "forest_probability")


def out_of_bag_scores(
    model: ForestModel, train_df: DataFrame, key_col: str, settings: ForestSettings
) -> DataFrame:
    """Score each training row using only the trees whose bootstrap sample excluded it.

    The model must come from `train_forest_by_key` with the same key and settings. Adds
    ``n_trees_out``, ``probability`` and ``predicted``; the last two are null if every tree sampled
    the row. Votes are computed once per distinct cell and joined back to the rows.
    """
    binned_df = model.cells.assign(train_df)
    cell_cols = model.cells.columns
    distinct_cells_df = (
        binned_df.select(*cell_cols).distinct().withColumn("_cell", struct(*cell_cols))
    )
    sorted_votes = sort_array(collect_list(struct("tree_no", "tree_probability")))
    votes_df = (
        _compute_tree_votes(model, distinct_cells_df, "_cell")
        .groupBy("_cell")
        .agg(sorted_votes.alias("votes"))
    )
    vote_cols = [f"_vote_{i}" for i in range(settings.n_trees)]
    wide_votes_df = votes_df.selectExpr(
        "_cell.*",
        *(f"votes[{i}].tree_probability AS {name}" for i, name in enumerate(vote_cols)),
    )

    bootstrap_weights = row_bootstrap_weights(
        [key_col], settings.n_trees, settings.seed
    )
    oob_votes = zip_with(
        array(*vote_cols),
        bootstrap_weights,
        lambda vote, weight: when(weight == 0, vote),
    )
    oob_probability = try_divide(
        aggregate("_out", lit(0.0), lambda acc, x: acc + x), array_size("_out")
    )
    return (
        lookup_join(binned_df, wide_votes_df, cell_cols, spread_by=key_col)
        .withColumn("_out", array_compact(oob_votes))
        .withColumns(
            {"n_trees_out": array_size("_out"), "probability": oob_probability}
        )
        .withColumn("predicted", expr("int(probability > 0.5)"))
        .drop(*cell_cols, *vote_cols, "_out")
    )


def column_importances(model: ForestModel) -> dict[str, float]:
    """Return each input column's Gini importance, summed over its one-hot indicators."""
    importances = Counter()
    for slot, importance in zip(
        model.preparation.slots(), model.trees.featureImportances.toArray()
    ):
        importances[slot.column_name] += float(importance)
    return dict(importances)
