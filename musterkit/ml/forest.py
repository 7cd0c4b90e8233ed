"""A binary random forest classifier whose number of training data scans is independent of depth.

MLlib scans its input once per tree level and only compares binned values. The rows are therefore
pre-aggregated into cells (combinations of bins and categories) before they are passed to MLlib:

1. Fit the preprocessor and the bins from a column summary (one scan, plus one for medians).
2. Count the rows per cell and label in one more scan.
3. Draw bootstrap weights per tree: Poisson(1) per row, hence Poisson(n) for a cell of n rows.
4. Train each tree with MLlib on the cells, using their bootstrap weights.

This is equivalent to a row-level bootstrap, and the same method is used at every data size. Tree
training cost and model size scale with the number of cells rather than the number of rows.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReader, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from musterkit.functions.bootstrap import group_bootstrap_weights, row_bootstrap_weights
from musterkit.functions.columns import to_column
from musterkit.ml.cells import FeatureBins, fit_feature_bins
from musterkit.ml.preparation import Preprocessor, PreprocessorModel
from musterkit.ml.steps import PersistableStage, declare_param
from musterkit.operators.frames import require_columns
from musterkit.operators.joins import lookup_join
from musterkit.operators.sampling import DEFAULT_SEED
from musterkit.operators.summary import MAX_CATEGORIES
from musterkit.session import run_concurrently
from musterkit.storage import checkpoint_dataframe

MAX_TREE_DEPTH = 30
MAX_FEATURES_CHOICES = ("sqrt", "log2", "all")
CELLS_PER_TASK = 100_000
MAX_GRID_CELLS = 200_000

TREES_FOLDER = "trees"

VECTOR_COL = "_vector"
# Tells MLlib that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A ``max_depth`` of None uses MLlib's maximum depth of 30. ``max_features`` sets how many
    features are sampled at each node; a node becomes a leaf when none of them can split it.
    Numeric columns are split at about ``n_bins`` quantiles. A categorical column with more than
    ``max_categories`` distinct values raises an error.

    The model is sent to every scoring task, and a tree can have one leaf per cell. With many input
    columns, set ``min_leaf_share`` to limit each tree to ``1 / min_leaf_share`` leaves.
    """

    n_trees: int = 20
    max_depth: int | None = None
    max_features: str = "sqrt"
    seed: int = DEFAULT_SEED
    n_bins: int = 32
    min_leaf_share: float = 0.0
    max_categories: int = MAX_CATEGORIES

    def __post_init__(self):
        if self.n_trees < 1:
            raise ValueError(f"n_trees must be at least 1, not {self.n_trees}")
        if self.max_depth is not None and not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must be None or 1 to {MAX_TREE_DEPTH}, not {self.max_depth}"
            )
        if self.max_features not in MAX_FEATURES_CHOICES:
            raise ValueError(f"max_features must be one of {MAX_FEATURES_CHOICES}")
        if self.n_bins < 2:
            raise ValueError(f"n_bins must be at least 2, not {self.n_bins}")
        if not 0 <= self.min_leaf_share < 0.5:
            raise ValueError(
                f"min_leaf_share must be 0 to below 0.5, not {self.min_leaf_share}"
            )


class ForestModel(PersistableStage, Model):
    """A fitted preprocessor and the trees trained on its output.

    As a pipeline stage, it transforms data with `score` and is saved and loaded as a single model.
    """

    featuresCol = declare_param(
        "featuresCol", "the array or vector whose entries were inputs, if any"
    )

    def __init__(
        self, cells: FeatureBins, trees: RandomForestClassificationModel, **params: Any
    ):
        super().__init__(**params)
        self.cells, self.trees = cells, trees

    @property
    def preparation(self) -> PreprocessorModel:
        """The fitted preprocessor, with the fill values, ranges and categories from training."""
        return self.cells.preparation

    def score_cells(self, frame: DataFrame, leaves: str | None = None) -> DataFrame:
        """Add each cell's ``probability`` (mean over trees) and ``predicted`` (1 if above 0.5).

        Reports that only need counts can score the output of `FeatureBins.count` instead of every
        row. If ``leaves`` is given, a column of that name holds the leaf index for each tree.
        """
        vectorized_df = frame.withColumn(VECTOR_COL, self.cells.vector())
        scored_df = self.trees.transform(
            vectorized_df, {self.trees.leafCol: leaves} if leaves else None
        )
        return (
            scored_df.withColumn("probability", vector_to_array(col("probability"))[1])
            .withColumn("predicted", expr("int(probability > 0.5)"))
            .drop(VECTOR_COL)
        )

    def score(self, frame: DataFrame, max_grid: int = MAX_GRID_CELLS) -> DataFrame:
        """Add ``probability`` and ``predicted`` to a batch or streaming DataFrame, with no shuffle.

        If there are at most ``max_grid`` possible cells, each is scored once and broadcast-joined
        to the rows, which is several times faster. Otherwise the trees are evaluated per row.
        """
        binned_df = self.cells.assign(frame)
        if math.prod(self.cells.shape) <= max_grid:
            cell_scores_df = self.score_cells(self.cells.grid(frame.sparkSession))
            scored_df = binned_df.join(
                broadcast(cell_scores_df), self.cells.columns, "left"
            )
        else:
            scored_df = self.score_cells(binned_df)
        return scored_df.drop(*self.cells.columns)

    def score_distinct_cells(self, frame: DataFrame, key_col: str) -> DataFrame:
        """Like `score`, but score only the distinct cells present in a batch DataFrame.

        Intended for large grids. Finding the cells takes an extra scan. ``key_col`` identifies
        the rows.
        """
        binned_df = self.cells.assign(frame)
        cell_cols = self.cells.columns
        cell_scores_df = self.score_cells(binned_df.select(*cell_cols).distinct())
        return lookup_join(
            binned_df, cell_scores_df, cell_cols, spread_by=key_col
        ).drop(*cell_cols)

    def score_or_refuse(self, frame: DataFrame) -> DataFrame:
        """Like `score`, but flag rows with an unseen category as ``refused``, with null scores."""
        flagged_df = frame.withColumn(
            "refused", self.preparation.has_unseen_category(frame)
        )
        return self.score(flagged_df).withColumns(
            {
                name: when(~col("refused"), col(name))
                for name in ("probability", "predicted")
            }
        )

    def _transform(self, frame: DataFrame) -> DataFrame:
        if not self.isSet(self.featuresCol):
            return self.score(frame)
        features_col = self.getOrDefault(self.featuresCol)
        element_cols = [
            name
            for name in self.preparation.getRanges()
            if name.startswith(f"{features_col}[")
        ]
        return self.score(_with_entries(frame, features_col, element_cols)).drop(
            *element_cols
        )

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        extra_metadata = {"cells": self.instance.cells.to_json()}
        self.saveMetadata(
            self.instance, path, self.sparkSession, extraMetadata=extra_metadata
        )
        self.instance.trees.save(f"{path}/{TREES_FOLDER}")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = RandomForestClassificationModel.load(f"{path}/{TREES_FOLDER}")
        return ForestModel(
            FeatureBins.from_json(metadata["cells"]), trees, **metadata["paramMap"]
        )


class Forest(PersistableStage, Estimator, HasLabelCol):
    """An estimator that combines preprocessing of raw columns and a random forest in one stage.

    To use an array or vector column produced by an upstream stage, set ``featuresCol``.
    """

    numericCols = declare_param("numericCols", "columns to fill and scale")
    categoricalCols = declare_param(
        "categoricalCols", "columns to fill and one-hot encode"
    )
    featuresCol = declare_param(
        "featuresCol", "an array or vector whose entries are further numbers"
    )
    strategy = declare_param("strategy", "how numbers are filled: median or mean")
    settings = declare_param("settings", "the fields of the ForestSettings, as JSON")

    def __init__(self, settings: ForestSettings = ForestSettings(), **params: Any):
        super().__init__(settings=json.dumps(asdict(settings)), **params)
        self._setDefault(numericCols=[], categoricalCols=[], strategy="median")

    def _fit(self, frame: DataFrame) -> ForestModel:
        params = {param.name: value for param, value in self.extractParamMap().items()}
        label = params.pop("labelCol")
        features_col = params.pop("featuresCol", None)
        settings = ForestSettings(**json.loads(params.pop("settings")))
        if features_col:
            require_columns(frame, [features_col])
            first_row = frame.select(to_column(features_col)).dropna().first()
            element_cols = [
                f"{features_col}[{i}]"
                for i in range(len(first_row[0]) if first_row else 1)
            ]
            frame = _with_entries(frame, features_col, element_cols)
            params["numericCols"] = [*params["numericCols"], *element_cols]
        model = train_forest(frame, label, Preprocessor(**params), settings)
        return model._set(featuresCol=features_col) if features_col else model


def _with_entries(
    frame: DataFrame, features_col: str, element_cols: Sequence[str]
) -> DataFrame:
    values = to_column(features_col)
    if not isinstance(frame.schema[features_col].dataType, ArrayType):
        values = when(values.isNotNull(), vector_to_array(values))
    return frame.withColumns(
        {name: get(values, i) for i, name in enumerate(element_cols)}
    )


def train_forest(
    train: DataFrame,
    label: str,
    preparation: Preprocessor,
    settings: ForestSettings = ForestSettings(),
    *,
    weight: str | None = None,
) -> ForestModel:
    """Fit the preprocessor and train the forest.

    ``weight`` names a frequency weight column: the number of identical rows each row represents.
    """
    require_columns(train, [label])
    cells = fit_forest_bins(train, preparation, settings, weight)
    return grow_forest(cells, cells.count(train, [label], weight), label, settings)


def train_forest_by_key(
    train: DataFrame,
    label: str,
    key_cols: Sequence[str],
    preparation: Preprocessor,
    settings: ForestSettings = ForestSettings(),
) -> ForestModel:
    """Like `train_forest`, but use `row_bootstrap_weights` so out-of-bag rows are recoverable."""
    cells = fit_forest_bins(train, preparation, settings)
    bootstrap_weights = row_bootstrap_weights(key_cols, settings.n_trees, settings.seed)
    # Passing the weights through a generator (explode) computes them once instead of once per sum.
    weighted_df = cells.assign(train).withColumn(
        "_draws", explode(array(bootstrap_weights))
    )
    samples_df = weighted_df.groupBy(
        to_column(label).alias("label"), *cells.columns
    ).agg(
        count("*").alias("n"),
        array(*(F.sum(get("_draws", i)) for i in range(settings.n_trees))).alias(
            "draws"
        ),
    )
    return _grow_trees(cells, samples_df, label, settings)


def fit_forest_bins(
    train: DataFrame,
    preparation: Preprocessor,
    settings: ForestSettings,
    weight: str | None = None,
) -> FeatureBins:
    """Fit the preprocessor and the feature bins, the first phase of training."""
    capped_preprocessor = preparation.copy(
        {preparation.maxCategories: settings.max_categories}
    )
    return fit_feature_bins(train, capped_preprocessor, settings.n_bins, weight)


def grow_forest(
    cells: FeatureBins, counts_df: DataFrame, label: str, settings: ForestSettings
) -> ForestModel:
    """Train the trees on `FeatureBins.count` output by ``label``, the second phase of training."""
    counts_df = counts_df.select(to_column(label).alias("label"), *cells.columns, "n")
    cell_hash = xxhash64(lit(settings.seed), col("label").cast("int"), *cells.columns)
    bootstrap_weights = group_bootstrap_weights(col("n"), cell_hash, settings.n_trees)
    return _grow_trees(
        cells, counts_df.withColumn("draws", bootstrap_weights), label, settings
    )


def _grow_trees(
    cells: FeatureBins, samples_df: DataFrame, label: str, settings: ForestSettings
) -> ForestModel:
    """Train the trees on the cells, using ``draws[i]`` as the bootstrap weight for tree ``i``."""
    samples_df = checkpoint_dataframe(samples_df)
    n_cells, n_invalid_labels, *sample_sizes = samples_df.selectExpr(
        "count(*)",
        "sum(n) FILTER (WHERE (label IN (0, 1)) IS NOT TRUE)",
        *(f"sum(draws[{i}])" for i in range(settings.n_trees)),
    ).first()
    if n_invalid_labels:
        raise ValueError(
            f"{label} must be 0 or 1, but {n_invalid_labels} training rows differ"
        )

    # Partition and sort by cell so that a seed gives the same forest regardless of input order and
    # partitioning. The checkpoint truncates the lineage, keeping it out of each tree level's tasks.
    partition_cols = ["label", *cells.columns]
    points = checkpoint_dataframe(
        samples_df.repartition(math.ceil(n_cells / CELLS_PER_TASK), *partition_cols)
        .sortWithinPartitions(*partition_cols)
        .select(
            cells.vector().alias(VECTOR_COL), col("label").cast("double"), "n", "draws"
        )
        .withMetadata("label", BINARY_LABEL_METADATA)
    )
    seeds = np.random.default_rng(settings.seed % 2**64).integers(
        2**62, size=settings.n_trees
    )
    # A bootstrap sample of very few rows may be empty. That tree falls back to the original counts.
    weight_exprs = [f"draws[{i}]" if n else "n" for i, n in enumerate(sample_sizes)]
    training_jobs = (
        partial(_grow_tree, points, cells, settings, *args)
        for args in zip(weight_exprs, seeds)
    )
    spark = samples_df.sparkSession
    return ForestModel(cells, _joined(spark, run_concurrently(spark, *training_jobs)))


def _grow_tree(
    points: DataFrame,
    cells: FeatureBins,
    settings: ForestSettings,
    weight: str,
    seed: int,
) -> RandomForestClassificationModel:
    """Train a single-tree forest, since only MLlib's forest samples features at each node."""
    classifier = RandomForestClassifier(
        featuresCol=VECTOR_COL,
        weightCol="weight",
        numTrees=1,
        bootstrap=False,
        maxDepth=settings.max_depth or MAX_TREE_DEPTH,
        featureSubsetStrategy=settings.max_features,
        impurity="gini",
        minWeightFractionPerNode=settings.min_leaf_share,
        seed=int(seed),
        # Large enough that MLlib does not merge any of the precomputed bins.
        maxBins=max(cells.shape) + 1,
    )
    weighted_df = points.selectExpr(VECTOR_COL, "label", f"double({weight}) AS weight")
    return classifier.fit(weighted_df.filter("weight > 0"))


def _joined(
    spark: SparkSession, tree_models: Sequence[RandomForestClassificationModel]
) -> RandomForestClassificationModel:
    """Merge single-tree forests into one MLlib forest, scored in one pass and saved as one model.

    PySpark has no API for this, so the JVM class is constructed directly.
    """
    jvm_package = spark._jvm.org.apache.spark.ml.classification
    first_model = tree_models[0]
    new_array = spark.sparkContext._gateway.new_array
    java_trees = new_array(
        jvm_package.DecisionTreeClassificationModel, len(tree_models)
    )
    for i, tree_model in enumerate(tree_models):
        java_trees[i] = tree_model._java_obj.trees()[0]
    java_model = jvm_package.RandomForestClassificationModel(
        first_model.uid, java_trees, first_model.numFeatures, 2
    )
    # Only the probability is used, and each extra output column would traverse the trees again.
    forest = RandomForestClassificationModel(java_model)._set(numTrees=len(tree_models))
    return (
        forest.setFeaturesCol(VECTOR_COL).setRawPredictionCol("").setPredictionCol("")
    )
