"""Vectorized class probability prediction for a fitted random forest.

MLlib scores row by row and renormalizes each leaf's class counts every time. Scoring a whole
batch one tree at a time performs the same arithmetic in the same order, but faster.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, get, greatest, lit, zeroifnull

from isohyet.functions.classes import CLASS_COUNT
from isohyet.sources.filesystem import new_scratch_path


def _load_tree_arrays(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[list[np.ndarray]]:
    """Load per-tree node arrays: feature index, threshold, (right, left) children, class counts.

    Leaves point to themselves, so further traversal steps are no-ops once a row reaches a leaf.
    """
    model_path = new_scratch_path(spark, "trees")
    forest.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    node_rows = nodes.select(
        "treeID",
        "id",
        greatest("split.featureIndex", lit(0)),
        zeroifnull(get("split.leftCategoriesOrThreshold", 0)),
        array(greatest("rightChild", "id"), greatest("leftChild", "id")),
        "impurityStats",
    ).collect()
    trees = (zip(*tree) for _, tree in groupby(sorted(node_rows), itemgetter(0)))
    return [list(map(np.array, columns)) for _, _, *columns in trees]


def forest_probability(
    spark: SparkSession,
    scaler: StandardScalerModel,
    forest: RandomForestClassificationModel,
) -> Column:
    """Predict probabilities in class order. ``features`` must be unscaled and contain no nulls."""
    trees = _load_tree_arrays(spark, forest)
    max_depth = forest.getMaxDepth()
    mean = scaler.mean.toArray()
    std = scaler.std.toArray()
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std != 0)

    @arrow_udf("array<double>")
    def predict_proba(features: pa.Array) -> pa.Array:
        num_rows = len(features)
        unscaled = features.flatten().to_numpy().reshape(num_rows, len(mean))
        with np.errstate(invalid="ignore"):
            scaled = ((unscaled - mean) * scale).ravel()
        row_offsets = np.arange(num_rows) * len(mean)
        votes = np.zeros((num_rows, CLASS_COUNT))
        for feature_ids, thresholds, children, class_counts in trees:
            node = 0
            for _ in range(max_depth):
                is_left = scaled.take(
                    row_offsets + feature_ids.take(node)
                ) <= thresholds.take(node)
                node = children.take(2 * node + is_left)
            totals = class_counts.sum(axis=1, keepdims=True)
            votes += (class_counts / np.where(totals == 0, 1, totals)).take(
                node, axis=0
            )
        probs = votes / votes.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * CLASS_COUNT, probs.ravel()
        )

    return predict_proba("features")
