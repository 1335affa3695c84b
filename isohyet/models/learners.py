"""Random forest and gradient-boosted tree learners and their hyperparameters.

A learner takes a DataFrame with ``label``, ``weight`` and a scaled feature vector, and returns
fitted MLlib stages. ``probability`` and ``importances`` accept the tree stages of either learner.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from isohyet.functions.classes import CLASS_COUNT
from isohyet.functions.randomness import SEED
from isohyet.models.binning import (
    ClassRanges,
    class_ranges,
    feature_grids,
    snap_to_grids,
)
from isohyet.operators.examples import ClassSizes
from isohyet.operators.scaling import SCALED_VECTOR
from isohyet.session import (
    checkpoint_dataframe,
    run_concurrently,
    create_small_dataframe,
)

MAX_ROWS_PER_TASK = 500_000
# Gains below this are rounding noise. Splitting on them would cost a pass and change nothing.
MIN_INFO_GAIN = 1e-9


class FittedTrees(NamedTuple):
    """Fitted MLlib models and their training classes, in the order the models evaluate them."""

    stages: list[Model]
    classes: list[int]


def training_task_count(num_rows: int, rows_for_one_task: int) -> int:
    """Return the number of tasks to use for training.

    Every task shuffles its split statistics at every tree level, so the optimum grows with the
    square root of the row count until memory becomes the constraint. It is independent of cluster
    size, which keeps seeded training reproducible on any cluster.
    """
    return math.ceil(
        max(math.sqrt(num_rows / rows_for_one_task), num_rows / MAX_ROWS_PER_TASK)
    )


def _set_probability_output_only(model: Model, output_col: str) -> Model:
    return (
        model.setProbabilityCol(output_col).setRawPredictionCol("").setPredictionCol("")
    )


@dataclass(frozen=True)
class Forest:
    """A random forest with Gini impurity that considers sqrt(feature count) features per split."""

    name: ClassVar[str] = "forest"
    rows_for_one_task: ClassVar[int] = 500

    trees: int = 100
    depth: int = 5
    bins: int = 64
    seed: int = SEED

    def needs_layout(self, examples: DataFrame, sizes: ClassSizes) -> bool:
        """Always return True, since bootstrap sampling depends on row position."""
        return True

    def fit(self, df: DataFrame, sizes: ClassSizes) -> FittedTrees:
        # Label metadata gives absent classes a probability too, and saves MLlib a scan.
        annotated_df = df.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": CLASS_COUNT}}
        )
        forest = RandomForestClassifier(
            featuresCol=SCALED_VECTOR,
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )
        return FittedTrees(
            [_set_probability_output_only(forest.fit(annotated_df), "_forest")],
            sorted(sizes),
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Multiclass gradient-boosted trees with log loss.

    MLlib only supports binary boosting, so this fits a chain of binary classifiers. Each stage
    separates one class from all later ones and is trained only on the rows of those classes. A
    class's probability is that of being rejected by all earlier stages and accepted by its own, so
    the stage losses sum to the multiclass log loss.

    If a single split separates a stage's class, it is the best split in every round, and its pure
    leaves do not depend on their row counts. Training on the per-class feature minima and maxima
    then gives the same trees as the full data, without a full pass in every round.
    """

    name: ClassVar[str] = "boosted"
    rows_for_one_task: ClassVar[int] = 8_000

    rounds: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    bins: int = 128
    seed: int = SEED

    def needs_layout(self, examples: DataFrame, sizes: ClassSizes) -> bool:
        """Return whether classes overlap. If none do, training is one order-independent scan.

        Neither scaling nor interpolating within a class can introduce overlap.
        """
        ranges = class_ranges(examples, col("features"))
        return not _is_chain_separable(ranges, chain_order(ranges, sizes))

    def fit(self, df: DataFrame, sizes: ClassSizes) -> FittedTrees:
        ranges = class_ranges(df, vector_to_array(SCALED_VECTOR))
        classes = chain_order(ranges, sizes)
        if not _is_chain_separable(ranges, classes):
            grids, _ = feature_grids(df, list(sizes), self.bins, ranges)
            # Truncate the lineage, which is serialised with each of thousands of training tasks.
            df = checkpoint_dataframe(snap_to_grids(df, grids))

        def fit_stage(stage_index: int) -> Model:
            labels = classes[stage_index:]
            if _is_separable(ranges, labels[0], labels):
                stage_df = _build_min_max_rows(df.sparkSession, ranges, labels)
            else:
                num_rows = sum(sizes[label] for label in labels)
                num_tasks = training_task_count(num_rows, self.rows_for_one_task)
                stage_df = df.filter(col("label").isin(labels)).coalesce(num_tasks)
            binary_df = stage_df.withColumn(
                "label", (col("label") != labels[0]).cast("double")
            )
            booster = GBTClassifier(
                featuresCol=SCALED_VECTOR,
                weightCol="weight",
                maxIter=self.rounds,
                maxDepth=self.depth,
                stepSize=self.learning_rate,
                maxBins=self.bins,
                minInfoGain=MIN_INFO_GAIN,
                seed=self.seed,
            )
            return _set_probability_output_only(
                booster.fit(binary_df), f"_link_{stage_index}"
            )

        stages = run_concurrently(df.sparkSession, fit_stage, range(len(classes) - 1))
        return FittedTrees(stages, classes)


def _is_separable(ranges: ClassRanges, label: int, labels: Sequence[int]) -> bool:
    mins, maxs = ranges[label].T
    other_bounds = np.hstack([ranges[other] for other in labels if other != label])
    return bool(
        ((maxs < other_bounds.min(axis=1)) | (mins > other_bounds.max(axis=1))).any()
    )


def _is_chain_separable(ranges: ClassRanges, chain: Sequence[int]) -> bool:
    return all(
        _is_separable(ranges, label, chain[i:]) for i, label in enumerate(chain[:-1])
    )


def _build_min_max_rows(
    spark: SparkSession, ranges: ClassRanges, labels: Sequence[int]
) -> DataFrame:
    """Build two rows per class: one with the feature minima and one with the maxima."""
    rows = [(label, bounds) for label in labels for bounds in ranges[label].T.tolist()]
    df = create_small_dataframe(spark, rows, "label int, features array<double>")
    columns = {"weight": lit(1.0), SCALED_VECTOR: array_to_vector("features")}
    return df.withColumns(columns).coalesce(1)


def chain_order(ranges: ClassRanges, sizes: ClassSizes) -> list[int]:
    """Order the classes to reduce the cost of training the chain.

    A class separable from all remaining ones by a single split goes first, because its trees need
    only one pass. Otherwise the largest class goes first, so later stages can skip its rows.
    """
    remaining = sorted(sizes, key=lambda label: (-sizes[label], label))
    order = []
    while len(remaining) > 1:
        separable = (
            label for label in remaining if _is_separable(ranges, label, remaining)
        )
        order.append(next(separable, remaining[0]))
        remaining.remove(order[-1])
    return order + remaining


Learner = Forest | BoostedTrees


def probability(stages: Sequence[Model], classes: Sequence[int]) -> Column:
    """Build the probability array, indexed by class, from the output columns of ``stages``."""
    outputs = [vector_to_array(stage.getProbabilityCol()) for stage in stages]
    if stages and isinstance(stages[0], RandomForestClassificationModel):
        return outputs[0].cast("array<double>")
    class_probs = [lit(0.0)] * CLASS_COUNT
    remaining_prob = lit(1.0)
    for label, output in zip(classes, outputs):
        class_probs[label], remaining_prob = (
            remaining_prob * output[0],
            remaining_prob * output[1],
        )
    class_probs[classes[-1]] = remaining_prob
    return array(*class_probs)


def importances(stages: Sequence[Model], feature_count: int) -> np.ndarray:
    """Return normalised impurity-based feature importances, weighting all stages equally."""
    total = sum(
        (stage.featureImportances.toArray() for stage in stages),
        np.zeros(feature_count),
    )
    return (
        total / total.sum()
        if total.any()
        else np.full(feature_count, 1 / feature_count)
    )
