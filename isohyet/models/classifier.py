"""Fit and apply an event classifier together with its feature scaler."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from isohyet.functions.classes import most_likely_class
from isohyet.models import learners
from isohyet.models.learners import Forest, Learner, training_task_count
from isohyet.models.voting import forest_probability
from isohyet.operators.examples import (
    ClassSizes,
    lookup_by_label,
    class_sizes,
    stratified_sample,
    with_class_weights,
)
from isohyet.operators.features import WindowFrame
from isohyet.operators.oversampling import oversample, compute_oversampled_sizes
from isohyet.operators.requests import UNKNOWN
from isohyet.operators.scaling import SCALED_VECTOR, fit_scaler, with_vector
from isohyet.schemas import FEATURES
from isohyet.session import checkpoint_dataframe, create_small_dataframe


@dataclass(frozen=True)
class EventModel:
    """A fitted scaler and tree models, with the features and classes they were trained on."""

    pipeline: PipelineModel
    feature_names: Sequence[str]
    frame: WindowFrame
    classes: Sequence[int]
    version: str = UNKNOWN
    training_seconds: float | None = None

    @property
    def scaler(self) -> StandardScalerModel:
        return self.pipeline.stages[0]

    @property
    def tree_stages(self) -> list[Model]:
        return self.pipeline.stages[1:]

    def score(self, df: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Add ``probability`` and ``prediction`` to a batch or stream of unscaled ``features``.

        ``in_bulk`` gives identical results. For forests it trades startup time for faster scoring.
        """
        last_stage = self.pipeline.stages[-1]
        if in_bulk and isinstance(last_stage, RandomForestClassificationModel):
            scored_df = df
            probability = forest_probability(df.sparkSession, self.scaler, last_stage)
        else:
            probability = learners.probability(self.tree_stages, self.classes)
            scored_df = self.pipeline.transform(with_vector(df))
        result_df = scored_df.select(*df.columns, probability.alias("probability"))
        return result_df.withColumn("prediction", most_likely_class())

    def top_features(self, spark: SparkSession, limit: int = 20) -> DataFrame:
        """Return the most important features by ``rank``, breaking ties by feature order."""
        importances = learners.importances(
            self.tree_stages, len(self.feature_names)
        ).tolist()
        ranked = sorted(
            zip(self.feature_names, importances), key=lambda pair: -pair[1]
        )[:limit]
        rows = [(rank, *pair) for rank, pair in enumerate(ranked, start=1)]
        return create_small_dataframe(
            spark, rows, "rank int, feature string, importance double"
        )


class BalanceStrategy(StrEnum):
    """How to handle class imbalance. Classes that cannot be oversampled are weighted instead."""

    NONE = "none"
    WEIGHTS = "weights"
    SMOTE = "smote"


@dataclass(frozen=True)
class Trainer:
    """The training pipeline: feature scaling, class balancing and tree fitting.

    ``feature_names`` and ``frame`` describe the features so that scoring can reproduce them.
    All training rows are used unless ``max_fit_rows`` requests a stratified sample of that size.
    With no ``balance`` strategy, the sample is reweighted to the original class sizes.
    """

    learner: Learner = Forest()
    balance: BalanceStrategy = BalanceStrategy.NONE
    feature_names: Sequence[str] = FEATURES
    frame: WindowFrame = WindowFrame.PRIOR_ROWS
    max_fit_rows: int | None = None

    def fit(self, examples: DataFrame, sizes: ClassSizes | None = None) -> EventModel:
        """Fit a model on ``examples``. Passing precomputed class ``sizes`` saves a scan."""
        start_time = time.perf_counter()
        sizes = full_sizes = sizes or class_sizes(examples)
        if self.max_fit_rows:
            examples = stratified_sample(
                examples, sizes, self.max_fit_rows, self.learner.seed
            )
            sizes = class_sizes(examples)
        if not sizes:
            raise ValueError("there are no usable examples to train on")
        train_df = examples.select("example_id", "label", "features")
        if needs_layout := self.learner.needs_layout(train_df, sizes):
            train_df = self._spread(train_df, sizes)
        scaler = fit_scaler(train_df)

        if self.balance is BalanceStrategy.SMOTE:
            oversampled_df = oversample(
                train_df, seed=self.learner.seed, sizes=sizes, scaler=scaler
            )
            sizes = compute_oversampled_sizes(sizes)
            train_df = oversampled_df.withColumn(
                "example_id", struct("base_id", "copy_no")
            )
            if needs_layout:
                train_df = self._spread(train_df, sizes)
        if self.balance is BalanceStrategy.NONE:
            weights = {label: full_sizes[label] / size for label, size in sizes.items()}
            weighted_df = train_df.withColumn(
                "weight", lookup_by_label(weights).cast("double")
            )
        else:
            weighted_df = with_class_weights(train_df, sizes)

        scaled_df = scaler.transform(with_vector(weighted_df)).select(
            "label", "weight", SCALED_VECTOR
        )
        trees = self.learner.fit(scaled_df, sizes)
        return EventModel(
            PipelineModel([scaler, *trees.stages]),
            self.feature_names,
            self.frame,
            trees.classes,
            training_seconds=time.perf_counter() - start_time,
        )

    def _spread(self, examples: DataFrame, sizes: ClassSizes) -> DataFrame:
        """Repartition and sort by id so that bagging is deterministic regardless of input order."""
        num_tasks = training_task_count(
            sum(sizes.values()), self.learner.rows_for_one_task
        )
        df = examples.select("example_id", "label", "features").repartition(
            num_tasks, "example_id"
        )
        return checkpoint_dataframe(df.sortWithinPartitions("example_id"))
