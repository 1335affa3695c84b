"""Compute a boosted model's log loss after each boosting round in a single pass."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from isohyet.models.classifier import EventModel
from isohyet.operators.scaling import with_vector
from isohyet.session import run_concurrently
from isohyet.sources.filesystem import new_scratch_path

MIN_PROBABILITY = 1e-15


def _load_leaf_values(spark: SparkSession, link: GBTClassificationModel) -> np.ndarray:
    """Load each leaf's margin contribution from the saved model, indexed by tree and leaf.

    MLlib indexes leaves from left to right, which matches the order of their node IDs.
    """
    model_path = new_scratch_path(spark, "trees")
    link.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").filter("nodeData.leftChild < 0")
    leaf_rows = sorted(
        nodes.select("treeID", "nodeData.id", "nodeData.prediction").collect()
    )
    leaves = [
        [leaf.prediction for leaf in tree]
        for _, tree in groupby(leaf_rows, itemgetter(0))
    ]
    max_leaves = max(map(len, leaves))
    padded = np.array(
        [values + [0.0] * (max_leaves - len(values)) for values in leaves]
    )
    return padded * np.array(link.treeWeights)[:, None]


def loss_curve(model: EventModel, examples: DataFrame, rounds: int) -> DataFrame:
    """Compute ``train_loss`` and ``test_loss`` after each boosting ``round``.

    ``examples`` must have ``split`` and ``weight`` columns; weights apply only to training rows.
    MLlib predicts leaf indices once, and cumulative sums of leaf values give each round's margin.
    """
    spark = examples.sparkSession
    stages = model.tree_stages
    classes = list(model.classes)
    stage_leaf_values = run_concurrently(
        spark, partial(_load_leaf_values, spark), stages
    )
    scored_df = model.scaler.transform(with_vector(examples))
    for stage_index, stage in enumerate(stages):
        leaf_col = f"leaves_{stage_index}"
        scored_df = stage.transform(scored_df, {stage.leafCol: leaf_col})
        scored_df = scored_df.withColumn(
            leaf_col, vector_to_array(leaf_col).cast("array<int>")
        )

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_ids = np.arange(rounds)
        max_loss = -np.log(MIN_PROBABILITY)
        for batch in batches:
            labels = batch["label"].to_numpy()
            losses = np.outer(
                np.where(np.isin(labels, classes), 0.0, max_loss), np.ones(rounds)
            )
            for stage_index, leaf_values in enumerate(stage_leaf_values):
                stage_mask = np.isin(labels, classes[stage_index:])
                leaf_ids = (
                    batch[f"leaves_{stage_index}"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, rounds)
                )
                margins = leaf_values[tree_ids, leaf_ids[stage_mask]].cumsum(axis=1)
                signs = np.where(labels[stage_mask] == classes[stage_index], -1.0, 1.0)
                losses[stage_mask] += np.logaddexp(0.0, -2.0 * signs[:, None] * margins)
            sums = {
                "round": (tree_ids + 1).astype("int32"),
                "rows": np.full(rounds, len(labels)),
            }
            for split in ("train", "test"):
                weights = batch[split].to_numpy()
                sums[f"{split}_loss"] = weights @ np.minimum(losses, max_loss)
                sums[f"{split}_weight"] = np.full(rounds, weights.sum())
            yield pa.record_batch(sums)

    is_train = col("split") == "train"
    partial_sums = scored_df.select(
        "label",
        when(is_train, col("weight")).otherwise(0.0).alias("train"),
        (~is_train).cast("double").alias("test"),
        *(f"leaves_{stage_index}" for stage_index in range(len(stages))),
    ).mapInArrow(
        sum_batch_losses,
        "round int, rows long, train_loss double, train_weight double,"
        " test_loss double, test_weight double",
    )
    return partial_sums.groupBy("round").agg(
        F.sum("rows").alias("usable_rows"),
        try_divide(F.sum("train_loss"), F.sum("train_weight")).alias("train_loss"),
        try_divide(F.sum("test_loss"), F.sum("test_weight")).alias("test_loss"),
    )
