"""Classification metrics for model evaluation.

Predictions need ``model_name``, ``label``, ``prediction`` and ``probability`` columns. All models
are evaluated in one pass. Metrics that need no probabilities also accept pre-aggregated counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    avg,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)

from isohyet.functions.classes import (
    class_name,
    has_all_probabilities,
    most_likely_class,
)
from isohyet.functions.numeric import ratio_or_zero
from isohyet.operators.running import with_running_totals, with_quantile_buckets
from isohyet.operators.tallies import count_by_key
from isohyet.session import checkpoint_dataframe

MEASURES = ("precision", "recall", "f1")
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"


def labelled_predictions(scores: DataFrame) -> DataFrame:
    """Keep logged scores with a ground-truth label and all probabilities; add ``prediction``."""
    labelled_df = scores.filter((col("label") >= 0) & has_all_probabilities())
    return labelled_df.withColumn("prediction", most_likely_class())


def outcome_counts(predictions: DataFrame) -> DataFrame:
    return count_by_key(predictions, "model_name", "label", "prediction")


def _class_metrics(predictions: DataFrame) -> DataFrame:
    """Compute counts and metrics per model for each class in its labels or predictions."""
    class_index = col("class_index")
    row_count = col("row_count")
    is_actual = col("label") == class_index
    is_predicted = col("prediction") == class_index

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    exploded_classes = explode(array_distinct(array("label", "prediction")))
    counts = (
        outcome_counts(predictions)
        .withColumn("class_index", exploded_classes)
        .groupBy("model_name", "class_index")
        .agg(
            count_where(is_actual).alias("support"),
            count_where(is_predicted).alias("predicted"),
            count_where(is_actual & is_predicted).alias("correct"),
        )
    )
    return counts.withColumns(
        {
            "class_name": class_name(class_index),
            "precision": ratio_or_zero("correct", "predicted"),
            "recall": ratio_or_zero("correct", "support"),
            "f1": ratio_or_zero(2 * col("correct"), col("predicted") + col("support")),
        }
    )


def classes_present(predictions: DataFrame) -> DataFrame:
    return _class_metrics(predictions).select("model_name", "class_index", "class_name")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count rows per actual and predicted class, filling empty cells with zero."""
    counts = outcome_counts(predictions)
    classes = array_union(collect_set("label"), collect_set("prediction"))
    # Referencing row_count here lets Spark reuse one scan and shuffle for both cells and counts.
    cells = (
        counts.filter(col("row_count") > 0)
        .groupBy("model_name")
        .agg(classes.alias("classes"))
        .withColumn("label", explode("classes"))
        .withColumn("prediction", explode("classes"))
    )
    key_cols = ["model_name", "label", "prediction"]
    zero_counts = cells.select(*key_cols, lit(0).alias("row_count"))
    return outcome_counts(counts.unionByName(zero_counts)).select(
        *key_cols,
        class_name(col("label")).alias("label_name"),
        class_name(col("prediction")).alias("prediction_name"),
        "row_count",
    )


def _expand_for_averages(
    per_class: DataFrame, average_weights: dict[str, Column]
) -> DataFrame:
    """Add a copy of each class row per average, with the average's name and class ``weight``."""
    groups = [(col("class_name"), lit(1))]
    groups += [(lit(name), weight) for name, weight in average_weights.items()]
    structs = [
        struct(n.alias("class_name"), w.cast("long").alias("weight")) for n, w in groups
    ]
    other_cols = [name for name in per_class.columns if name != "class_name"]
    return per_class.select(*other_cols, inline(array(*structs)))


def _weighted_mean(metric: str, weight: str) -> Column:
    return try_divide(F.sum(col(metric) * col(weight)), F.sum(weight)).alias(metric)


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    average_weights = {MACRO_AVERAGE: lit(1), WEIGHTED_AVERAGE: col("support")}
    return (
        _expand_for_averages(_class_metrics(predictions), average_weights)
        .groupBy("model_name", "class_name")
        .agg(
            *(_weighted_mean(m, "weight") for m in MEASURES),
            F.sum("support").alias("support"),
        )
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per model."""
    return (
        _class_metrics(predictions)
        .groupBy("model_name")
        .agg(
            F.sum("support").alias("scored_rows"),
            try_divide(F.sum("correct"), F.sum("support")).alias("accuracy"),
            *(_weighted_mean(metric, "support") for metric in MEASURES),
        )
    )


def brier_score(probability: Column) -> Column:
    """Return an aggregate for the mean squared error of the probabilities, summed over classes."""
    errors = transform(
        probability, lambda p, index: p - (col("label") == index).cast("int")
    )
    return avg(aggregate(errors, lit(0.0), lambda acc, error: acc + error * error))


def roc_steps(predictions: DataFrame) -> DataFrame:
    """Count positives and negatives at each score, and at or above it, per model and class.

    Predictions are scanned once and aggregated by score. Each model's cumulative sums are then
    computed in parallel across tasks, regardless of the number of distinct scores.
    """
    scores = predictions.select(
        "model_name", "label", posexplode("probability").alias("class_index", "score")
    )
    # Negate the score: running totals sort ascending, but the curve starts at the highest score.
    scores = scores.withColumn("falling", 0.0 - col("score")).filter(
        "falling IS NOT NULL"
    )
    is_positive = col("label") == col("class_index")
    counts = scores.groupBy("model_name", "class_index", "falling").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    bucketed_df = with_quantile_buckets(checkpoint_dataframe(counts), "falling")
    sum_exprs = {"point": lit(1), "tp": col("positives"), "fp": col("negatives")}
    totals = with_running_totals(
        bucketed_df, ["model_name", "class_index"], ["falling"], sum_exprs
    )
    return totals.withColumn("threshold", 0.0 - col("falling")).drop(
        "falling", "point_total"
    )


def roc_curves(threshold_counts: DataFrame) -> DataFrame:
    """Build one-vs-rest ROC curves from the output of ``roc_steps``, starting at the origin.

    Classes with no positives or no negatives are omitted.
    """
    point = struct(
        "point",
        "threshold",
        try_divide("fp", "fp_total").alias("fpr"),
        try_divide("tp", "tp_total").alias("tpr"),
    )
    origin = expr(
        "struct(0L AS point, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    points = when(col("point") == 1, array(origin, point)).otherwise(array(point))
    valid_df = threshold_counts.filter((col("tp_total") > 0) & (col("fp_total") > 0))
    return valid_df.select("model_name", "class_index", inline(points))


def roc_auc(threshold_counts: DataFrame) -> DataFrame:
    """Compute exact per-class ROC AUC and its support-weighted mean from ``roc_steps``.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    A class with no such pairs has a null AUC and is excluded from the mean.
    """
    concordant = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    per_class = (
        threshold_counts.groupBy("model_name", "class_index")
        .agg(
            F.sum("positives").alias("support"),
            try_divide(concordant, num_pairs).alias("auc"),
        )
        .withColumn("class_name", class_name(col("class_index")))
    )
    weight = when(col("auc").isNotNull(), col("support")).otherwise(0)
    support = when(col("class_name") == WEIGHTED_AVERAGE, weight).otherwise(
        col("support")
    )
    return (
        _expand_for_averages(per_class, {WEIGHTED_AVERAGE: weight})
        .groupBy("model_name", "class_name")
        .agg(F.sum(support).alias("support"), _weighted_mean("auc", "weight"))
    )


def model_performance(predictions: DataFrame, threshold_counts: DataFrame) -> DataFrame:
    """Join ``classification_metrics`` with each model's weighted ``auc``."""
    auc_df = roc_auc(threshold_counts).filter(col("class_name") == WEIGHTED_AVERAGE)
    return classification_metrics(predictions).join(
        auc_df.select("model_name", "auc"), "model_name"
    )
