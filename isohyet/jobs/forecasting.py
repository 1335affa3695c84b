"""Forecast each station's next-day event class and evaluate on a time-based holdout.

The output directory contains the model bundle ``models/forecast``, ``predictions.parquet``, the
per-station ``latest_forecasts.parquet`` and ``reports``.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, date_add, lit, struct, when

from isohyet.functions.classes import CLASS_COUNT, class_name
from isohyet.jobs.evaluation import FitRecord, evaluate_models
from isohyet.jobs.labelling import label_series
from isohyet.jobs.training import TrainingResult
from isohyet.models.bundle import save_bundle
from isohyet.models.classifier import Trainer
from isohyet.models.learners import Forest
from isohyet.operators.evaluation import brier_score
from isohyet.operators.events import DROUGHT_FIRST, LabelRules
from isohyet.operators.examples import (
    TEST_FRACTION,
    class_sizes,
    drop_incomplete_rows,
    feature_array,
    filter_split,
)
from isohyet.schemas import DAY_KEY
from isohyet.sources.parquet import write_table
from isohyet.sources.reports import save_metrics
from isohyet.sources.tables import read_station_days, table_path

NAME = "forecast"

# Deeper than the same-day classifier's forest, which would give underconfident probabilities.
FORECAST_FOREST = Forest(trees=50, depth=8)


def forecast_next_day(
    spark: SparkSession,
    data_dir: str,
    output: str,
    forest: Forest = FORECAST_FOREST,
    rules: LabelRules = DROUGHT_FIRST,
    test_share: float = TEST_FRACTION,
) -> TrainingResult:
    """Train a next-day event classifier and score every day with complete features.

    At most ``test_share`` of the days fall after the cutoff date. Thresholds, scaling and trees are
    fitted on data up to the cutoff to avoid leakage. Days with no record for the following day are
    also scored, in the 'unverified' split.
    """
    if rules.min_days > 1:
        raise ValueError(
            "lasting events are known only afterwards, which would leak the future"
        )
    station_days = read_station_days(spark, data_dir)
    reports_dir = f"{output}/reports"
    cutoff = _find_cutoff_date(station_days, test_share)
    labelled = label_series(
        station_days, output, rules, known_until=cutoff, with_next_event=True
    )
    examples = write_table(
        _build_next_day_examples(labelled, cutoff), table_path(output, "examples")
    )
    split_counts = dict(sorted(examples.groupBy("split").count().collect()))
    save_metrics(spark, reports_dir, "split_rows", {"cut": str(cutoff)} | split_counts)

    train = filter_split(examples, "train")
    model = Trainer(forest, frame=rules.frame).fit(train)
    metadata = {"rules": rules.describe(), "cut": str(cutoff), "days_ahead": 1}
    save_bundle(spark, model, f"{output}/models/{NAME}", metadata)
    scored = model.score(examples, in_bulk=True).withColumn("model_name", lit(NAME))
    predictions = write_table(
        scored.drop("features"), table_path(output, "predictions")
    )
    write_table(
        _get_latest_forecasts(predictions), table_path(output, "latest_forecasts")
    )

    test = filter_split(predictions, "test")
    class_counts = class_sizes(train)
    priors = [
        class_counts.get(label, 0) / split_counts["train"]
        for label in range(CLASS_COUNT)
    ]
    scores = test.agg(
        brier_score(col("probability")).alias("brier_score"),
        brier_score(lit(priors)).alias("brier_score_of_class_shares"),
    )
    fit_records = {NAME: FitRecord(model.training_seconds)}
    performance = evaluate_models(
        test, reports_dir, fit_records, further=scores.first().asDict()
    )
    return TrainingResult(predictions, performance, split_counts)


def _find_cutoff_date(station_days: DataFrame, test_share: float) -> date:
    """Return the earliest date with at most ``test_share`` of the rows after it."""
    daily_counts = sorted(station_days.groupBy("date").count().dropna().collect())
    if not daily_counts:
        raise ValueError("there are no usable examples to train on")
    running_totals = list(accumulate(count for _, count in daily_counts))
    min_rows = running_totals[-1] - round(test_share * running_totals[-1], 6)
    return next(
        day
        for (day, _), total in zip(daily_counts, running_totals)
        if total >= min_rows
    )


def _build_next_day_examples(labelled: DataFrame, cutoff: date) -> DataFrame:
    split = when(col("label").isNull(), "unverified").when(
        col("date") < cutoff, "train"
    )
    return drop_incomplete_rows(
        labelled.withColumnRenamed("next_event", "label")
    ).select(
        *DAY_KEY,
        concat_ws("/", *DAY_KEY).alias("example_id"),
        split.otherwise("test").alias("split"),
        "label",
        feature_array().alias("features"),
    )


def _get_latest_forecasts(predictions: DataFrame) -> DataFrame:
    latest = F.max(struct("date", "prediction", "probability")).alias("last")
    return (
        predictions.groupBy("station_id")
        .agg(latest)
        .select(
            "station_id",
            date_add("last.date", 1).alias("forecast_date"),
            class_name(col("last.prediction")).alias("predicted_event"),
            "last.probability",
        )
    )
