"""Queries that prepare training sets and train and validate event classifiers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, zip_with

from isohyet.functions.classes import probability_columns
from isohyet.functions.randomness import SEED
from isohyet.jobs import forecasting, training
from isohyet.models.bundle import load_bundle, save_bundle
from isohyet.models.classifier import BalanceStrategy, Trainer
from isohyet.models.learners import BoostedTrees, Forest
from isohyet.models.loss_curve import loss_curve
from isohyet.models.validation import cross_validate, fold_table
from isohyet.operators import examples, neighbours
from isohyet.operators.examples import filter_split
from isohyet.operators.oversampling import oversample
from isohyet.operators.scaling import fit_scaler, standardize
from isohyet.plans import inputs
from isohyet.schemas import DAY_KEY, FEATURES
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.tables import read_table

log = logging.getLogger(__name__)

SAME_ANSWER_TOLERANCE = 1e-9


def _split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples.split_random(inputs.examples(spark, data_dir))


def _load_scaled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples_df = inputs.examples(spark, data_dir)
    return standardize(examples_df, fit_scaler(examples_df))


def _flatten_predictions(predictions: DataFrame, *key: str) -> DataFrame:
    return predictions.select(
        *key, "split", "label", "prediction", *probability_columns()
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop labelled rows with an unknown class or a missing feature."""
    return examples.usable_rows(read_table(spark, data_dir, "labelled_days"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid example as a label and an ordered feature array."""
    log.info("feature order: %s", ", ".join(FEATURES))
    return inputs.examples(spark, data_dir)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features to zero mean and unit variance, and save the fitted scaler for reuse."""
    examples_df = inputs.examples(spark, data_dir)
    scaler = fit_scaler(examples_df)
    scaler_dir = new_scratch_path(spark, "scaler")
    scaler.save(scaler_dir)
    log.info("saved the scaler to %s", scaler_dir)
    feature_cols = (
        col("features")[index].alias(name) for index, name in enumerate(FEATURES)
    )
    return standardize(examples_df, scaler).select("example_id", "label", *feature_cols)


def split_random(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign all labelled rows to a reproducible random train/test split of about 80/20."""
    labelled_df = read_table(spark, data_dir, "labelled_days")
    labels_df = labelled_df.select("example_id", col("extreme_event").alias("label"))
    return examples.split_random(labels_df, seed=seed)


def split_stratified(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the valid examples, sampling exactly 20% of each class for the test set."""
    return examples.split_stratified(
        inputs.examples(spark, data_dir).drop("features"), seed=seed
    )


def sink_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test sets, both standardized with a scaler fitted on the train set."""
    output_dir = new_scratch_path(spark, "training_sets")
    stored_df = training.save_training_sets(
        _split_examples(spark, data_dir), output_dir
    )
    return stored_df.select("example_id", "split", "label", "features")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and percentage for each event class."""
    return examples.class_distribution(read_table(spark, data_dir, "labelled_days"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each example by its inverse class frequency."""
    return examples.with_class_weights(
        inputs.examples(spark, data_dir).drop("features")
    )


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each event example within its class."""
    events_df = _load_scaled_examples(spark, data_dir).filter(col("label") > 0)
    return neighbours.find_same_class_neighbours(events_df)


def oversample_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the valid examples with SMOTE so each class matches the majority class size."""
    return oversample(inputs.examples(spark, data_dir))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five-class random forest on the train set and score every example."""
    output_dir = new_scratch_path(spark, "forest")
    predictions = training.fit_and_test(
        _split_examples(spark, data_dir), Trainer(), output_dir
    )
    return _flatten_predictions(predictions, "example_id")


def train_boosted_trees(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Fit class-weighted boosted trees on the train set and score every example."""
    trainer = Trainer(learner, BalanceStrategy.WEIGHTS)
    output_dir = new_scratch_path(spark, "boosted")
    predictions = training.fit_and_test(
        _split_examples(spark, data_dir), trainer, output_dir
    )
    return _flatten_predictions(predictions, "example_id")


def train_event_detector(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Fit a binary boosted-tree classifier (extreme vs. normal day) and score every example."""
    binary_df = _split_examples(spark, data_dir).withColumn(
        "label", (col("label") > 0).cast("int")
    )
    scored_df = (
        Trainer(learner, BalanceStrategy.WEIGHTS)
        .fit(filter_split(binary_df, "train"))
        .score(binary_df)
    )
    p_event = col("probability")[1].alias("p_event")
    return scored_df.select("example_id", "split", "label", "prediction", p_event)


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Return the boosted model's train and test log loss after each boosting round."""
    split_df = _split_examples(spark, data_dir)
    train_df = filter_split(split_df, "train")
    weighted_df = examples.with_class_weights(split_df, examples.class_sizes(train_df))
    return loss_curve(
        Trainer(learner, BalanceStrategy.WEIGHTS).fit(train_df),
        weighted_df,
        learner.rounds,
    )


def cross_validate_stratified(
    spark: SparkSession, data_dir: str, trainer: Trainer = Trainer()
) -> DataFrame:
    """Return F1 scores from stratified five-fold cross-validation (random forest by default)."""
    return fold_table(spark, cross_validate(inputs.examples(spark, data_dir), trainer))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top 20 features by importance."""
    return inputs.fit_default_forest(spark, data_dir).top_features(spark)


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, and compare both models' predictions per example."""
    fitted_model = inputs.fit_default_forest(spark, data_dir)
    bundle_dir = new_scratch_path(spark, "bundle")
    save_bundle(spark, fitted_model, bundle_dir)
    loaded_model = load_bundle(spark, bundle_dir)
    baseline_df = fitted_model.score(
        inputs.examples(spark, data_dir)
    ).withColumnsRenamed({"probability": "fitted", "prediction": "fitted_prediction"})
    max_abs_diff = array_max(
        zip_with("fitted", "probability", lambda a, b: F.abs(a - b))
    )
    return loaded_model.score(baseline_df).select(
        "example_id",
        "fitted_prediction",
        col("prediction").alias("loaded_prediction"),
        array_max("fitted").alias("fitted_confidence"),
        array_max("probability").alias("loaded_confidence"),
        (max_abs_diff <= SAME_ANSWER_TOLERANCE).alias("same_answer"),
        lit(len(loaded_model.feature_names)).alias("n_features"),
        lit(loaded_model.version).alias("model_version"),
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a random forest on the study area's archive; return predictions."""
    result = training.train_from_archive(
        spark, data_dir, new_scratch_path(spark, "training")
    )
    return _flatten_predictions(result.predictions, *DAY_KEY)


def training_documented_job(
    spark: SparkSession,
    data_dir: str,
    setup: training.Setup = training.LASTING_BY_REGION,
) -> DataFrame:
    """Train a random forest with calendar-day windows, region and three-day heat/cold labels."""
    output_dir = new_scratch_path(spark, "training")
    forest = Forest(seed=setup.seed)
    result = training.train_from_archive(
        spark, data_dir, output_dir, forest=forest, setup=setup
    )
    return _flatten_predictions(
        result.predictions, *DAY_KEY, *(["region"] if setup.with_region else [])
    )


def forecast_next_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's next day with a random forest trained on the first 80% of days."""
    result = forecasting.forecast_next_day(
        spark, data_dir, new_scratch_path(spark, "forecast")
    )
    return _flatten_predictions(result.predictions, *DAY_KEY)


def training_balanced_job(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Train, cross-validate and save boosted trees on oversampled daily series."""
    result = training.train_balanced(
        spark, data_dir, new_scratch_path(spark, "training"), learner
    )
    return _flatten_predictions(result.predictions, *DAY_KEY)


def training_compare_job(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Train and compare a random forest and boosted trees on the same split of the archive."""
    output_dir = new_scratch_path(spark, "training")
    result = training.train_from_archive(
        spark, data_dir, output_dir, compare=True, boosted=learner
    )
    row_counts = {"total": sum(result.split_rows.values())} | result.split_rows
    return result.performance.select(
        col("model_name").alias("model"),
        *(
            lit(count).cast("long").alias(f"{name}_rows")
            for name, count in row_counts.items()
        ),
        *("accuracy", "precision", "recall", "f1", "auc"),
        col("training_time").alias("training_seconds"),
    )


def multi_source_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on blended gauge and gridded rain; score stations and grid cells."""
    result = training.train_multi_source(
        spark, data_dir, new_scratch_path(spark, "training")
    )
    return _flatten_predictions(result.predictions, *DAY_KEY, "rain_source")
