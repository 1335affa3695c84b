"""Request validation and scoring. Queries that need a model fit and save the random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, map_keys, size

from isohyet.functions.classes import probability_columns
from isohyet.jobs import scoring
from isohyet.models.scoring import add_responses, rejects
from isohyet.operators import requests, responses
from isohyet.plans import inputs
from isohyet.session import ALLOW_DUPLICATE_JSON_KEYS_CONF
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.reports import save_tables
from isohyet.sources.tables import read_table


def _read_successful_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.successful_scores(read_table(spark, data_dir, "model_scores"))


def _read_batch_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")
    return read_table(spark, data_dir, "batch_bodies")


def _prepare_scoring_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return (
        inputs.save_forest_bundle(spark, data_dir),
        data_dir,
        new_scratch_path(spark, "scores"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's first validation error, if any, and save invalid requests as rejects."""
    raw_requests = read_table(spark, data_dir, "score_requests")
    save_tables(
        spark, new_scratch_path(spark, "validation"), {"rejects": rejects(raw_requests)}
    )
    return requests.validate_requests(raw_requests).select(
        "request_id", "station_id", "valid", "error"
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange each request's features in model order, filling missing values with zero."""
    aligned = requests.align_features(read_table(spark, data_dir, "score_requests"))
    return aligned.drop("received_at").fillna({"station_id": requests.UNKNOWN})


def unpack_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON batches into ordered items, with an error for each invalid batch or item."""
    items = requests.explode_batches(_read_batch_bodies(spark, data_dir))
    feature_count = array_size(map_keys("features")).alias("feature_count")
    return items.select("batch_id", "position", "station_id", feature_count, "error")


def request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each JSON batch and return its status with its item count or first error."""
    batches = requests.validate_batches(_read_batch_bodies(spark, data_dir))
    return batches.withColumn("total_predictions", size("items")).drop("items")


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged probabilities into responses with an event name, confidence and model version."""
    return responses.decode_predictions(
        _read_successful_scores(spark, data_dir)
    ).select(
        "score_id",
        "station_id",
        "predicted_event",
        "confidence",
        *probability_columns(),
        "model_version",
        "prediction_timestamp",
    )


def top_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most probable events for each logged score."""
    return responses.top_predictions(
        _read_successful_scores(spark, data_dir), "score_id"
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, valid or not, with the random forest and count its imputed features."""
    raw_requests = read_table(spark, data_dir, "score_requests")
    scored_requests = add_responses(
        raw_requests, inputs.fit_default_forest(spark, data_dir)
    )
    return scored_requests.select(
        "request_id", "filled_count", "prediction", *probability_columns()
    )


def score_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requests and score them with a saved model bundle."""
    return scoring.score_requests(spark, *_prepare_scoring_paths(spark, data_dir))


def score_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each JSON batch and score the accepted ones, preserving request order."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")
    return scoring.score_batches(spark, *_prepare_scoring_paths(spark, data_dir))


def score_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's full daily series and flag its latest prediction for early warning."""
    return scoring.score_station_days(spark, *_prepare_scoring_paths(spark, data_dir))
