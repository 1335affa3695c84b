"""Score requests, JSON batches and daily records with a fitted model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    map_concat,
    map_filter,
)

from isohyet.functions.classes import (
    CLASS_NAMES,
    PROBABILITY_COLUMNS,
    probability_columns,
)
from isohyet.functions.geo import region_index
from isohyet.models.classifier import EventModel
from isohyet.operators.examples import drop_incomplete_rows, feature_array
from isohyet.operators.features import feature_table
from isohyet.operators.rain_grid import BLENDED_FEATURES, fill_temperatures
from isohyet.operators.requests import (
    align_features,
    validate_batches,
    regroup_batches,
    validate_requests,
)
from isohyet.operators.responses import RESPONSE_COLUMNS, decode_predictions
from isohyet.operators.tallies import union_by_name
from isohyet.schemas import COORDINATES, DAY_KEY
from isohyet.session import checkpoint_dataframe


def add_responses(requests: DataFrame, model: EventModel) -> DataFrame:
    """Score each row's ``features`` map without validation and add the response columns."""
    if "region" in model.feature_names:
        input_features = map_filter("features", lambda name, _: name != "region")
        derived_region = region_index(*(col("features")[name] for name in COORDINATES))
        features = map_concat(input_features, create_map(lit("region"), derived_region))
        requests = requests.withColumn("features", features)
    scored_df = model.score(align_features(requests, model.feature_names))
    return decode_predictions(scored_df.withColumn("model_version", lit(model.version)))


def responses(requests: DataFrame, model: EventModel) -> DataFrame:
    """Return responses for the valid requests in a batch or streaming DataFrame."""
    scored_df = add_responses(validate_requests(requests).filter("valid"), model)
    return scored_df.select(
        "request_id", "station_id", *RESPONSE_COLUMNS, "filled_count"
    )


def rejects(requests: DataFrame) -> DataFrame:
    """Return the invalid requests in a batch or streaming DataFrame, with their ``error``."""
    return validate_requests(requests).filter(~col("valid")).drop("valid")


def combine_outcomes(scored_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union ``responses`` and ``rejects`` into a flat table with one row per request."""
    probabilities = [
        col("probabilities")[name].alias(column)
        for name, column in zip(CLASS_NAMES, PROBABILITY_COLUMNS)
    ]
    request_cols = ("request_id", "station_id")
    result_cols = ("predicted_event", "confidence", *probabilities, "model_version")
    return union_by_name(
        [
            scored_df.select(*request_cols, lit(True).alias("valid"), *result_cols),
            rejected_df.select(*request_cols, lit(False).alias("valid")),
        ]
    )


def score_json_batches(payloads: DataFrame, model: EventModel) -> DataFrame:
    """Return one row per JSON batch with ``accepted`` and its ``answers`` or first ``error``.

    Batches are validated first, so items in a rejected batch are never scored.
    """
    validated_df = checkpoint_dataframe(validate_batches(payloads))
    scored_df = add_responses(validated_df.select("batch_id", inline("items")), model)
    batch_responses = regroup_batches(scored_df, "station_id", *RESPONSE_COLUMNS)
    batches = validated_df.drop("items").join(batch_responses, "batch_id", "left")
    return batches.withColumn("answers", coalesce("answers", array()))


def needs_rain_grid(model: EventModel) -> bool:
    """Return whether the model was trained on, and so requires, data blended with gridded rain."""
    return tuple(model.feature_names) == BLENDED_FEATURES


def score_days(daily_df: DataFrame, model: EventModel) -> DataFrame:
    """Score every station-day with complete features and flag the latest one per station."""
    features = feature_table(daily_df, model.frame).withColumn("region", region_index())
    if needs_rain_grid(model):
        features = fill_temperatures(features)
    complete_df = drop_incomplete_rows(features, model.feature_names)
    # The feature table is already partitioned by station, so this window adds no shuffle.
    is_latest = col("date") == F.max("date").over(Window.partitionBy("station_id"))
    input_df = complete_df.select(
        *DAY_KEY,
        is_latest.alias("is_latest"),
        feature_array(model.feature_names).alias("features"),
        lit(model.version).alias("model_version"),
    )
    return decode_predictions(model.score(input_df)).select(
        *DAY_KEY, "is_latest", "predicted_event", "confidence", *probability_columns()
    )
