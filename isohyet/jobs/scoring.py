"""Scoring jobs. Each loads a saved model bundle once and fails before writing if it is missing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from isohyet.models import scoring
from isohyet.models.bundle import load_bundle
from isohyet.operators.rain_grid import blend_with_gauges
from isohyet.operators.responses import now_as_text
from isohyet.session import checkpoint_dataframe
from isohyet.sources.parquet import write_table
from isohyet.sources.reports import save_tables
from isohyet.sources.tables import (
    read_rain_grid,
    read_station_days,
    read_table,
    table_path,
)


def score_requests(
    spark: SparkSession, bundle: str, data_dir: str, output: str
) -> DataFrame:
    """Write ``responses`` and ``rejects`` for a request table, and return one row per request."""
    model = load_bundle(spark, bundle)
    requests = read_table(spark, data_dir, "score_requests")
    tables = {
        "responses": scoring.responses(requests, model),
        "rejects": scoring.rejects(requests),
    }
    saved_tables = save_tables(spark, output, tables)
    return scoring.combine_outcomes(saved_tables["responses"], saved_tables["rejects"])


def score_batches(
    spark: SparkSession, bundle: str, data_dir: str, output: str
) -> DataFrame:
    """Write a JSON response or a reject record for each batch, and return one row per batch."""
    model = load_bundle(spark, bundle)
    scored = scoring.score_json_batches(
        read_table(spark, data_dir, "batch_bodies"), model
    )
    is_accepted = col("accepted")
    batches = checkpoint_dataframe(scored).withColumns(
        {
            "total_predictions": size("answers"),
            "model_version": when(is_accepted, model.version),
        }
    )

    rejected = batches.filter(~is_accepted).select("batch_id", "error", "position")
    write_table(rejected, table_path(output, "rejected_batches"))
    batches.filter(is_accepted).select(
        "batch_id",
        col("answers").alias("predictions"),
        "total_predictions",
        "model_version",
        now_as_text().alias("batch_timestamp"),
    ).write.json(f"{output}/batch_responses", mode="overwrite")

    return batches.select(
        "batch_id",
        "accepted",
        "total_predictions",
        col("answers.station_id").alias("station_ids"),
        col("answers.predicted_event").alias("predicted_events"),
        col("answers.confidence").alias("confidences"),
        "model_version",
    )


def score_station_days(
    spark: SparkSession, bundle: str, data_dir: str, output: str
) -> DataFrame:
    """Write a prediction for every complete station-day, flagging the latest."""
    model = load_bundle(spark, bundle)
    station_days = read_station_days(spark, data_dir)
    if scoring.needs_rain_grid(model):
        station_days = blend_with_gauges(station_days, read_rain_grid(spark, data_dir))
    return write_table(
        scoring.score_days(station_days, model), table_path(output, "scored_days")
    )
