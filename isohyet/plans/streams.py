"""Streaming jobs run over a table's currently available files. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.models.scoring import combine_outcomes
from isohyet.plans import inputs
from isohyet.schemas import MONTH_KEY
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.tables import read_station_days, read_table, stream_table
from isohyet.sources.text_files import parse_observation_lines, parse_station_lines
from isohyet.streaming.alerts import load_or_compute_thresholds, start_spell_alerts
from isohyet.streaming.readings import (
    start_ingest,
    start_monthly_summary,
    start_station_days,
)
from isohyet.streaming.scoring import start_scoring
from isohyet.streaming.sinks import await_termination


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV lines to the partitioned observation table."""
    observations = parse_observation_lines(
        stream_table(spark, data_dir, "observation_lines")
    )
    stations = parse_station_lines(read_table(spark, data_dir, "station_lines"))
    [table] = await_termination(
        start_ingest(observations, stations, new_scratch_path(spark, "stream"))
    )
    return table


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly summary from a stream of readings, including late-arriving data."""
    observations = stream_table(spark, data_dir, "observations")
    [summary] = await_termination(
        start_monthly_summary(observations, new_scratch_path(spark, "stream"))
    )
    return summary


def stream_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the wide station-day table as individual readings arrive or are redelivered."""
    observations = stream_table(spark, data_dir, "observations")
    [days] = await_termination(
        start_station_days(observations, new_scratch_path(spark, "stream"))
    )
    return days.drop(*MONTH_KEY)


def stream_spell_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and extend heatwave and cold-spell alerts using precomputed thresholds."""
    output_dir = new_scratch_path(spark, "stream")
    thresholds = load_or_compute_thresholds(
        read_station_days(spark, data_dir), output_dir
    )
    days = stream_table(spark, data_dir, "station_days")
    [alerts] = await_termination(start_spell_alerts(days, thresholds, output_dir))
    return alerts.drop("bucket")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive, using a saved random forest that is loaded once."""
    requests = stream_table(spark, data_dir, "score_requests")
    bundle_dir = inputs.save_forest_bundle(spark, data_dir)
    return combine_outcomes(
        *await_termination(
            *start_scoring(requests, bundle_dir, new_scratch_path(spark, "stream"))
        )
    )
