"""Schema and key uniqueness tests for queries whose results cannot be reproduced in SQL."""

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest
from pyspark.sql.types import StructType

from isohyet.functions.classes import PROBABILITY_COLUMNS
from isohyet.models.learners import BoostedTrees
from isohyet.plans.catalog import QUERIES

STATION_DAY_SCHEMA = "station_id string, date date"
PROBABILITIES_SCHEMA = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
PREDICTION_SCHEMA = f"split string, label int, prediction int, {PROBABILITIES_SCHEMA}"
RESPONSE_SCHEMA = f"predicted_event string, confidence double, {PROBABILITIES_SCHEMA}"
SCORING_RESULT_SCHEMA = (
    f"station_id string, valid boolean, {RESPONSE_SCHEMA}, model_version string"
)

# Query name -> (key columns, remaining columns), as DDL strings in output order.
EXPECTED_SCHEMAS = {
    "training_job": (STATION_DAY_SCHEMA, PREDICTION_SCHEMA),
    "training_balanced_job": (STATION_DAY_SCHEMA, PREDICTION_SCHEMA),
    "training_documented_job": (
        STATION_DAY_SCHEMA,
        f"region string, {PREDICTION_SCHEMA}",
    ),
    "forecast_next_day_job": (STATION_DAY_SCHEMA, PREDICTION_SCHEMA),
    "boosting_loss_curve": (
        "round int",
        "usable_rows long, train_loss double, test_loss double",
    ),
    "score_requests_job": ("request_id long", SCORING_RESULT_SCHEMA),
    "score_stream": ("request_id long", SCORING_RESULT_SCHEMA),
    "score_batches_job": (
        "batch_id long",
        "accepted boolean, total_predictions int, station_ids array<string>,"
        " predicted_events array<string>, confidences array<double>, model_version string",
    ),
    "score_station_days": (STATION_DAY_SCHEMA, f"is_latest boolean, {RESPONSE_SCHEMA}"),
    "blend_gauge_and_grid": (
        STATION_DAY_SCHEMA,
        "latitude double, longitude double, tmax double, tmin double, prcp double,"
        " rain_source string",
    ),
}


@pytest.fixture(scope="module")
def results(spark, small_data_dir):
    def run_query(name):
        accepts_learner = "learner" in signature(QUERIES[name]).parameters
        result = QUERIES[name](
            spark, small_data_dir, *[BoostedTrees(rounds=2)] * accepts_learner
        )
        return result.dtypes, result.toPandas()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}


def typed(columns: str) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(columns)
    ]


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_query_has_expected_schema_and_unique_key(results, name):
    (dtypes, pdf), (key_dtypes, value_dtypes) = results[name].result(), map(
        typed, EXPECTED_SCHEMAS[name]
    )
    assert dtypes == key_dtypes + value_dtypes
    assert len(pdf) and not pdf.duplicated(list(dict(key_dtypes))).any()


def test_all_readings_have_same_ingestion_timestamp(spark, odd_dir):
    pdf = QUERIES["stamp_ingestion"](spark, odd_dir).toPandas()
    assert len(pdf) == spark.read.parquet(f"{odd_dir}/observations.parquet").count()
    [timestamp], [ingestion_date] = set(pdf.ingestion_timestamp), set(
        pdf.ingestion_date
    )
    assert timestamp.date() == ingestion_date
