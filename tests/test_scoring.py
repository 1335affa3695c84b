"""Tests for scoring requests and batches. All bodies, including malformed ones, are synthetic."""

import json
from datetime import datetime

import numpy as np
import pytest

from isohyet.functions.classes import CLASS_NAMES, PROBABILITY_COLUMNS
from isohyet.jobs import scoring as jobs
from isohyet.models.scoring import responses
from isohyet.operators.requests import REQUIRED_FEATURES
from isohyet.plans import scoring, scoring_sql, series_sql
from isohyet.schemas import FEATURES
from tests.support import assert_matches_sql, assert_rows, frame, sorted_rows, run_sql


def refuse(word):
    raise ValueError(f"{word} is not JSON")


def parse_request_items(body):
    """Parse a body with Python's json module into (position, station_id, features, error) rows."""
    try:
        items = json.loads(body, parse_constant=refuse)["predictions"]
    except (ValueError, TypeError, KeyError):
        items = None
    if not isinstance(items, list) or not 1 <= len(items) <= 1000:
        return [(None, None, None, "size" if isinstance(items, list) else "body")]
    rows = []
    for position, item in enumerate(items):
        item = item if isinstance(item, dict) else {}
        station_id, features = (
            item[name] if isinstance(item.get(name), expected_type) else None
            for name, expected_type in (("station_id", str), ("features", dict))
        )
        if station_id is None:
            error = "station_id"
        elif features is None or any(
            type(v) not in (int, float) for v in features.values()
        ):
            error = "features"
        else:
            error = next(
                (name for name in REQUIRED_FEATURES if name not in features), None
            )
        rows.append((position, station_id, features, error))
    return rows


def read_batches(input_dir):
    bodies = sorted_rows(run_sql(input_dir, "SELECT batch_id, body FROM batch_bodies"))
    return {batch_id: parse_request_items(body) for batch_id, body in bodies}


def expected_validation_result(items):
    errors = [(error, position) for position, _, _, error in items if error]
    return (False, *errors[0], 0) if errors else (True, None, None, len(items))


def check_responses(scored):
    probabilities = scored[list(PROBABILITY_COLUMNS)].to_numpy()
    assert len(scored) and (probabilities >= 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (scored.confidence == probabilities.max(axis=1)).all()
    assert (
        scored.predicted_event == np.array(CLASS_NAMES)[probabilities.argmax(axis=1)]
    ).all()


def test_batch_parsing_and_validation_match_python_reference(spark, tables):
    batches = read_batches(tables)
    assert_rows(
        scoring.unpack_request_batches(spark, tables),
        [
            (
                batch_id,
                position,
                station_id,
                None if features is None else len(features),
                error,
            )
            for batch_id, items in batches.items()
            for position, station_id, features, error in items
        ],
    )
    expected = [
        (batch_id, *expected_validation_result(items))
        for batch_id, items in batches.items()
    ]
    assert_rows(scoring.request_batches(spark, tables), expected)


def test_decoded_predictions(spark, tables):
    decoded = scoring.decode_predictions(spark, tables)
    assert_matches_sql(
        decoded.drop("prediction_timestamp"), tables, scoring_sql.UNTIMED_RESPONSES
    )
    [(timestamp,)] = decoded.select("prediction_timestamp").distinct().collect()
    assert datetime.fromisoformat(timestamp).tzinfo


def test_scores_only_station_days_with_complete_features(
    spark, data_dir, bundle, folder
):
    complete_features = (
        run_sql(data_dir, series_sql.FEATURE_TABLE).to_pandas().dropna(subset=FEATURES)
    )
    scored = jobs.score_station_days(spark, bundle, data_dir, folder).toPandas()
    joined = scored.merge(complete_features, on=["station_id", "date"])
    assert len(joined) == len(scored) == len(complete_features)
    check_responses(joined)
    assert (
        joined.is_latest
        == (joined.date == joined.groupby("station_id").date.transform("max"))
    ).all()
    means = joined.groupby("predicted_event")[
        ["tmax", "tmin", "prcp_rolling_30d_sum"]
    ].mean()
    assert means.tmax.idxmax() == "Heatwave" and means.tmin.idxmin() == "Cold"
    assert means.prcp_rolling_30d_sum.idxmin() == "Drought"


@pytest.mark.parametrize(
    "job", [jobs.score_requests, jobs.score_batches, jobs.score_station_days]
)
def test_scoring_requires_model_and_accepts_empty_input(
    spark, empty_dir, bundle, folder, job
):
    with pytest.raises(FileNotFoundError, match="model not found"):
        job(spark, f"{folder}/nothing", empty_dir, folder)
    assert job(spark, bundle, empty_dir, folder).collect() == []
