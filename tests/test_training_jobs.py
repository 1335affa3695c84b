"""End-to-end tests for the training jobs, from stored data to model bundles and reports."""

import csv
import json
import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from isohyet.cli import main
from isohyet.functions.classes import probability_columns
from isohyet.jobs import forecasting
from isohyet.models.learners import BoostedTrees
from isohyet.models.scoring import score_days
from isohyet.operators.examples import class_sizes
from isohyet.plans import series_sql
from isohyet.plans import training as queries
from isohyet.schemas import FEATURES
from isohyet.sources.tables import read_station_days
from tests.predictions import assert_halves_baseline_error, check_predictions
from tests.support import assert_rows, read_json_lines, run_sql

COMPLETE_FEATURES_FILTER = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
SMALL_BOOSTED_TREES = BoostedTrees(rounds=3)


def held_out(result):
    return check_predictions(result.predictions.select("*", *probability_columns()))


def stored(spark, folder, table_name):
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def test_training_options_are_applied_and_recorded_in_manifest(
    spark, small_data_dir, folder
):
    def train(options):
        main(f"train forest {small_data_dir} {folder} --trees 1 {options}".split())
        manifest = json.loads(
            Path(folder, "models", "forest", "manifest.json").read_text()
        )
        preds = (
            stored(spark, folder, "predictions")
            .toPandas()
            .set_index("example_id")
            .sort_index()
        )
        return preds, manifest

    default_preds, _ = train("")
    preds, manifest = train(
        "--percentiles 10 95 40 5 --test-share 0.5 --seed 7 --with-region"
    )
    assert (preds.label == 3).sum() > 3 * (default_preds.label == 3).sum()
    assert (preds.split == "test").mean() == pytest.approx(0.5, abs=0.06)
    assert (preds.split[default_preds.split == "test"] == "train").any()
    config = manifest["training"]
    assert config["rules"]["events"] == {
        "Drought": 10,
        "Flood": 95,
        "Heatwave": 40,
        "Cold": 5,
    }
    assert (config["test_share"], config["seed"], manifest["n_features"]) == (
        0.5,
        7,
        35,
    )

    preds, manifest = train("--rules lasting")
    assert (preds.label >= 3).mean() < (default_preds.label >= 3).mean()
    assert (manifest["frame"], manifest["training"]["rules"]["min_days"]) == (
        "PRIOR_DAYS",
        3,
    )


def test_forecasts_beat_class_prior_baseline_on_temporal_holdout(
    spark, data_dir, folder
):
    preds = forecasting.forecast_next_day(
        spark, data_dir, folder
    ).predictions.toPandas()
    dates = sorted(
        run_sql(data_dir, "SELECT date FROM station_days")["date"].to_pylist()
    )
    cutoff_date = dates[-(-4 * len(dates) // 5) - 1]
    verified = preds.dropna(subset="label")
    assert set(preds.split[preds.label.isna()]) == {"unverified"}
    assert (
        verified.split == np.where(verified.date < cutoff_date, "train", "test")
    ).all()

    read_station_days(spark, data_dir).where(col("date") <= cutoff_date).write.parquet(
        f"{folder}/early/station_days.parquet"
    )
    thresholds = json.loads(Path(folder, "labels.json").read_text())["thresholds"]
    assert_rows(
        [thresholds.values()], run_sql(f"{folder}/early", series_sql.THRESHOLDS_EXACT)
    )
    days = stored(spark, folder, "labelled").toPandas()
    next_day_labels = dict(
        zip(zip(days.station_id, days.date - timedelta(1)), days.extreme_event)
    )
    expected_labels = [
        next_day_labels.get(key, -1) for key in zip(preds.station_id, preds.date)
    ]
    assert preds.label.fillna(-1).tolist() == expected_labels

    test_preds = preds[preds.split == "test"]
    priors = preds.label[preds.split == "train"].value_counts(True)
    one_hot_labels = np.eye(5)[test_preds.label.astype(int)]
    brier = (
        ((np.stack(test_preds.probability) - one_hot_labels) ** 2).sum(axis=1).mean()
    )
    baseline_brier = (
        ((priors.sort_index().to_numpy() - one_hot_labels) ** 2).sum(axis=1).mean()
    )
    assert brier <= 0.8 * baseline_brier
    [report] = read_json_lines(f"{folder}/reports")
    assert report["model_performance"]["brier_score"] == pytest.approx(brier)
    assert report["model_performance"]["brier_score_of_class_shares"] == pytest.approx(
        baseline_brier
    )
    latest = stored(spark, folder, "latest_forecasts").select(
        "station_id", "forecast_date"
    )
    assert_rows(latest, (preds.groupby("station_id").date.max() + timedelta(1)).items())


def test_multi_source_job_fills_gauge_gaps_with_gridded_data(spark, small_data_dir):
    test_preds = check_predictions(
        queries.multi_source_training_job(spark, small_data_dir)
    )
    assert set(test_preds.rain_source) == {"gauge", "grid"}
    for _, source_preds in test_preds.groupby("rain_source"):
        assert_halves_baseline_error(source_preds)
    cell_preds = test_preds[test_preds.station_id.str.startswith("cell:")]
    assert len(cell_preds) and set(cell_preds.prediction) <= {0, 1, 2}
