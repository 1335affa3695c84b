"""Test that samples and sketches stay within their error bounds of the exact results."""

from collections import Counter
from math import sqrt

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from isohyet.operators.volume import estimate_monthly_stations
from isohyet.plans import (
    archive,
    archive_sql,
    series,
    series_sql,
    study_area,
    study_area_sql,
)
from tests.support import assert_rows, sorted_rows, run_sql


def test_sample_is_unbiased_and_deterministic(spark, tables):
    population = sorted_rows(run_sql(tables, "FROM observations"))
    sample = sorted_rows(archive.sample_rows(spark, tables))
    assert Counter(sample) <= Counter(population)
    for key_func in (lambda row: None, lambda row: row[0], lambda row: row[2]):
        sample_counts = Counter(map(key_func, sample))
        for key, group_size in Counter(map(key_func, population)).items():
            assert (
                abs(sample_counts[key] - 0.01 * group_size)
                <= 0.6 * sqrt(group_size) + 10
            )
    assert sorted_rows(archive.sample_rows(spark, tables)) == sample
    assert sorted_rows(archive.sample_rows(spark, tables, seed=1)) != sample


def test_sampled_histogram_is_within_error_bounds(spark, tables):
    exact = sorted_rows(
        run_sql(tables, archive_sql.histogram(study_area_sql.AREA_READINGS))
    )
    sampled = sorted_rows(study_area.sampled_temperature_histogram(spark, tables))
    assert_rows([row[:3] for row in sampled], [row[:3] for row in exact])
    for (*_, sample_count, estimate), (*_, exact_count, _) in zip(sampled, exact):
        assert sample_count <= exact_count and estimate == 10 * sample_count
        assert abs(estimate - exact_count) <= 15 * sqrt(exact_count) + 40


def test_approximate_station_counts_are_within_error_bounds(spark, tables):
    exact = sorted_rows(run_sql(tables, archive_sql.MONTHLY_ELEMENT_SUMMARY))
    estimated = sorted_rows(archive.monthly_stations_approx(spark, tables))
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    for estimate, expected in zip(estimated, exact):
        assert abs(estimate[4] - expected[4]) <= (
            max(2, 0.05 * expected[4]) if expected[4] else 0
        )


def test_high_cardinality_station_estimate_ignores_order_and_duplicates(spark):
    group_cols = {"element": lit("TMAX"), "year": lit(2023), "month": lit(1)}
    unique_df = spark.range(0, 200_000, 1, 1).select(
        col("id").cast("string").alias("station_id")
    )
    duplicated_df = unique_df.union(unique_df).repartition(5)
    unique_estimate, duplicated_estimate = (
        estimate_monthly_stations(df.withColumns(group_cols)).first().approx_stations
        for df in (unique_df, duplicated_df)
    )
    assert unique_estimate == duplicated_estimate == pytest.approx(200_000, rel=0.03)


def test_approximate_thresholds_are_within_rank_error_bounds(spark, tables):
    features = run_sql(tables, series_sql.FEATURE_TABLE)
    quantiles = [
        ("prcp_rolling_30d_sum", 0.10),
        ("prcp", 0.95),
        ("tmax", 0.95),
        ("tmin", 0.05),
    ]
    for estimate, (column, quantile) in zip(
        series.thresholds_approx(spark, tables).first(), quantiles
    ):
        values = np.array(features[column].drop_null())
        assert estimate in values
        assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1
