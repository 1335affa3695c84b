"""Tests for daily station series, features, percentile thresholds and event labels."""

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.operators import events
from isohyet.operators.features import WindowFrame, feature_table
from isohyet.operators.percentiles import compute_exact_percentiles
from isohyet.operators.station_days import to_station_days
from isohyet.schemas import FEATURES
from tests.support import NAN, assert_rows, day, frame

THRESHOLDS = {
    "drought_threshold": 5.0,
    "flood_threshold": 20.0,
    "heat_threshold": 35.0,
    "cold_threshold": 2.0,
}


def make_station_series(spark, **measures):
    """Build one station's daily DataFrame from a {day number: value} mapping per measure."""
    day_numbers = sorted(
        {day_number for values in measures.values() for day_number in values},
        reverse=True,
    )
    rows = [
        {"station_id": "A", "date": day(day_number), "latitude": 0.0, "longitude": 0.0}
        | {name: values.get(day_number) for name, values in measures.items()}
        for day_number in day_numbers
    ]
    return frame(spark, "station_days", rows)


def collect_by_date(df, column):
    return [row[column] for row in df.orderBy("date").collect()]


@pytest.mark.parametrize(
    ("kind", "sums", "lags"),
    [
        (WindowFrame.PRIOR_ROWS, [None, 1, 3], [None, 1, 2]),
        (WindowFrame.INCLUSIVE_ROWS, [1, 3, 7], [None, 1, 2]),
        (WindowFrame.PRIOR_DAYS, [None, 1, None], [None, 1, None]),
    ],
)
def test_window_frames_handle_date_gaps(spark, kind, sums, lags):
    features_df = feature_table(
        make_station_series(spark, prcp={1: 1.0, 2: 2.0, 10: 4.0}), kind
    )
    assert collect_by_date(features_df, "prcp_rolling_7d_sum") == sums
    assert collect_by_date(features_df, "prcp_lag_1d") == lags


def test_feature_table_column_order_and_seasons(spark):
    station_days = make_station_series(
        spark, tmax={15 + 30 * month: 20.0 for month in range(12)}
    )
    features_df = feature_table(station_days, with_region=True)
    assert (
        features_df.columns == ["station_id", "date", *FEATURES, "region"]
        and len(FEATURES) == 34
    )
    assert collect_by_date(features_df, "season") == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


def test_long_and_wide_formats_produce_same_station_days(spark):
    station_schema = "station string, latitude double, longitude double"
    readings = [("TMAX", 301), ("TMAX", 287), ("PRCP", 0)]
    long_df = frame(
        spark,
        f"{station_schema}, date string, element string, value int",
        [("A", 1.0, 2.0, "20230101", *reading) for reading in readings],
    )
    wide_df = frame(
        spark,
        f"{station_schema}, date date, TMAX double, TMIN double, PRCP double",
        [("A", 1.0, 2.0, day(1), 28.7, NAN, 0.0)],
    )
    for input_df in (long_df, wide_df):
        station_days = to_station_days(input_df)
        assert station_days.columns == make_station_series(spark).columns
        assert_rows(station_days, [("A", day(1), 1.0, 2.0, 28.7, None, 0.0)])


def percentiles(spark, values, quantiles):
    df = frame(spark, "value double", [(value,) for value in values])
    return list(
        compute_exact_percentiles(
            df, {str(q): ("value", q) for q in quantiles}
        ).values()
    )


def test_percentiles_interpolate_and_ignore_null_and_nan(spark):
    values = [*map(float, range(1, 11)), None, NAN]
    assert percentiles(spark, values, [0, 0.1, 0.95, 1]) == pytest.approx(
        [1, 1.9, 9.55, 10]
    )
    assert percentiles(spark, [None, NAN], [0.5]) == [None]
    assert percentiles(spark, [-np.inf, 1.0, np.inf], [0, 0.5, 0.9]) == [
        -np.inf,
        1.0,
        np.inf,
    ]


def test_percentiles_of_tightly_clustered_values(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([1000 + rng.random(4000) * 1e-7, rng.normal(0, 1e-9, 4000)])
    quantiles = [0.05, 0.3333, 0.5, 0.95]
    actual = percentiles(spark, values.tolist(), quantiles)
    assert actual == pytest.approx(np.quantile(values, quantiles), rel=1e-14, abs=1e-22)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e12, 1e12), min_size=1, max_size=40), st.floats(0, 1))
def test_percentiles_match_numpy(spark, values, quantile):
    [actual] = percentiles(spark, values, [quantile])
    assert actual == pytest.approx(np.quantile(values, quantile), rel=1e-9, abs=1e-3)


def test_labels_use_strict_thresholds_and_configured_precedence(spark):
    measures_schema = f"{events.RAIN_SUM} double, prcp double, tmax double, tmin double"
    rows = [(day(1), 5.0, 20.0, 35.0, 2.0), (day(2), 4.9, 20.1, 35.1, 1.9), (day(3),)]
    station_days = frame(spark, f"date date, {measures_schema}", rows)

    def compute_labels(rules):
        return events.label_days(station_days, THRESHOLDS, rules).select(
            *events.FLAGS, "extreme_event"
        )

    assert_rows(
        compute_labels(events.DROUGHT_FIRST),
        [(0,) * 5, (1, 1, 1, 1, 1), (*[None] * 4, 0)],
    )
    assert_rows(
        compute_labels(events.COLD_FIRST), [(0,) * 5, (1, 1, 1, 1, 4), (0,) * 5]
    )


def test_spells_end_at_missing_data_but_span_year_boundaries(spark):
    tmax_by_day = {
        -4: 36.0,
        -3: 36.0,
        -1: 36.0,
        0: 39.0,
        1: 37.0,
        2: None,
        3: 36.0,
        4: 36.0,
        5: 35.0,
    }
    station_days = events.with_rain_sum(make_station_series(spark, tmax=tmax_by_day))
    spells = events.find_spells(events.extreme_days(station_days, THRESHOLDS))
    assert_rows(spells, [("A", "Heatwave", day(-1), day(1), 3, 39.0)])

    def get_heatwave_flags(min_days):
        rules = replace(events.LASTING_EVENTS, min_days=min_days)
        return collect_by_date(
            events.flag_events(station_days, THRESHOLDS, rules), "is_heatwave"
        )

    assert get_heatwave_flags(3) == [0, 0, 1, 1, 1, None, 0, 0, 0]
    assert get_heatwave_flags(2) == [1, 1, 1, 1, 1, None, 1, 1, 0]
