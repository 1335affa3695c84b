"""Tests for cleaning, validating and profiling readings against hand-computed results."""

import calendar
import itertools
from datetime import UTC, date, datetime

from isohyet.functions.geo import STUDY_AREA, in_bounding_box, region
from isohyet.operators import cleaning, climate, coverage, quality, volume
from isohyet.operators.tallies import count_by_key
from isohyet.plans import ingest_sql, inputs
from tests.odd_tables import BAD_DATES
from tests.support import NAN, assert_matches_sql, assert_rows, day, frame


def readings(spark, rows):
    return cleaning.clean_readings(frame(spark, "observations", rows))


def test_parses_only_valid_yyyymmdd_dates(spark):
    expected = dict.fromkeys([*BAD_DATES, "19000229", "2023011T", "2023-101"])
    expected |= {"20240229": date(2024, 2, 29), "20000229": date(2000, 2, 29)}
    expected |= {"00010101": date.min, "99991231": date.max}
    parsed = readings(spark, [(text, text) for text in expected])
    assert dict(parsed.select("station_id", "date").collect()) == expected


def test_date_parsing_matches_calendar_for_all_months_and_days(spark):
    def is_valid_date(year, month, day_of_month):
        return (
            month in range(1, 13)
            and 1 <= day_of_month <= calendar.monthrange(year, month)[1]
        )

    date_parts = list(itertools.product((1900, 2000, 2023, 2024), range(15), range(34)))
    expected = {
        f"{y}{m:02}{d:02}": date(y, m, d) if is_valid_date(y, m, d) else None
        for y, m, d in date_parts
    }
    parsed = readings(spark, [(text, text) for text in expected]).select(
        "station_id", "date"
    )
    assert dict(parsed.collect()) == expected


def test_year_filter_tolerates_malformed_dates(spark, odd_dir):
    filtered_df = cleaning.keep_years(inputs.readings(spark, odd_dir), 2023, 2024)
    assert_matches_sql(filtered_df, odd_dir, ingest_sql.SCAN_PROCESSED_YEARS)


def test_unit_conversion_and_quality_flags(spark):
    rows = [("A", None, "TMAX", 287), ("A", None, "SNWD", 25, None, "")]
    rows += [("A", None, "AWND", 25, None, "I"), ("A", None, "tmax", None, None, " ")]
    assert_rows(
        readings(spark, rows).select("element", "value_converted", "quality_passed"),
        [
            ("TMAX", 28.7, True),
            ("SNWD", 2.5, True),
            ("AWND", 25.0, False),
            ("tmax", None, False),
        ],
    )
    custom_units_df = cleaning.convert_units(
        frame(spark, "observations", rows), {"AWND": 100, "TMAX": 10}
    )
    assert_rows(
        custom_units_df.select("value_converted"), [(28.7,), (25.0,), (0.25,), (None,)]
    )


def test_cleaning_is_idempotent(spark):
    cleaned_df = readings(
        spark, [("A", "20230102", "TMAX", 287), ("A", "x", "PRCP", 1)]
    )
    assert_rows(cleaning.clean_readings(cleaned_df), cleaned_df)


def test_all_rows_have_same_ingestion_timestamp(spark):
    df = frame(spark, "observations", [("A",)] * 50).repartition(4)
    assert cleaning.stamp_ingestion(df).distinct().count() == 1
    timestamped_df = cleaning.stamp_ingestion(
        df, datetime(2025, 3, 4, 23, 59, tzinfo=UTC)
    )
    assert timestamped_df.first().ingestion_date == date(2025, 3, 4)


def test_bounding_box_and_region_boundaries(spark):
    cases = [
        (-35.0, -18.0, True, "Southern_Africa"),
        (37.0, 52.0, True, "North_Africa"),
        (37.1, 0.0, False, "North_Africa"),
        (23.0, 10.0, True, "Central_Africa"),
        (-10.0, 30.0, True, "Central_Africa"),
        (0.0, 9.9, True, "West_Africa"),
        (0.0, 30.1, True, "East_Africa"),
        (30.0, None, None, None),
        (NAN, 0.0, False, None),
    ]
    points = frame(spark, "latitude double, longitude double", cases)
    assert_rows(points.select("*", in_bounding_box(STUDY_AREA), region()), cases)


def test_duplicate_keys_are_reported_and_deduplicated(spark):
    duplicates = [(601, "b", "X"), (600, "a", None), (None, "c", None)]
    df = readings(spark, [("A", "20230101", "TMAX", *fields) for fields in duplicates])
    assert_rows(quality.quality_metrics(df), [(3, 0, 0, 1, 1, 2)])
    assert_rows(quality.duplicate_keys(df), [("A", day(1), "TMAX", 3)])
    assert_rows(
        quality.deduplicate(df), [("A", day(1), "TMAX", 600, "a", None, None, None)]
    )


def test_coverage_and_gaps_across_unix_epoch(spark):
    dates = ["19691230", "19691231", "19691231", "19700108", "bad"]
    df = readings(spark, [("A", text) for text in dates] + [("B", None)])
    assert_rows(
        coverage.station_coverage(df),
        [
            ("A", date(1969, 12, 30), date(1970, 1, 8), 3, 10, 30.0),
            ("B", None, None, 0, None, None),
        ],
    )
    assert_rows(
        coverage.station_gaps(df), [("A", date(1970, 1, 1), date(1970, 1, 7), 7)]
    )


def test_peak_month_tie_resolves_to_earliest_month(spark):
    dates = ["20230301"] * 2 + ["20230101"] * 2 + ["20220101", "20240101"] + ["bad"] * 9
    stats = volume.monthly_volume_stats(
        readings(spark, [("A", text) for text in dates])
    )
    assert_rows(stats, [(4, 1.5, 1.5, day(1), 2)])


def test_histogram_bin_edges_and_constant_values(spark):
    rows = [("A", None, "TMAX", value) for value in (0, 9, 10, 40)] + [
        ("A", None, "TMIN", 7)
    ] * 2
    non_empty_bins = climate.temperature_histogram(
        readings(spark, rows), bins=4
    ).filter("row_count > 0")
    assert_rows(
        non_empty_bins,
        [
            ("TMAX", 1, 0.0, 1.0, 2, 1.475),
            ("TMAX", 2, 1.0, 2.0, 1, 1.475),
            ("TMAX", 4, 3.0, 4.0, 1, 1.475),
            ("TMIN", 1, 0.7, 0.7, 2, 0.7),
        ],
    )


def test_temperature_stats_match_on_pre_aggregated_counts(spark):
    values = [("TMAX", 10)] * 3 + [
        ("TMAX", 50),
        ("TMAX", None),
        ("TMIN", 5),
        ("TAVG", None),
    ]
    df = readings(spark, [("A", None, *value) for value in values])
    expected = [("TMAX", 1.0, 5.0, 2.0, 2.0, 5), ("TMIN", 0.5, 0.5, 0.5, None, 1)]
    expected += [("TAVG", None, None, None, None, 1)]
    assert_rows(climate.temperature_stats(df), expected)
    assert_rows(
        climate.temperature_stats(count_by_key(df, "element", "value_converted")),
        expected,
    )
