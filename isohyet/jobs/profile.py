"""Profile the whole archive or one area and write a directory of report tables.

Each job first aggregates the readings into value counts and a few rows per station. Most reports
are derived from these two small tables to avoid rescanning the readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, zeroifnull

from isohyet.functions.geo import STUDY_AREA, BoundingBox
from isohyet.functions.readings import (
    AREA_TEMPERATURE_RANGE,
    GLOBAL_TEMPERATURE_RANGE,
    temperature_outside,
)
from isohyet.operators import area, climate, coverage, quality, volume
from isohyet.operators.cleaning import clean_readings, stamp_ingestion
from isohyet.operators.tallies import count_rows, cross_join_metrics, count_by_key
from isohyet.schemas import COORDINATES, MONTH_KEY, READING_KEY
from isohyet.sources import filesystem
from isohyet.sources.reports import save_metrics, save_tables
from isohyet.sources.tables import read_table, table_path

VALUE_KEY = (
    "element",
    *MONTH_KEY,
    "value",
    "value_converted",
    "qflag",
    "quality_passed",
)


def profile_archive(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the archive's profiling reports and return its summary metrics as one row."""
    observations = read_table(spark, data_dir, "observations")
    stations = read_table(spark, data_dir, "stations")
    schemas = {
        "observations": dict(observations.dtypes),
        "stations": dict(stations.dtypes),
    }
    save_metrics(spark, output, "schemas", schemas)

    readings = clean_readings(observations)
    base_tables = {
        "value_counts": count_by_key(readings, *VALUE_KEY),
        "station_records": coverage.station_records(readings),
        "column_profile": quality.profile_enriched_columns(
            _ensure_ingestion_timestamp(readings), stations
        ),
        "station_column_profile": quality.column_profile(stations),
        "observation_preview": observations.limit(5),
        "station_preview": stations.limit(5),
    }
    stored = save_tables(spark, output, base_tables)
    value_counts = stored["value_counts"]
    station_records = stored["station_records"]

    overview = coverage.volume_overview(station_records)
    summary = cross_join_metrics(
        overview.select("total_records"),
        stations.agg(count("*").alias("listed_stations")),
        overview.drop("total_records"),
        station_records.agg(
            zeroifnull(F.sum("duplicate_keys")).alias("duplicate_keys")
        ),
        _compute_quality_metrics(value_counts, GLOBAL_TEMPERATURE_RANGE),
        coverage.coverage_summary(station_records),
    )
    reports = _build_value_reports(value_counts) | {
        "headline": summary,
        "top_states": volume.top_states(station_records, stations),
        "top_quality_failures": quality.get_top_failures(value_counts),
        "tmax_by_month": climate.tmax_by(value_counts, "month"),
    }
    return save_tables(spark, output, reports)["headline"]


def profile_area(
    spark: SparkSession, data_dir: str, output: str, box: BoundingBox = STUDY_AREA
) -> DataFrame:
    """Write an area's profiling reports and return its summary metrics (zeros if it is empty)."""
    readings = clean_readings(read_table(spark, data_dir, "observations"))
    stations = read_table(spark, data_dir, "stations")
    area_stations = area.area_stations(stations, box)
    country_names = _load_country_names(spark, data_dir)

    station_lookup = area_stations.select(*stations.columns)
    spans = coverage.station_spans(readings, "element").join(
        station_lookup, "station_id", "left_semi"
    )
    base_tables = {
        "value_counts": count_by_key(
            area.area_readings(readings, area_stations), "region", *VALUE_KEY
        ),
        "station_elements": spans,
        "column_profile": quality.profile_enriched_columns(
            _ensure_ingestion_timestamp(readings), station_lookup, "inner"
        ),
        "stations": area.attach_country_name(area_stations, country_names),
    }
    stored = save_tables(spark, output, base_tables)
    value_counts = stored["value_counts"]
    spans = stored["station_elements"]

    country_totals = area.country_totals(coverage.station_spans(spans), area_stations)
    summary = cross_join_metrics(
        area.area_overview(country_totals),
        volume.monthly_volume_stats(value_counts).select("month_count", "peak_month"),
        _compute_quality_metrics(value_counts, AREA_TEMPERATURE_RANGE),
    )
    reports = _build_value_reports(value_counts) | {
        "headline": summary,
        "observation_preview": _area_preview(readings, area_stations, spans),
        "regions": area.region_distribution(spans, area_stations),
        "top_countries_by_observations": area.top_countries_by_observations(
            spans, area_stations, country_names
        ),
        "top_countries_by_stations": area.top_countries_by_stations(
            area_stations, country_names
        ),
        "country_profiles": area.country_profiles(country_totals, country_names),
        "top_elements_per_country": area.top_elements_per_country(spans, area_stations),
        "tmax_by_region": climate.tmax_by(value_counts, "region"),
        "tmax_trend": climate.tmax_trend(value_counts),
    }
    return save_tables(spark, output, reports)["headline"]


def _area_preview(
    readings: DataFrame, area_stations: DataFrame, spans: DataFrame, limit: int = 10
) -> DataFrame:
    """Return up to ``limit`` arbitrary readings from the area, with station name and coordinates.

    Every reporting station has at least one reading, so joining ``limit`` stations is enough.
    """
    reporting_stations = area_stations.join(spans, "station_id", "left_semi")
    locations = reporting_stations.select("station_id", "name", *COORDINATES)
    preview = readings.select(*READING_KEY, "value_converted")
    return preview.join(broadcast(locations.limit(limit)), "station_id").limit(limit)


def _ensure_ingestion_timestamp(readings: DataFrame) -> DataFrame:
    return (
        readings
        if "ingestion_timestamp" in readings.columns
        else stamp_ingestion(readings)
    )


def _load_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    if filesystem.exists(spark, table_path(data_dir, "country_names")):
        return read_table(spark, data_dir, "country_names")
    return area.default_country_names(spark)


def _compute_quality_metrics(
    value_counts: DataFrame, temperature_range: tuple[float, float]
) -> DataFrame:
    return value_counts.agg(
        count_rows(value_counts, temperature_outside(temperature_range)).alias(
            "temp_outliers"
        ),
        quality.pass_rate(value_counts).alias("pass_rate"),
    )


def _build_value_reports(value_counts: DataFrame) -> dict[str, DataFrame]:
    return {
        "element_counts": volume.element_counts(value_counts),
        "monthly_counts": volume.monthly_counts(value_counts),
        "temperature_stats": climate.temperature_stats(value_counts),
        "precipitation_stats": climate.precipitation_stats(value_counts),
        "temperature_histogram": climate.temperature_histogram(value_counts),
    }
