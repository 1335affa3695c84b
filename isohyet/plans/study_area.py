"""Queries on the study area's stations, readings, regions, countries and climate."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.geo import STUDY_AREA, country_code, in_bounding_box, region
from isohyet.jobs.profile import profile_area
from isohyet.operators import area, climate
from isohyet.operators.cleaning import keep_elements
from isohyet.operators.coverage import station_spans
from isohyet.plans import inputs
from isohyet.schemas import COORDINATES, READING_KEY
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.tables import read_table


def _load_readings_and_area_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.readings(spark, data_dir), inputs.read_study_stations(spark, data_dir)


def _load_values_and_area_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.values(spark, data_dir), inputs.read_study_stations(spark, data_dir)


def _filter_element_in_area(
    element: str, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    return area.area_readings(keep_elements(readings, element), stations)


def _compute_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, stations = _load_readings_and_area_stations(spark, data_dir)
    return area.country_totals(station_spans(readings), stations)


def _read_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_names")


def filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stations table to the study area's bounding box."""
    return read_table(spark, data_dir, "stations").filter(in_bounding_box(STUDY_AREA))


def derive_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each station's country code."""
    stations = read_table(spark, data_dir, "stations")
    return stations.select("station_id", country_code().alias("country_code"))


def attach_country_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each station's country name, falling back to the country code."""
    return area.attach_country_name(
        derive_country_code(spark, data_dir), _read_country_names(spark, data_dir)
    )


def classify_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station a region based only on its coordinates."""
    stations = read_table(spark, data_dir, "stations")
    return stations.select("station_id", *COORDINATES, region().alias("region"))


def area_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in the study area with their country and region."""
    columns = (
        "station_id",
        "name",
        *COORDINATES,
        "elevation",
        "country_code",
        "region",
    )
    stations = inputs.read_study_stations(spark, data_dir).select(*columns)
    return area.attach_country_name(stations, _read_country_names(spark, data_dir))


def observations_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the study area with their country and region."""
    readings = area.area_readings(*_load_readings_and_area_stations(spark, data_dir))
    return readings.select(
        *READING_KEY, "value_converted", "qflag", "country_code", "region"
    )


def attach_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with their region, which is null outside the study area."""
    readings = area.attach_region(*_load_readings_and_area_stations(spark, data_dir))
    return readings.select(*READING_KEY, "value_converted", "region")


def area_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the study area's readings, listed stations, reporting countries and date range."""
    return area.area_overview(_compute_country_totals(spark, data_dir))


def stations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed stations per region."""
    return area.count_stations_by(inputs.read_study_stations(spark, data_dir), "region")


def observations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and reporting stations per region."""
    return area.count_observations_by(
        *_load_values_and_area_stations(spark, data_dir), "region"
    )


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed stations, reporting stations and readings per region."""
    return area.region_distribution(*_load_values_and_area_stations(spark, data_dir))


def precipitation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and mean of daily precipitation in the study area."""
    return climate.precipitation_stats(
        _filter_element_in_area(
            "PRCP", *_load_values_and_area_stations(spark, data_dir)
        )
    )


def tmax_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily maximum temperature by region."""
    return climate.tmax_by(
        _filter_element_in_area(
            "TMAX", *_load_values_and_area_stations(spark, data_dir)
        ),
        "region",
    )


def tmax_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean of daily maximum temperature in the study area."""
    return climate.tmax_trend(
        _filter_element_in_area(
            "TMAX", *_load_readings_and_area_stations(spark, data_dir)
        )
    )


def sampled_temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the study area's temperature distributions from a 10% sample."""
    return climate.sampled_temperature_histogram(
        *_load_values_and_area_stations(spark, data_dir)
    )


def top_countries_by_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries in the study area by number of readings."""
    readings, stations = _load_values_and_area_stations(spark, data_dir)
    return area.top_countries_by_observations(
        readings, stations, _read_country_names(spark, data_dir)
    )


def top_countries_by_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries in the study area by number of listed stations."""
    stations = inputs.read_study_stations(spark, data_dir)
    return area.top_countries_by_stations(
        stations, _read_country_names(spark, data_dir)
    )


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stations, readings and date ranges for the five countries with the most readings."""
    return area.country_profiles(
        _compute_country_totals(spark, data_dir), _read_country_names(spark, data_dir)
    )


def top_elements_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent elements in each of the five countries with the most readings."""
    return area.top_elements_per_country(
        *_load_values_and_area_stations(spark, data_dir)
    )


def area_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports on the study area and return its summary metrics."""
    return profile_area(spark, data_dir, new_scratch_path(spark, "area_profile"))
