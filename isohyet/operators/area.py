"""Filter stations and readings to an area and aggregate them by region and country.

Reports pre-aggregate readings to a few rows per station before joining the station table, so
high-volume stations cannot skew the join. Spark picks the join strategy from the input sizes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, zeroifnull

from isohyet.functions.geo import (
    STUDY_AREA,
    BoundingBox,
    country_code,
    in_bounding_box,
    region,
)
from isohyet.operators.coverage import date_range, span_days
from isohyet.operators.joins import join_stations
from isohyet.operators.tallies import count_rows, rank_rows, count_by_key, top_per_group
from isohyet.operators.volume import compute_reporting_totals
from isohyet.session import create_small_dataframe

# Fallback country names by code, for data directories without a country lookup table.
COUNTRY_NAMES = {
    "UG": "Uganda",
    "KE": "Kenya",
    "TZ": "Tanzania",
    "RW": "Rwanda",
    "BI": "Burundi",
    "ET": "Ethiopia",
    "SO": "Somalia",
    "SS": "South Sudan",
    "SD": "Sudan",
    "ER": "Eritrea",
    "ZA": "South Africa",
    "ZW": "Zimbabwe",
    "ZM": "Zambia",
    "MW": "Malawi",
    "MZ": "Mozambique",
    "NG": "Nigeria",
    "GH": "Ghana",
    "CI": "Ivory Coast",
    "SN": "Senegal",
    "EG": "Egypt",
    "MA": "Morocco",
    "DZ": "Algeria",
    "TN": "Tunisia",
    "LY": "Libya",
    "BW": "Botswana",
    "NA": "Namibia",
    "AO": "Angola",
    "MG": "Madagascar",
}


def default_country_names(spark: SparkSession) -> DataFrame:
    rows = list(COUNTRY_NAMES.items())
    return create_small_dataframe(
        spark, rows, "country_code string, country_name string"
    )


def area_stations(stations: DataFrame, bbox: BoundingBox = STUDY_AREA) -> DataFrame:
    """Filter stations to ``bbox`` and add ``country_code`` and ``region``."""
    return stations.filter(in_bounding_box(bbox)).withColumns(
        {"country_code": country_code(), "region": region()}
    )


def area_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter readings to the area's ``stations`` and add ``region`` and ``country_code``."""
    joined_df = join_stations(
        readings, stations.select("station_id", "region"), "inner"
    )
    return joined_df.withColumn("country_code", country_code())


def attach_region(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``region`` to all readings, leaving it null for stations outside the area."""
    return join_stations(readings, stations.select("station_id", "region"))


def attach_country_name(df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Insert ``country_name`` after ``country_code``, falling back to the code if it has no name."""
    insert_at = df.columns.index("country_code") + 1
    country_name = coalesce("country_name", "country_code").alias("country_name")
    joined_df = df.join(names_df, "country_code", "left")
    return joined_df.select(
        *df.columns[:insert_at], country_name, *df.columns[insert_at:]
    )


def count_stations_by(stations: DataFrame, key: str) -> DataFrame:
    """Count listed stations per region or country, including those with no readings."""
    return stations.groupBy(key).agg(count("*").alias("station_count"))


def count_observations_by(
    readings: DataFrame, stations: DataFrame, key: str
) -> DataFrame:
    """Count readings and reporting stations per region or country."""
    station_counts = count_by_key(readings, "station_id").join(
        stations.select("station_id", key), "station_id"
    )
    return compute_reporting_totals(station_counts, key)


def region_distribution(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count listed stations, reporting stations and readings per region."""
    joined_df = stations.join(
        count_by_key(readings, "station_id"), "station_id", "left"
    )
    return joined_df.groupBy("region").agg(
        count("*").alias("listed_stations"),
        count("row_count").alias("station_count"),
        count_rows(joined_df).alias("observation_count"),
    )


def top_countries_by_observations(
    readings: DataFrame, stations: DataFrame, names_df: DataFrame, limit: int = 15
) -> DataFrame:
    counts = attach_country_name(
        count_observations_by(readings, stations, "country_code"), names_df
    )
    return rank_rows(counts, "observation_count", "country_code", limit=limit)


def top_countries_by_stations(
    stations: DataFrame, names_df: DataFrame, limit: int = 15
) -> DataFrame:
    counts = attach_country_name(count_stations_by(stations, "country_code"), names_df)
    return rank_rows(counts, "station_count", "country_code", limit=limit)


def country_totals(spans: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate per-station spans into each country's listed stations, readings and date range."""
    joined_df = stations.join(spans, "station_id", "left")
    return joined_df.groupBy("country_code").agg(
        count("*").alias("listed_stations"),
        count_rows(joined_df).alias("observation_count"),
        *date_range(joined_df),
    )


def country_profiles(
    totals_df: DataFrame, names_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the ``country_totals`` rows for the countries with the most readings."""
    reporting_df = attach_country_name(
        totals_df.filter(col("observation_count") > 0), names_df
    )
    return rank_rows(reporting_df, "observation_count", "country_code", limit=limit)


def area_overview(totals_df: DataFrame) -> DataFrame:
    """Aggregate ``country_totals`` into a single summary row."""
    return totals_df.agg(
        zeroifnull(F.sum("observation_count")).alias("total_records"),
        zeroifnull(F.sum("listed_stations")).alias("listed_stations"),
        count_if(col("observation_count") > 0).alias("countries_with_data"),
        *date_range(totals_df),
    ).withColumn("span_days", span_days())


def top_elements_per_country(
    readings: DataFrame,
    stations: DataFrame,
    max_countries: int = 5,
    max_elements: int = 5,
) -> DataFrame:
    """Return the most frequent elements for each of the countries with the most readings."""
    station_counts = count_by_key(readings, "station_id", "element")
    counts = count_by_key(
        station_counts.join(stations, "station_id"), "country_code", "element"
    )
    top_countries = rank_rows(
        count_by_key(counts, "country_code"),
        "row_count",
        "country_code",
        limit=max_countries,
    )
    top_elements = top_per_group(
        counts, "country_code", "row_count", "element", limit=max_elements
    )
    return (
        top_countries.select(col("rank").alias("country_rank"), "country_code")
        .join(top_elements.withColumnRenamed("rank", "element_rank"), "country_code")
        .select("country_rank", "country_code", "element_rank", "element", "row_count")
    )
