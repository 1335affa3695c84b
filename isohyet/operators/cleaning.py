"""Row-level cleaning and filtering of readings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    current_timestamp,
    explode,
    lit,
    month,
    year,
)

from isohyet.functions.parsing import date_from_yyyymmdd, parse_eight_digits
from isohyet.functions.randomness import SEED
from isohyet.functions.readings import UNIT_DIVISORS, converted_value, passed_quality
from isohyet.operators.joins import join_stations


def with_parsed_date(observations: DataFrame, output_col: str = "date") -> DataFrame:
    """Parse ``date`` into ``output_col``, with null for invalid date strings.

    This runs on every reading, so the string is parsed to an integer only once. The ``explode``
    blocks predicate pushdown, which would duplicate the parsing expression in any date filter.
    """
    if dict(observations.dtypes)["date"] != "string":
        return observations.withColumn(output_col, col("date").cast("date"))
    df = observations.withColumn(output_col, parse_eight_digits(col("date")))
    return df.withColumn(
        output_col, explode(array(date_from_yyyymmdd(col(output_col))))
    )


def parse_dates(observations: DataFrame) -> DataFrame:
    """Parse the ``date`` string (null if invalid) and add ``year`` and ``month``."""
    parsed_df = with_parsed_date(observations)
    if {"year", "month"} <= set(parsed_df.columns):
        return parsed_df
    return parsed_df.withColumns({"year": year("date"), "month": month("date")})


def keep_valid_station_dates(observations: DataFrame) -> DataFrame:
    """Apply ``parse_dates`` and keep only rows with a station ID and a valid date."""
    return parse_dates(observations).filter(
        "station_id IS NOT NULL AND date IS NOT NULL"
    )


def convert_units(
    observations: DataFrame, divisors: Mapping[str, float] = UNIT_DIVISORS
) -> DataFrame:
    return observations.withColumn("value_converted", converted_value(divisors))


def flag_quality(observations: DataFrame) -> DataFrame:
    return observations.withColumn("quality_passed", passed_quality())


def clean_values(observations: DataFrame) -> DataFrame:
    """Convert units and add the quality flag, for callers that do not need parsed dates."""
    if {"value_converted", "quality_passed"} <= set(observations.columns):
        return observations
    return flag_quality(convert_units(observations))


def clean_readings(observations: DataFrame) -> DataFrame:
    """Parse dates, convert units and add the quality flag for downstream operators.

    This is idempotent and drops no rows.
    """
    return clean_values(parse_dates(observations))


def stamp_ingestion(
    readings: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add the ingestion timestamp and date. ``ingested_at`` defaults to the query start time."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    return readings.withColumns(
        {"ingestion_timestamp": timestamp, "ingestion_date": timestamp.cast("date")}
    )


def enrich(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Join the station columns unless already present. Unmatched readings get nulls."""
    if set(stations.columns) <= set(readings.columns):
        return readings
    return join_stations(readings, stations)


def keep_elements(readings: DataFrame, *elements: str) -> DataFrame:
    return readings.filter(col("element").isin(*elements))


def keep_years(readings: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Filter to an inclusive year range, with partition pruning on tables partitioned by year."""
    return readings.filter(col("year").between(start_year, end_year))


def keep_failed_quality(readings: DataFrame) -> DataFrame:
    return readings.filter(~col("quality_passed"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = SEED) -> DataFrame:
    """Sample rows with probability ``fraction``. Deterministic for the same files and seed."""
    return df.sample(fraction=fraction, seed=seed)


def preview_rows(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns (nulls last) for a deterministic preview."""
    return df.orderBy(*map(asc_nulls_last, df.columns)).limit(limit)
