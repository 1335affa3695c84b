"""Pivot long-format readings into daily series with one row per station and date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from isohyet.functions.numeric import nan_to_null
from isohyet.operators.cleaning import convert_units, keep_valid_station_dates
from isohyet.schemas import COORDINATES, DAY_KEY, MEASURES


def pivot_elements(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Pivot to ``tmax``, ``tmin`` and ``prcp`` for each station and valid date with any reading.

    Taking the minimum makes the result independent of row order and duplicates, and lets re-sent
    readings be aggregated before the shuffle. ``extra_cols`` are aggregated the same way.
    """
    valid_readings = keep_valid_station_dates(readings)
    if "value_converted" not in valid_readings.columns:
        valid_readings = convert_units(valid_readings)
    measure_aggs = [
        F.min(when(col("element") == measure.upper(), col("value_converted"))).alias(
            measure
        )
        for measure in MEASURES
    ]
    extra_aggs = [F.min(name).alias(name) for name in extra_cols]
    return valid_readings.groupBy(*DAY_KEY).agg(*extra_aggs, *measure_aggs)


def with_positions(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Join coordinates from ``stations`` onto station-days, with nulls for unmatched stations."""
    coordinates = stations.select("station_id", *COORDINATES)
    joined = station_days.select(*DAY_KEY, *MEASURES).join(
        coordinates, "station_id", "left"
    )
    return joined.select(*DAY_KEY, *COORDINATES, *MEASURES)


def with_station_id(df: DataFrame) -> DataFrame:
    """Rename ``station`` to ``station_id`` unless that column already exists."""
    if "station_id" in df.columns:
        return df
    return df.withColumnRenamed("station", "station_id")


def to_station_days(df: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Normalize long or wide input to the standard wide format: one row per station and valid date.

    NaN is treated as null, and multiple values for a day resolve to the minimum. The ID column may
    be ``station`` or ``station_id``, and wide-format measure names may be uppercase. Coordinates
    come from ``stations`` if provided, otherwise from ``df``.
    """
    df = with_station_id(df)
    extra_cols = COORDINATES if stations is None else ()
    if "element" in df.columns:
        station_days = pivot_elements(df, *extra_cols)
    else:
        valid_readings = keep_valid_station_dates(df).withColumnsRenamed(
            {name.upper(): name for name in MEASURES}
        )
        min_aggs = (
            F.min(nan_to_null(name)).alias(name) for name in (*extra_cols, *MEASURES)
        )
        station_days = valid_readings.groupBy(*DAY_KEY).agg(*min_aggs)
    if stations is not None:
        station_days = with_positions(station_days, stations)
    numeric_cols = [nan_to_null(name).alias(name) for name in (*COORDINATES, *MEASURES)]
    return station_days.select("station_id", col("date").cast("date"), *numeric_cols)
