"""Data quality checks for the archive: duplicates, nulls, quality flags and out-of-range values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    shiftright,
    struct,
    unix_date,
    zeroifnull,
)

from isohyet.functions.numeric import bit_mask, percentage
from isohyet.functions.readings import (
    AREA_TEMPERATURE_RANGE,
    GLOBAL_TEMPERATURE_RANGE,
    temperature_outside,
)
from isohyet.operators.cleaning import keep_failed_quality
from isohyet.operators.joins import join_stations
from isohyet.operators.shuffles import reduce_in_small_tasks
from isohyet.operators.tallies import (
    count_rows,
    rank_rows,
    compute_value_distribution,
    count_by_key,
)
from isohyet.schemas import READING_KEY

# Column name substrings that suggest personally identifiable information (PII).
SENSITIVE_WORDS = ("name", "email", "phone", "address", "ssn", "id", "person", "user")

READING_DETAILS = ("value", "mflag", "qflag", "sflag", "obs_time")


def quality_metrics(readings: DataFrame) -> DataFrame:
    """Return one row with the record count and five quality metrics, in one scan and one shuffle.

    ``duplicate_records`` counts surplus rows: a key that occurs three times adds two. Dates are
    tracked in bitmaps, so tasks keep one entry per station, element and 64-day span.
    """
    epoch_day = unix_date("date")
    spans = readings.groupBy(
        "station_id", "element", shiftright(epoch_day, 6).alias("span")
    ).agg(
        count("*").alias("row_count"),
        bit_or(bit_mask(zeroifnull(epoch_day))).alias("days"),
        count_if(temperature_outside(GLOBAL_TEMPERATURE_RANGE)).alias("out_of_range"),
        count_if(~col("quality_passed")).alias("failed"),
    )
    return spans.agg(
        count_rows(spans).alias("total_records"),
        count_rows(spans, col("station_id").isNull()).alias("null_station_ids"),
        count_rows(spans, col("span").isNull()).alias("null_dates"),
        zeroifnull(F.sum("out_of_range")).alias("temp_out_of_range"),
        zeroifnull(F.sum("failed")).alias("failed_quality_checks"),
        (count_rows(spans) - zeroifnull(F.sum(bit_count("days")))).alias(
            "duplicate_records"
        ),
    )


def duplicate_keys(readings: DataFrame) -> DataFrame:
    """Return the (station, date, element) keys that occur more than once."""
    return count_by_key(readings, *READING_KEY).filter(col("row_count") > 1)


def deduplicate(readings: DataFrame) -> DataFrame:
    """Keep the lowest reading (nulls last) per station, date and element, along with its flags."""
    candidates = readings.select(*READING_KEY, *READING_DETAILS)
    return reduce_in_small_tasks(candidates, READING_KEY, _keep_lowest_readings)


def _keep_lowest_readings(readings: DataFrame) -> DataFrame:
    candidate = struct(col("value").isNull().alias("unknown"), *READING_DETAILS)
    min_per_key = readings.groupBy(*READING_KEY).agg(F.min(candidate).alias("winner"))
    return min_per_key.select(
        *READING_KEY, *(f"winner.{name}" for name in READING_DETAILS)
    )


def temperature_outliers(
    readings: DataFrame,
    area_stations: DataFrame,
    global_range: tuple[float, float] = GLOBAL_TEMPERATURE_RANGE,
    area_range: tuple[float, float] = AREA_TEMPERATURE_RANGE,
) -> DataFrame:
    """Return temperatures outside the global range, or outside the area range at area stations."""
    outside_global = temperature_outside(global_range)
    outside_area = temperature_outside(area_range)
    candidates = readings.filter(outside_global | outside_area)
    area_lookup = area_stations.select("station_id", lit(True).alias("in_area"))
    return (
        join_stations(candidates, area_lookup)
        .select(
            *READING_KEY,
            col("value_converted").alias("temp_c"),
            "qflag",
            outside_global.alias("outside_global"),
            (outside_area & col("in_area").isNotNull()).alias("outside_area_range"),
        )
        .filter(col("outside_global") | col("outside_area_range"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's type, null count and whether its name suggests PII, in one scan."""
    return _describe_columns(df, df.dtypes, list(map(count, df.columns)))


def profile_enriched_columns(
    readings: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Compute ``column_profile`` for readings joined to stations, aggregating before the join."""
    station_attrs = stations.drop("station_id")
    readings = readings.drop(*station_attrs.columns)
    station_counts = readings.groupBy("station_id").agg(
        count("*").alias("row_count"),
        *(count(name).alias(f"{name}_count") for name in readings.columns),
    )
    joined = station_counts.join(stations, "station_id", how)
    non_null_counts = [zeroifnull(F.sum(f"{name}_count")) for name in readings.columns]
    non_null_counts += [
        count_rows(joined, col(name).isNotNull()) for name in station_attrs.columns
    ]
    return _describe_columns(
        joined, readings.dtypes + station_attrs.dtypes, non_null_counts
    )


def _describe_columns(
    df: DataFrame, dtypes: Sequence[tuple[str, str]], non_null_counts: Sequence[Column]
) -> DataFrame:
    """Build a column profile from (name, type) pairs and their non-null count expressions."""
    counts = df.agg(
        count_rows(df).alias("rows"), array(*non_null_counts).alias("filled")
    )
    name, data_type = (lit(list(values))[col("index")] for values in zip(*dtypes))
    null_count = col("rows") - col("filled")
    return counts.select("rows", posexplode("filled").alias("index", "filled")).select(
        name.alias("column_name"),
        data_type.alias("data_type"),
        null_count.alias("null_count"),
        zeroifnull(percentage(null_count, col("rows"))).alias("null_percentage"),
        lower(name).rlike("|".join(SENSITIVE_WORDS)).alias("sensitive_name"),
    )


def compute_pass_rates(readings: DataFrame) -> DataFrame:
    """Return the count and percentage of readings that passed and failed the source's check."""
    return compute_value_distribution(readings, "quality_passed")


def pass_rate(readings: DataFrame) -> Column:
    """Return an aggregate expression for the percentage of readings that passed, or 0 if empty."""
    passed_count = count_rows(readings, col("quality_passed"))
    return zeroifnull(percentage(passed_count, count_rows(readings)))


def get_top_failures(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent (element, quality flag) pairs among failed readings."""
    failure_counts = count_by_key(keep_failed_quality(readings), "element", "qflag")
    return rank_rows(failure_counts, "row_count", "element", "qflag", limit=limit)
