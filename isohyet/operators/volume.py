"""Volume metrics for readings by element, month and state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    median,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from isohyet.functions.dates import month_start
from isohyet.operators.running import with_running_rank, with_range_buckets
from isohyet.operators.tallies import rank_rows, count_by_key
from isohyet.schemas import MONTH_KEY

SUMMARY_KEY = ("element", *MONTH_KEY)
STATION_MONTH_KEY = (*SUMMARY_KEY, "station_id")
_SUM_COLUMNS = ("observation_count", "value_count", "value_sum", "quality_passed_count")

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def aggregate_station_months(readings: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per element, month and station."""
    return readings.groupBy(*STATION_MONTH_KEY).agg(
        count("*").alias("observation_count"),
        count("value_converted").alias("value_count"),
        F.sum("value_converted").alias("value_sum"),
        F.min("value_converted").alias("min_value"),
        F.max("value_converted").alias("max_value"),
        count_if("quality_passed").alias("quality_passed_count"),
    )


def merge_monthly_aggregates(partials: DataFrame, station_count: Column) -> DataFrame:
    """Merge partial aggregates per element and month. Each row adds ``station_count`` stations."""
    return partials.groupBy(*SUMMARY_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.sum(station_count.cast("long")).alias("unique_stations"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def finalize_monthly_summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        *SUMMARY_KEY,
        "observation_count",
        "unique_stations",
        try_divide("value_sum", "value_count").alias("avg_value"),
        "min_value",
        "max_value",
        "quality_passed_count",
    )


def monthly_summary(readings: DataFrame) -> DataFrame:
    """Compute reading, station and quality-pass counts and value statistics per element and month."""
    partials = aggregate_station_months(readings)
    return finalize_monthly_summary(
        merge_monthly_aggregates(partials, col("station_id").isNotNull())
    )


def estimate_monthly_stations(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations per element and month, shuffling only sketches.

    IDs are hashed because the HLL sketch ignores empty strings. Each sketch is unioned with itself
    so that the estimate uses only its registers and is independent of row order and duplicates.
    """
    station_hash = when(col("station_id").isNotNull(), xxhash64("station_id"))
    sketches = readings.groupBy(*SUMMARY_KEY).agg(
        count("*").alias("observation_count"),
        hll_sketch_agg(station_hash, SKETCH_BITS).alias("sketch"),
    )
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return sketches.withColumn("approx_stations", estimate).drop("sketch")


def element_counts(readings: DataFrame) -> DataFrame:
    """Rank elements by descending reading count.

    Malformed lines can inflate element cardinality, so ranking is distributed across tasks.
    """
    sort_order = [desc("row_count"), asc_nulls_first("element")]
    counts = with_running_rank(
        with_range_buckets(count_by_key(readings, "element"), sort_order),
        [],
        sort_order,
    )
    return counts.select(col("rank").cast("int"), "element", "row_count")


def monthly_counts(readings: DataFrame) -> DataFrame:
    """Count readings per month. Readings without a date are grouped under a null month."""
    return count_by_key(readings, *MONTH_KEY).select(
        *MONTH_KEY, month_start().alias("month_start"), "row_count"
    )


def monthly_volume_stats(readings: DataFrame) -> DataFrame:
    """Return the count of months with readings, their mean and median volume, and the earliest peak."""
    months = monthly_counts(readings).filter(col("year").isNotNull())
    peak_sort_key = struct(-col("row_count"), "month_start")
    return months.agg(
        count("*").alias("month_count"),
        avg("row_count").alias("avg_rows"),
        median("row_count").alias("median_rows"),
        min_by("month_start", peak_sort_key).alias("peak_month"),
        F.max("row_count").alias("peak_rows"),
    )


def compute_reporting_totals(counts_by_station: DataFrame, key: str) -> DataFrame:
    """Count readings and reporting stations per ``key``. The input must have one row per station."""
    return counts_by_station.groupBy(key).agg(
        F.sum("row_count").alias("observation_count"),
        count("station_id").alias("station_count"),
    )


def top_states(readings: DataFrame, stations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top states by reading count. Unmatched stations are grouped under a null state."""
    states = stations.select("station_id", "state")
    counts_by_station = count_by_key(readings, "station_id").join(
        states, "station_id", "left"
    )
    return rank_rows(
        compute_reporting_totals(counts_by_station, "state"),
        "observation_count",
        "state",
        limit=limit,
    )
