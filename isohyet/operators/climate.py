"""Temperature and precipitation statistics and histograms over raw or pre-aggregated readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    rand,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from isohyet.functions.dates import month_start
from isohyet.functions.numeric import round_float_noise
from isohyet.functions.randomness import SEED
from isohyet.functions.readings import TEMPERATURE_ELEMENTS
from isohyet.operators.cleaning import keep_elements
from isohyet.operators.joins import join_stations
from isohyet.operators.tallies import count_rows, mean_of, count_by_key
from isohyet.schemas import MONTH_KEY

HISTOGRAM_ELEMENTS = ("TMAX", "TMIN")
HISTOGRAM_BINS = 50
TENTHS = 10.0


def temperature_stats(readings: DataFrame) -> DataFrame:
    """Compute min, max, mean and sample stddev per temperature element from its value counts."""
    counts = count_by_key(
        keep_elements(readings, *TEMPERATURE_ELEMENTS), "element", "value_converted"
    )
    value = col("value_converted")
    row_count = col("row_count")
    non_null_count = F.sum(when(value.isNotNull(), row_count))
    window = Window.partitionBy("element")
    deviations = counts.withColumn(
        "deviation",
        value - F.sum(value * row_count).over(window) / non_null_count.over(window),
    )
    variance = try_divide(F.sum(F.pow("deviation", 2) * row_count), non_null_count - 1)
    return deviations.groupBy("element").agg(
        F.min(value).alias("min_temp_c"),
        F.max(value).alias("max_temp_c"),
        mean_of(counts, "value_converted").alias("avg_temp_c"),
        sqrt(variance).alias("stddev_temp_c"),
        count_rows(counts).alias("record_count"),
    )


def precipitation_stats(readings: DataFrame) -> DataFrame:
    return keep_elements(readings, "PRCP").agg(
        F.min("value_converted").alias("min_mm"),
        F.max("value_converted").alias("max_mm"),
        mean_of(readings, "value_converted").alias("avg_mm"),
        count_rows(readings).alias("record_count"),
    )


def tmax_by(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the mean, min and max of daily maximum temperature, grouped by ``keys``."""
    return (
        keep_elements(readings, "TMAX")
        .groupBy(*keys)
        .agg(
            mean_of(readings, "value_converted").alias("avg_temp"),
            F.min("value_converted").alias("min_temp"),
            F.max("value_converted").alias("max_temp"),
        )
    )


def tmax_trend(readings: DataFrame) -> DataFrame:
    """Compute the monthly mean of daily maximum temperature."""
    monthly_df = tmax_by(readings, *MONTH_KEY).filter(col("year").isNotNull())
    return monthly_df.select(*MONTH_KEY, month_start().alias("month_start"), "avg_temp")


def temperature_histogram(readings: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build equal-width TMAX and TMIN histograms over each element's range, with its mean."""
    counts = count_by_key(_filter_temperatures(readings), "element", "value")
    row_count = col("row_count")
    histogram = _aggregate_by_bin(
        counts, bins, row_count=row_count, total=col("value") / TENTHS * row_count
    )
    window = Window.partitionBy("element")
    mean = F.sum("total").over(window) / F.sum("row_count").over(window)
    return histogram.withColumn("mean_temp", mean).drop("total")


def sampled_temperature_histogram(
    readings: DataFrame,
    area_stations: DataFrame,
    fraction: float = 0.1,
    seed: int = SEED,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Estimate an area's histograms from a random sample, with bins spanning all its readings.

    Sampling happens in the scan stage, before any shuffle, so task retries select the same rows.
    """
    flagged_df = _filter_temperatures(readings).select(
        "station_id", "element", "value", (rand(seed) < fraction).alias("sampled")
    )
    counts = (
        join_stations(flagged_df, area_stations.select("station_id"), "left_semi")
        .groupBy("element", "value")
        .agg(count_if("sampled").alias("sample_count"))
    )
    estimate = F.round(col("sample_count") / fraction).cast("long")
    histogram = _aggregate_by_bin(counts, bins, sample_count=col("sample_count"))
    return histogram.withColumn("estimated_count", estimate).drop("bin_high")


def _filter_temperatures(readings: DataFrame) -> DataFrame:
    return keep_elements(readings, *HISTOGRAM_ELEMENTS).filter(col("value").isNotNull())


def _aggregate_by_bin(
    value_counts: DataFrame, bins: int, **metrics: Column
) -> DataFrame:
    """Sum ``metrics`` per element and bin, given one row per distinct value.

    Binning uses integer tenths, so rounding errors cannot move a reading across a bin edge. The
    last bin includes the maximum value, and empty bins are zero-filled.
    """
    window = Window.partitionBy("element")
    value = col("value").cast("long")
    low, span = col("low"), col("span")
    bounds_df = value_counts.withColumn("low", F.min(value).over(window)).withColumn(
        "span", F.max(value).over(window) - low
    )
    bin_index = call_function("div", (value - low) * bins, greatest(span, lit(1)))
    binned_df = bounds_df.groupBy(
        "element",
        "low",
        "span",
        least(bin_index + 1, lit(bins)).cast("int").alias("bin"),
    ).agg(
        struct(*(F.sum(metric).alias(name) for name, metric in metrics.items())).alias(
            "sums"
        )
    )
    by_element = binned_df.groupBy("element", "low", "span").agg(
        map_from_entries(collect_list(struct("bin", "sums"))).alias("sums")
    )

    def get_bin_edge(edge_index: Column) -> Column:
        return round_float_noise((low + edge_index * span / bins) / TENTHS)

    sums = try_element_at("sums", col("bin"))
    return by_element.withColumn("bin", explode(sequence(lit(1), lit(bins)))).select(
        "element",
        "bin",
        get_bin_edge(col("bin") - 1).alias("bin_low"),
        get_bin_edge(col("bin")).alias("bin_high"),
        *(zeroifnull(sums[name]).alias(name) for name in metrics),
    )
