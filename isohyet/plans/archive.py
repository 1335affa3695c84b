"""Queries that clean, validate and profile the full archive of readings."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.functions.randomness import SEED
from isohyet.functions.readings import TEMPERATURE_ELEMENTS
from isohyet.jobs.profile import profile_archive
from isohyet.operators import cleaning, climate, coverage, quality, volume
from isohyet.plans import inputs
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.parquet import write_table
from isohyet.sources.tables import read_table


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's date (null if invalid) and add its year and month."""
    return cleaning.parse_dates(read_table(spark, data_dir, "observations"))


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert reading values to degrees Celsius or millimetres."""
    return cleaning.convert_units(read_table(spark, data_dir, "observations"))


def flag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading passed the source's quality check."""
    return cleaning.flag_quality(read_table(spark, data_dir, "observations"))


def stamp_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add this run's ingestion timestamp and date to each reading."""
    return cleaning.stamp_ingestion(read_table(spark, data_dir, "observations"))


def filter_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the temperature readings."""
    return cleaning.keep_elements(
        inputs.readings(spark, data_dir), *TEMPERATURE_ELEMENTS
    )


def filter_failed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that failed the source's quality check."""
    return cleaning.keep_failed_quality(inputs.readings(spark, data_dir))


def sample_rows(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the raw readings."""
    return cleaning.sample_rows(
        read_table(spark, data_dir, "observations"), fraction, seed
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw readings, sorted by all columns."""
    return cleaning.preview_rows(read_table(spark, data_dir, "observations"))


def enrich_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all cleaned readings with station metadata."""
    stations = read_table(spark, data_dir, "stations")
    return cleaning.enrich(inputs.readings(spark, data_dir), stations)


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total records and each type of data quality issue."""
    return quality.quality_metrics(inputs.readings(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (station, date, element) keys that occur more than once."""
    return quality.duplicate_keys(inputs.readings(spark, data_dir))


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station, date and element, keeping the lowest value."""
    return quality.deduplicate(inputs.readings(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperatures outside the plausible global or study area range."""
    study_stations = inputs.read_study_stations(spark, data_dir)
    return quality.temperature_outliers(
        inputs.readings(spark, data_dir), study_stations
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the enriched table's columns: data types, nulls and potentially sensitive names."""
    readings = cleaning.stamp_ingestion(inputs.readings(spark, data_dir))
    return quality.profile_enriched_columns(
        readings, read_table(spark, data_dir, "stations")
    )


def quality_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts and percentages for the source's quality check."""
    return quality.compute_pass_rates(inputs.values(spark, data_dir))


def top_quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent (element, quality flag) pairs among failed readings."""
    return quality.get_top_failures(inputs.values(spark, data_dir))


def monthly_element_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reading, station and quality-pass counts and value statistics per element and month."""
    summary = volume.monthly_summary(inputs.readings(spark, data_dir))
    return write_table(summary, new_scratch_path(spark, "monthly_summary"))


def monthly_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and estimate distinct stations per element and month."""
    return volume.estimate_monthly_stations(inputs.readings(spark, data_dir))


def element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank elements by descending reading count."""
    return volume.element_counts(inputs.values(spark, data_dir))


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per month."""
    return volume.monthly_counts(inputs.readings(spark, data_dir))


def monthly_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and peak monthly volume."""
    return volume.monthly_volume_stats(inputs.readings(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 states by reading count."""
    stations = read_table(spark, data_dir, "stations")
    return volume.top_states(inputs.values(spark, data_dir), stations)


def volume_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, station count and overall date range."""
    return coverage.volume_overview(
        coverage.station_spans(inputs.readings(spark, data_dir))
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of days with readings within each station's own date range."""
    return coverage.station_coverage(inputs.readings(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum station coverage."""
    return coverage.coverage_summary(station_coverage(spark, data_dir))


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each station's time series."""
    return coverage.station_gaps(inputs.readings(spark, data_dir))


def temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean and standard deviation of each temperature element."""
    return climate.temperature_stats(inputs.values(spark, data_dir))


def tmax_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily maximum temperature by calendar month."""
    return climate.tmax_by(inputs.readings(spark, data_dir), "month")


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 50-bin histograms of daily maximum and minimum temperature."""
    return climate.temperature_histogram(inputs.values(spark, data_dir))


def archive_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all archive profiling reports and return the summary metrics."""
    return profile_archive(spark, data_dir, new_scratch_path(spark, "archive_profile"))
