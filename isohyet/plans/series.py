"""Daily time series queries: features, event thresholds, labels and gridded precipitation."""

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs.labelling import label_archive, label_series, store_area_days
from isohyet.operators import events, features, nearest, rain_grid, station_days
from isohyet.operators.events import FLAGS, LabelRules
from isohyet.operators.features import WindowFrame
from isohyet.schemas import ANOMALY_FEATURES, DAY_KEY
from isohyet.session import create_small_dataframe
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.tables import read_rain_grid, read_station_days, read_table


def _select_daily_columns(
    spark: SparkSession, data_dir: str, columns: dict
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return read_station_days(spark, data_dir).select(*DAY_KEY, *aliased_columns)


def _label_with_exact_thresholds(days: DataFrame, rules: LabelRules) -> DataFrame:
    days = events.with_rain_sum(days, rules.frame)
    return events.label_days(days, events.exact_thresholds(days), rules)


def _write_labels(spark: SparkSession, data_dir: str, rules: LabelRules) -> DataFrame:
    days = read_station_days(spark, data_dir)
    return label_series(
        days, new_scratch_path(spark, "labels"), rules, with_features=False
    )


def pivot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the archive to one row per station-day, with coordinates, temperatures and precipitation."""
    days = station_days.pivot_elements(read_table(spark, data_dir, "observations"))
    return station_days.with_positions(days, read_table(spark, data_dir, "stations"))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize wide-format input to the station-day schema used to build features."""
    return station_days.to_station_days(read_table(spark, data_dir, "station_days"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month, day of year and season of each station-day."""
    return _select_daily_columns(spark, data_dir, features.calendar_features())


def rolling_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over the 7, 14 and 30 rows preceding each station-day."""
    return _select_daily_columns(
        spark, data_dir, features.rolling_features(WindowFrame.PRIOR_ROWS)
    )


def rolling_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics over the last 7, 14 and 30 rows, including the current row."""
    return _select_daily_columns(
        spark, data_dir, features.rolling_features(WindowFrame.INCLUSIVE_ROWS)
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag maximum temperature and precipitation by 1, 3 and 7 rows."""
    return _select_daily_columns(spark, data_dir, features.lag_features())


def rolling_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and lag features over calendar days to account for missing dates."""
    frame = WindowFrame.PRIOR_DAYS
    columns = features.rolling_features(frame) | features.lag_features(frame)
    return _select_daily_columns(spark, data_dir, columns)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 34 model features using windows that exclude the current day."""
    return features.feature_table(read_station_days(spark, data_dir))


def feature_table_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 34 model features using windows that include the current day."""
    return features.feature_table(
        read_station_days(spark, data_dir), WindowFrame.INCLUSIVE_ROWS
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature deviations from the means of the preceding 30 rows."""
    return feature_table(spark, data_dir).select(*DAY_KEY, *ANOMALY_FEATURES)


def thresholds_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four extreme event thresholds using exact percentiles."""
    thresholds = events.exact_thresholds(
        events.with_rain_sum(read_station_days(spark, data_dir))
    )
    schema = ", ".join(f"{name} double" for name in thresholds)
    return create_small_dataframe(spark, [list(thresholds.values())], schema)


def thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four extreme event thresholds using a quantile sketch."""
    return events.approximate_thresholds(
        events.with_rain_sum(read_station_days(spark, data_dir))
    )


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drought, flood, heat and cold flags for each station-day."""
    days = read_station_days(spark, data_dir)
    return _label_with_exact_thresholds(days, events.DROUGHT_FIRST).select(
        *DAY_KEY, *FLAGS
    )


def label_drought_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign event flags and one class label per station-day, with drought taking precedence."""
    return _write_labels(spark, data_dir, events.DROUGHT_FIRST)


def label_cold_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label station-days with cold taking precedence; precipitation sums include the current day."""
    return _write_labels(spark, data_dir, events.COLD_FIRST)


def label_lasting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label station-days using 30-calendar-day precipitation and heat or cold spells of 3+ days."""
    labelled_days = _label_with_exact_thresholds(
        read_station_days(spark, data_dir), events.LASTING_EVENTS
    )
    return labelled_days.select(*DAY_KEY, *FLAGS, "extreme_event")


def consecutive_day_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heatwaves and cold spells of at least three consecutive days."""
    days = read_station_days(spark, data_dir)
    thresholds = events.exact_thresholds(days, events.SPELL_EVENTS)
    return events.find_spells(events.extreme_days(days, thresholds))


def feature_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature table for the study area's archive."""
    return label_archive(spark, data_dir, new_scratch_path(spark, "labelled"))


def events_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the study area's drought, flood, heat and cold days by region and month."""
    days = store_area_days(spark, data_dir, new_scratch_path(spark, "area_days"))
    return events.events_by_region_month(
        _label_with_exact_thresholds(days, events.DROUGHT_FIRST)
    )


def grid_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grid cells in drought and in flood on each day."""
    return rain_grid.daily_rain_events(read_rain_grid(spark, data_dir))


def gauge_grid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gridded precipitation with each station's gauge and count the gaps it could fill."""
    days = read_station_days(spark, data_dir)
    return rain_grid.compare_with_gauges(days, read_rain_grid(spark, data_dir))


def nearest_gauge_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest reporting rain gauge and its distance for each grid cell and year."""
    grid = read_rain_grid(spark, data_dir)
    return nearest.find_nearest_gauges(grid, read_station_days(spark, data_dir))


def blend_gauge_and_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily series that use gridded precipitation for locations and days without gauge data."""
    days = read_station_days(spark, data_dir)
    return rain_grid.blend_with_gauges(days, read_rain_grid(spark, data_dir))
