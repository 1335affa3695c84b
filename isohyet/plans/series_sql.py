"""DuckDB SQL equivalents of the queries in ``series``."""

from isohyet.plans.inputs_sql import IN_AREA, READINGS, REGION, nan_to_null

_PRIOR_ROWS = "ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING"
_INCLUSIVE_ROWS = "ROWS BETWEEN {n} - 1 PRECEDING AND CURRENT ROW"
_PRIOR_DAYS = "RANGE BETWEEN INTERVAL {n} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING"
_EXACT_DAY = "RANGE BETWEEN INTERVAL {n} DAY PRECEDING AND INTERVAL {n} DAY PRECEDING"
_FLAGS = "is_drought, is_flood, is_heatwave, is_cold_spell"
_DROUGHT_FIRST_LABEL = """CASE 1 WHEN is_drought THEN 1 WHEN is_flood THEN 2
                           WHEN is_heatwave THEN 3 WHEN is_cold_spell THEN 4 ELSE 0 END"""
_CALENDAR = """month(date)::INT AS month, dayofyear(date)::INT AS day_of_year,
  [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(date)] AS season"""


def _over(frame: str = "", length: int = 0) -> str:
    return f"OVER (PARTITION BY station_id ORDER BY date {frame.format(n=length)})"


def _rolling_features(frame: str) -> str:
    return ", ".join(
        f"""round(avg(tmax) {_over(frame, n)}, 6) AS tmax_rolling_{n}d_mean,
        max(tmax) {_over(frame, n)} AS tmax_rolling_{n}d_max,
        round(avg(tmin) {_over(frame, n)}, 6) AS tmin_rolling_{n}d_mean,
        min(tmin) {_over(frame, n)} AS tmin_rolling_{n}d_min,
        round(sum(prcp) {_over(frame, n)}, 6) AS prcp_rolling_{n}d_sum,
        round(avg(prcp) {_over(frame, n)}, 6) AS prcp_rolling_{n}d_mean"""
        for n in (7, 14, 30)
    )


_LAGGED = [(name, lag) for lag in (1, 3, 7) for name in ("tmax", "prcp")]
_ROW_LAGS = ", ".join(
    f"lag({name}, {lag}) {_over()} AS {name}_lag_{lag}d" for name, lag in _LAGGED
)
_DAY_LAGS = ", ".join(
    f"max({name}) {_over(_EXACT_DAY, lag)} AS {name}_lag_{lag}d"
    for name, lag in _LAGGED
)


def pivot_readings(readings: str) -> str:
    return f"""
    SELECT station_id, date, min(value) FILTER (element = 'TMAX') / 10 AS tmax,
      min(value) FILTER (element = 'TMIN') / 10 AS tmin,
      min(value) FILTER (element = 'PRCP') / 10 AS prcp
    FROM {readings} WHERE station_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL"""


def station_days(readings: str) -> str:
    return f"""
    SELECT station_id, date, latitude, longitude, tmax, tmin, prcp
    FROM ({pivot_readings(readings)}) LEFT JOIN stations USING (station_id)"""


def _replace_nan_with_null(days_query: str) -> str:
    numeric_columns = ("latitude", "longitude", "tmax", "tmin", "prcp")
    select_list = ", ".join(
        f"{nan_to_null(name)} AS {name}" for name in numeric_columns
    )
    return f"SELECT station_id, date, {select_list} FROM ({days_query})"


def features(days_query: str, frame: str = _PRIOR_ROWS) -> str:
    return f"""
    SELECT *, {_rolling_features(frame)}, {_ROW_LAGS},
      round(tmax - avg(tmax) {_over(frame, 30)}, 6) AS tmax_anomaly,
      round(tmin - avg(tmin) {_over(frame, 30)}, 6) AS tmin_anomaly, {_CALENDAR}
    FROM ({_replace_nan_with_null(days_query)})"""


def _thresholds(features_query: str) -> str:
    return f"""
    SELECT round(quantile_cont(prcp_rolling_30d_sum, 0.10), 6) AS drought_threshold,
      round(quantile_cont(prcp, 0.95), 6) AS flood_threshold,
      round(quantile_cont(tmax, 0.95), 6) AS heat_threshold,
      round(quantile_cont(tmin, 0.05), 6) AS cold_threshold
    FROM ({features_query})"""


def _with_event_flags(features_query: str) -> str:
    return f"""
    WITH days AS ({features_query}), limits AS ({_thresholds("FROM days")})
    SELECT *, (prcp_rolling_30d_sum < (SELECT drought_threshold FROM limits))::INT AS is_drought,
      (prcp > (SELECT flood_threshold FROM limits))::INT AS is_flood,
      (tmax > (SELECT heat_threshold FROM limits))::INT AS is_heatwave,
      (tmin < (SELECT cold_threshold FROM limits))::INT AS is_cold_spell
    FROM days"""


PIVOT_ELEMENTS = station_days(READINGS)

STANDARDIZE_COLUMNS = _replace_nan_with_null("FROM station_days")

_DAYS = f"({STANDARDIZE_COLUMNS})"

CALENDAR_FEATURES = f"SELECT station_id, date, {_CALENDAR} FROM station_days"

ROLLING_PRIOR = (
    f"SELECT station_id, date, {_rolling_features(_PRIOR_ROWS)} FROM {_DAYS}"
)

ROLLING_INCLUSIVE = (
    f"SELECT station_id, date, {_rolling_features(_INCLUSIVE_ROWS)} FROM {_DAYS}"
)

LAG_FEATURES = f"SELECT station_id, date, {_ROW_LAGS} FROM {_DAYS}"

ROLLING_CALENDAR_DAYS = f"""
SELECT station_id, date, {_rolling_features(_PRIOR_DAYS)}, {_DAY_LAGS} FROM {_DAYS}"""

FEATURE_TABLE = features("FROM station_days")

FEATURE_TABLE_INCLUSIVE = features("FROM station_days", _INCLUSIVE_ROWS)

TEMPERATURE_ANOMALIES = f"""
SELECT station_id, date, tmax_anomaly, tmin_anomaly FROM ({FEATURE_TABLE})"""

THRESHOLDS_EXACT = _thresholds(FEATURE_TABLE)

EVENT_FLAGS = (
    f"SELECT station_id, date, {_FLAGS} FROM ({_with_event_flags(FEATURE_TABLE)})"
)

LABEL_DROUGHT_FIRST = (
    f"SELECT *, {_DROUGHT_FIRST_LABEL} AS extreme_event FROM ({EVENT_FLAGS})"
)

LABEL_COLD_FIRST = f"""
SELECT *, greatest(is_drought, 2 * is_flood, 3 * is_heatwave, 4 * is_cold_spell) AS extreme_event
FROM (SELECT station_id, date, coalesce(COLUMNS('^is_'), 0)
      FROM ({_with_event_flags(FEATURE_TABLE_INCLUSIVE)}))"""

CONSECUTIVE_DAY_SPELLS = f"""
WITH flagged AS ({_with_event_flags(FEATURE_TABLE)}),
extremes AS (
  SELECT station_id, 'Heatwave' AS event, date, tmax AS value FROM flagged WHERE is_heatwave = 1
  UNION ALL
  SELECT station_id, 'Cold', date, tmin FROM flagged WHERE is_cold_spell = 1),
runs AS (
  SELECT *, date - (row_number() OVER (PARTITION BY station_id, event ORDER BY date))::INT AS run
  FROM extremes)
SELECT station_id, event, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
  CASE event WHEN 'Heatwave' THEN max(value) ELSE min(value) END AS peak_value
FROM runs GROUP BY station_id, event, run HAVING count(*) >= 3"""

_CALENDAR_RAIN = f"""
SELECT *, round(sum(prcp) {_over(_PRIOR_DAYS, 30)}, 6) AS prcp_rolling_30d_sum FROM {_DAYS}"""

_IN_SPELL = """(
  SELECT count(*)::INT FROM spells s
  WHERE s.station_id = d.station_id AND event = '{}' AND d.date BETWEEN start_date AND end_date)"""

LABEL_LASTING_EVENTS = f"""
WITH spells AS ({CONSECUTIVE_DAY_SPELLS})
SELECT *, {_DROUGHT_FIRST_LABEL} AS extreme_event FROM (
  SELECT station_id, date, is_drought, is_flood,
    is_heatwave * {_IN_SPELL.format("Heatwave")} AS is_heatwave,
    is_cold_spell * {_IN_SPELL.format("Cold")} AS is_cold_spell
  FROM ({_with_event_flags(_CALENDAR_RAIN)}) d)"""

_AREA_FEATURES = features(f"FROM ({PIVOT_ELEMENTS}) WHERE {IN_AREA}")

FEATURE_LABEL_JOB = f"""
SELECT *, {_DROUGHT_FIRST_LABEL} AS extreme_event FROM ({_with_event_flags(_AREA_FEATURES)})"""

EVENTS_BY_REGION_MONTH = f"""
SELECT {REGION} AS region, year(date)::INT AS year, month,
  count(DISTINCT station_id) AS station_count, count(*) AS day_count,
  count(*) FILTER (extreme_event = 0) AS normal_days,
  count(*) FILTER (extreme_event = 1) AS drought_days,
  count(*) FILTER (extreme_event = 2) AS flood_days,
  count(*) FILTER (extreme_event = 3) AS heatwave_days,
  count(*) FILTER (extreme_event = 4) AS cold_days
FROM ({FEATURE_LABEL_JOB}) GROUP BY ALL"""

CLEANED_GRID = """
SELECT date, latitude, longitude,
  CASE WHEN NOT isnan(precipitation_mm) AND precipitation_mm >= 0
       THEN precipitation_mm END AS precipitation_mm
FROM rain_grid"""

GRID_RAIN_EVENTS = f"""
WITH sums AS (
  SELECT date, precipitation_mm AS rain, round(sum(precipitation_mm) OVER (
    PARTITION BY latitude, longitude ORDER BY date {_PRIOR_ROWS.format(n=30)}), 6) AS rain_sum
  FROM ({CLEANED_GRID}))
SELECT date, count(*) AS cells, count(rain) AS known_cells,
  count(*) FILTER (rain_sum < (SELECT round(quantile_cont(rain_sum, 0.1), 6) FROM sums))
    AS drought_cells,
  count(*) FILTER (rain > (SELECT round(quantile_cont(rain, 0.95), 6) FROM sums)) AS flood_cells
FROM sums GROUP BY date"""

_CELL = f"""floor(round(10000 * {nan_to_null("latitude")}) / 500) AS cell_row,
  floor(round(10000 * {nan_to_null("longitude")}) / 500) AS cell_column"""

GAUGE_GRID_COMPARISON = f"""
SELECT station_id, count(prcp + rain) AS paired_days,
  count(rain) FILTER (prcp IS NULL) AS fillable_days,
  avg(prcp) FILTER (rain IS NOT NULL) AS gauge_mean_mm,
  avg(rain) FILTER (prcp IS NOT NULL) AS grid_mean_mm, avg(abs(prcp - rain)) AS mean_abs_diff_mm
FROM (SELECT *, {_CELL} FROM {_DAYS})
LEFT JOIN (SELECT date, precipitation_mm AS rain, {_CELL} FROM ({CLEANED_GRID}))
  USING (date, cell_row, cell_column)
GROUP BY station_id"""

# Detect NaN by casting to text, because DuckDB relies on Parquet statistics, which omit NaN.
_HAS_VALID_COORDINATES = """latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND (latitude + longitude)::TEXT NOT LIKE '%nan'"""

NEAREST_GAUGE_PER_CELL = f"""
WITH cells AS (
  SELECT DISTINCT year(date)::INT AS year, latitude, longitude FROM rain_grid WHERE {_HAS_VALID_COORDINATES}),
gauges AS (
  SELECT DISTINCT year(date)::INT AS year, station_id, latitude AS north, longitude AS east
  FROM station_days WHERE {_HAS_VALID_COORDINATES} AND prcp::TEXT NOT LIKE '%nan')
SELECT year, latitude, longitude, station_id,
  2 * 6371 * asin(sqrt(sin(radians(north - latitude) / 2) ^ 2
    + cos(radians(north)) * cos(radians(latitude)) * sin(radians(east - longitude) / 2) ^ 2))
    AS distance_km
FROM cells LEFT JOIN gauges USING (year)
QUALIFY row_number() OVER (
  PARTITION BY year, latitude, longitude ORDER BY round(distance_km, 6), station_id) = 1"""
