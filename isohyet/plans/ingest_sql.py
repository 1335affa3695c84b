"""DuckDB SQL equivalents of the queries in ``ingest``."""

from isohyet.plans import archive_sql, series_sql
from isohyet.plans.inputs_sql import READINGS, clean_readings

SCAN_OBSERVATIONS_CSV = """
SELECT nullif(f[1], '') AS station_id, nullif(f[2], '') AS date, nullif(f[3], '') AS element,
  CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INT) END AS value,
  nullif(f[5], '') AS mflag, nullif(f[6], '') AS qflag, nullif(f[7], '') AS sflag,
  nullif(f[8], '') AS obs_time
FROM (SELECT string_split(line, ',') AS f FROM observation_lines WHERE trim(line, ' ') <> '')"""


def _text_field(start: int, length: int) -> str:
    return f"trim(substr(line, {start}, {length}), ' ')"


def _numeric_field(start: int, length: int) -> str:
    return f"try_cast(regexp_extract({_text_field(start, length)}, '^[+-]?[0-9.]+$') AS DOUBLE)"


_STATION_FIELDS = f"""
  {_text_field(1, 11)} AS station_id, {_numeric_field(13, 8)} AS latitude, {_numeric_field(22, 9)} AS longitude,
  {_numeric_field(32, 6)} AS elevation, {_text_field(39, 2)} AS state, {_text_field(42, 30)} AS name,
  {_text_field(73, 3)} AS gsn_flag, {_text_field(77, 3)} AS hcn_flag, {_text_field(81, 5)} AS wmo_id"""

SCAN_STATIONS_FIXED_WIDTH = f"SELECT {_STATION_FIELDS} FROM station_lines"

SCAN_PRECIPITATION_GRID = series_sql.CLEANED_GRID

SCAN_PROCESSED_PARQUET = f"SELECT * FROM {READINGS}"

SCAN_PROCESSED_YEARS = f"SELECT * FROM {READINGS} WHERE year BETWEEN 2023 AND 2024"

SINK_PARQUET_PARTITIONED = archive_sql.ENRICH_WITH_STATIONS

SINK_PARQUET = SCAN_STATIONS_FIXED_WIDTH

_DELIVERED = clean_readings(f"({SCAN_OBSERVATIONS_CSV})")

ENRICHED_DELIVERY = f"""
SELECT * FROM {_DELIVERED} LEFT JOIN ({SCAN_STATIONS_FIXED_WIDTH}) USING (station_id)"""

INGEST_INCREMENTAL_JOB = archive_sql.monthly_summary(f"({ENRICHED_DELIVERY})")


def _min_value_per_key(readings: str, alias: str) -> str:
    return f"""(
    SELECT station_id, date, element, min(value) AS {alias} FROM {readings}
    WHERE COLUMNS(['station_id', 'date', 'element', 'value']) IS NOT NULL GROUP BY ALL)"""


MERGE_DELIVERY = f"""
SELECT station_id, date, element, coalesce(delivered, previous_value) AS value, previous_value,
  CASE WHEN previous_value IS NULL THEN 'inserted' WHEN delivered <> previous_value THEN 'updated'
       ELSE 'unchanged' END AS action
FROM {_min_value_per_key(READINGS, "previous_value")}
FULL JOIN {_min_value_per_key(_DELIVERED, "delivered")} USING (station_id, date, element)"""

MERGE_STATION_LIST = f"""
WITH delivered AS (
  SELECT {_STATION_FIELDS} FROM station_lines WHERE station_id <> ''
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY line DESC) = 1),
changed AS (FROM delivered EXCEPT FROM stations)
SELECT *, CASE WHEN station_id IN (SELECT station_id FROM stations) THEN 'updated'
               ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stations ANTI JOIN changed USING (station_id)"""

_ARCHIVED = "(SELECT * REPLACE (previous_value AS value) FROM merged WHERE action <> 'inserted')"

REFRESH_FEATURES = f"""
WITH merged AS ({MERGE_DELIVERY}),
earlier AS ({series_sql.features(series_sql.station_days(_ARCHIVED))}),
later AS ({series_sql.features(series_sql.station_days("merged"))})
SELECT station_id, date, coalesce(action, 'inserted') AS action,
  * EXCLUDE (station_id, date, action)
FROM (FROM later EXCEPT FROM earlier)
LEFT JOIN (SELECT station_id, date, 'updated' AS action FROM earlier) USING (station_id, date)"""
