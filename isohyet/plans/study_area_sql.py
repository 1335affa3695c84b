"""DuckDB SQL equivalents of the queries in ``study_area``."""

from isohyet.plans.inputs_sql import (
    AREA,
    IN_AREA,
    IS_TEMPERATURE,
    READINGS,
    REGION,
    rank,
)

AREA_READINGS = f"(SELECT * FROM {READINGS} JOIN {AREA} USING (station_id))"
_NAME = "coalesce(any_value(country_name), country_code) AS country_name"
_WITH_NAMES = "LEFT JOIN country_names USING (country_code)"

FILTER_BOUNDING_BOX = f"SELECT * FROM stations WHERE {IN_AREA}"

DERIVE_COUNTRY_CODE = "SELECT station_id, station_id[:2] AS country_code FROM stations"

ATTACH_COUNTRY_NAME = f"""
SELECT station_id, country_code, coalesce(country_name, country_code) AS country_name
FROM ({DERIVE_COUNTRY_CODE}) {_WITH_NAMES}"""

CLASSIFY_REGION = f"""
SELECT station_id, latitude, longitude,
  CASE WHEN NOT isnan(latitude) AND NOT isnan(longitude) THEN {REGION} END AS region
FROM stations"""

AREA_STATIONS = f"""
SELECT station_id, name, latitude, longitude, elevation, country_code,
  coalesce(country_name, country_code) AS country_name, region
FROM {AREA} {_WITH_NAMES}"""

OBSERVATIONS_IN_AREA = f"""
SELECT station_id, date, element, value_converted, qflag, country_code, region
FROM {AREA_READINGS}"""

ATTACH_REGION = f"""
SELECT station_id, date, element, value_converted, region
FROM {READINGS} LEFT JOIN {AREA} USING (station_id)"""

AREA_OVERVIEW = f"""
SELECT count(*) AS total_records, (SELECT count(*) FROM {AREA}) AS listed_stations,
  count(DISTINCT country_code) AS countries_with_data, min(date) AS first_date,
  max(date) AS last_date, (max(date) - min(date))::INT AS span_days
FROM {AREA_READINGS}"""

STATIONS_BY_REGION = (
    f"SELECT region, count(*) AS station_count FROM {AREA} GROUP BY region"
)

OBSERVATIONS_BY_REGION = f"""
SELECT region, count(*) AS observation_count, count(DISTINCT station_id) AS station_count
FROM {AREA_READINGS} GROUP BY region"""

REGION_DISTRIBUTION = f"""
SELECT region, listed.station_count AS listed_stations,
  coalesce(seen.station_count, 0) AS station_count,
  coalesce(observation_count, 0) AS observation_count
FROM ({STATIONS_BY_REGION}) listed LEFT JOIN ({OBSERVATIONS_BY_REGION}) seen USING (region)"""

PRECIPITATION_STATS = f"""
SELECT min(value) / 10 AS min_mm, max(value) / 10 AS max_mm, avg(value) / 10 AS avg_mm,
  count(*) AS record_count
FROM {AREA_READINGS} WHERE element = 'PRCP'"""

TMAX_BY_REGION = f"""
SELECT region, avg(value) / 10 AS avg_temp, min(value) / 10 AS min_temp, max(value) / 10 AS max_temp
FROM {AREA_READINGS} WHERE element = 'TMAX' GROUP BY region"""

TMAX_TREND = f"""
SELECT year, month, make_date(year, month, 1) AS month_start, avg(value) / 10 AS avg_temp
FROM {AREA_READINGS} WHERE element = 'TMAX' AND date IS NOT NULL GROUP BY ALL"""

TOP_COUNTRIES_BY_OBSERVATIONS = f"""
SELECT {rank("count(*)", "country_code")} AS rank, country_code, {_NAME},
  count(*) AS observation_count, count(DISTINCT station_id) AS station_count
FROM {AREA_READINGS} {_WITH_NAMES} GROUP BY country_code QUALIFY rank <= 15"""

TOP_COUNTRIES_BY_STATIONS = f"""
SELECT {rank("count(*)", "country_code")} AS rank, country_code, {_NAME}, count(*) AS station_count
FROM {AREA} {_WITH_NAMES} GROUP BY country_code QUALIFY rank <= 15"""

COUNTRY_PROFILES = f"""
SELECT {rank("count(r.station_id)", "country_code")} AS rank, country_code, {_NAME},
  count(DISTINCT a.station_id) AS listed_stations, count(r.station_id) AS observation_count,
  min(date) AS first_date, max(date) AS last_date
FROM {AREA} a LEFT JOIN {READINGS} r ON r.station_id = a.station_id {_WITH_NAMES}
GROUP BY country_code HAVING observation_count > 0 QUALIFY rank <= 5"""

TOP_ELEMENTS_PER_COUNTRY = f"""
SELECT rank AS country_rank, country_code,
  (row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, element NULLS FIRST))::INT
    AS element_rank,
  element, count(*) AS row_count
FROM {AREA_READINGS} JOIN ({TOP_COUNTRIES_BY_OBSERVATIONS}) USING (country_code)
WHERE rank <= 5 GROUP BY rank, country_code, element QUALIFY element_rank <= 5"""

AREA_PROFILE_JOB = f"""
WITH months AS (
  SELECT make_date(year, month, 1) AS month_start, count(*) AS n
  FROM {AREA_READINGS} WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT count(*) FROM months) AS month_count,
  (SELECT first(month_start ORDER BY n DESC, month_start) FROM months) AS peak_month,
  (SELECT count(*) FROM {AREA_READINGS}
   WHERE {IS_TEMPERATURE} AND value NOT BETWEEN -200 AND 550) AS temp_outliers,
  (SELECT coalesce(100 * avg(quality_passed::INT), 0) FROM {AREA_READINGS}) AS pass_rate
FROM ({AREA_OVERVIEW})"""
