"""DuckDB SQL reference implementations of the queries in ``archive``."""

from isohyet.plans.inputs_sql import AREA, IS_TEMPERATURE, READINGS, rank

PARSE_DATES = f"SELECT * EXCLUDE (value_converted, quality_passed) FROM {READINGS}"

CONVERT_UNITS = """
SELECT *, CASE WHEN element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')
               THEN value / 10 ELSE value END AS value_converted
FROM observations"""

FLAG_QUALITY = "SELECT *, coalesce(qflag, '') = '' AS quality_passed FROM observations"

FILTER_ELEMENTS = f"SELECT * FROM {READINGS} WHERE {IS_TEMPERATURE}"

FILTER_FAILED_QUALITY = f"SELECT * FROM {READINGS} WHERE qflag <> ''"

PREVIEW_ROWS = "SELECT * FROM observations ORDER BY ALL NULLS LAST LIMIT 5"

ENRICH_WITH_STATIONS = f"SELECT * FROM {READINGS} LEFT JOIN stations USING (station_id)"

QUALITY_METRICS = f"""
SELECT count(*) AS total_records,
  count(*) - count(station_id) AS null_station_ids,
  count(*) - count(date) AS null_dates,
  count(*) FILTER ({IS_TEMPERATURE} AND value NOT BETWEEN -900 AND 600) AS temp_out_of_range,
  count(*) FILTER (qflag <> '') AS failed_quality_checks,
  count(*) - count(DISTINCT row(station_id, date, element)) AS duplicate_records
FROM {READINGS}"""

DUPLICATE_KEYS = f"""
SELECT station_id, date, element, count(*) AS row_count
FROM {READINGS} GROUP BY ALL HAVING count(*) > 1"""

DEDUPLICATE_OBSERVATIONS = f"""
SELECT station_id, date, element, value, mflag, qflag, sflag, obs_time FROM {READINGS}
QUALIFY row_number() OVER (
  PARTITION BY station_id, date, element
  ORDER BY value NULLS LAST, mflag NULLS FIRST, qflag NULLS FIRST, sflag NULLS FIRST,
           obs_time NULLS FIRST) = 1"""

TEMPERATURE_OUTLIERS = f"""
SELECT station_id, date, element, value / 10 AS temp_c, qflag,
  value NOT BETWEEN -900 AND 600 AS outside_global,
  value NOT BETWEEN -200 AND 550 AND region IS NOT NULL AS outside_area_range
FROM {READINGS} LEFT JOIN {AREA} USING (station_id)
WHERE {IS_TEMPERATURE} AND (outside_global OR outside_area_range)"""

COLUMN_PROFILE = f"""
WITH enriched AS (
  SELECT *, 1 AS ingestion_timestamp, 1 AS ingestion_date FROM ({ENRICH_WITH_STATIONS})),
nulls AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM enriched)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name,
  CASE WHEN column_name IN ('date', 'ingestion_date') THEN 'date'
       WHEN column_name IN ('value', 'year', 'month') THEN 'int'
       WHEN column_name IN ('value_converted', 'latitude', 'longitude', 'elevation') THEN 'double'
       WHEN column_name = 'quality_passed' THEN 'boolean'
       WHEN column_name = 'ingestion_timestamp' THEN 'timestamp'
       ELSE 'string' END AS data_type,
  null_count,
  100 * null_count / (SELECT greatest(count(*), 1) FROM enriched) AS null_percentage,
  regexp_matches(column_name, 'name|email|phone|address|ssn|id|person|user') AS sensitive_name
FROM nulls"""

QUALITY_PASS_RATE = f"""
SELECT quality_passed, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {READINGS} GROUP BY quality_passed"""

TOP_QUALITY_FAILURES = f"""
SELECT {rank("count(*)", "element", "qflag")} AS rank, element, qflag, count(*) AS row_count
FROM observations WHERE qflag <> '' GROUP BY element, qflag QUALIFY rank <= 10"""


def monthly_summary(readings: str) -> str:
    return f"""
    SELECT element, year, month, count(*) AS observation_count,
      count(DISTINCT station_id) AS unique_stations, avg(value_converted) AS avg_value,
      min(value_converted) AS min_value, max(value_converted) AS max_value,
      count(*) FILTER (quality_passed) AS quality_passed_count
    FROM {readings} GROUP BY ALL"""


MONTHLY_ELEMENT_SUMMARY = monthly_summary(READINGS)

ELEMENT_COUNTS = f"""
SELECT {rank("count(*)", "element")} AS rank, element, count(*) AS row_count
FROM observations GROUP BY element"""

MONTHLY_COUNTS = f"""
SELECT year, month, make_date(year, month, 1) AS month_start, count(*) AS row_count
FROM {READINGS} GROUP BY ALL"""

MONTHLY_VOLUME_STATS = f"""
SELECT count(*) AS month_count, avg(row_count) AS avg_rows, median(row_count) AS median_rows,
  first(month_start ORDER BY row_count DESC, month_start) AS peak_month, max(row_count) AS peak_rows
FROM ({MONTHLY_COUNTS}) WHERE year IS NOT NULL"""

TOP_STATES = f"""
SELECT {rank("count(*)", "state")} AS rank, state, count(*) AS observation_count,
  count(DISTINCT station_id) AS station_count
FROM observations LEFT JOIN stations USING (station_id) GROUP BY state QUALIFY rank <= 20"""

VOLUME_OVERVIEW = f"""
SELECT count(*) AS total_records, count(DISTINCT [station_id]) AS unique_stations,
  min(date) AS first_date, max(date) AS last_date, (max(date) - min(date))::INT AS span_days
FROM {READINGS}"""

STATION_COVERAGE = f"""
SELECT station_id, min(date) AS first_date, max(date) AS last_date,
  count(DISTINCT date) AS unique_dates, (last_date - first_date + 1)::INT AS expected_dates,
  100 * unique_dates / expected_dates AS coverage_pct
FROM {READINGS} GROUP BY station_id"""

COVERAGE_SUMMARY = f"""
SELECT avg(coverage_pct) AS avg_coverage, min(coverage_pct) AS min_coverage,
  max(coverage_pct) AS max_coverage
FROM ({STATION_COVERAGE})"""

STATION_GAPS = f"""
SELECT station_id, date + 1 AS gap_start,
  lead(date) OVER (PARTITION BY station_id ORDER BY date) - 1 AS gap_end,
  (gap_end - date)::INT AS missing_days
FROM (SELECT DISTINCT station_id, date FROM {READINGS})
WHERE station_id IS NOT NULL AND date IS NOT NULL QUALIFY missing_days > 0"""

TEMPERATURE_STATS = f"""
SELECT element, min(value) / 10 AS min_temp_c, max(value) / 10 AS max_temp_c,
  avg(value) / 10 AS avg_temp_c, stddev_samp(value) / 10 AS stddev_temp_c, count(*) AS record_count
FROM observations WHERE {IS_TEMPERATURE} GROUP BY element"""

TMAX_BY_MONTH = f"""
SELECT month, avg(value) / 10 AS avg_temp, min(value) / 10 AS min_temp, max(value) / 10 AS max_temp
FROM {READINGS} WHERE element = 'TMAX' GROUP BY month"""


def histogram(observations: str) -> str:
    return f"""
    WITH known AS (
      SELECT element, value::BIGINT AS value FROM {observations}
      WHERE element IN ('TMAX', 'TMIN') AND value IS NOT NULL),
    ranges AS (
      SELECT element, min(value) AS low, max(value) - low AS span, avg(value) / 10 AS mean_temp
      FROM known GROUP BY element),
    counts AS (
      SELECT element, least(50, 1 + 50 * (value - low) // greatest(span, 1)) AS bin, count(*) AS n
      FROM known JOIN ranges USING (element) GROUP BY ALL)
    SELECT element, bin::INT AS bin, round((low + (bin - 1) * span / 50) / 10, 6) AS bin_low,
      round((low + bin * span / 50) / 10, 6) AS bin_high, coalesce(n, 0) AS row_count, mean_temp
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM ranges)
    LEFT JOIN counts USING (element, bin)"""


VALUE_HISTOGRAM = histogram("observations")

ARCHIVE_PROFILE_JOB = f"""
SELECT total_records, (SELECT count(*) FROM stations) AS listed_stations,
  unique_stations, first_date, last_date, span_days,
  (SELECT count(*) FROM ({DUPLICATE_KEYS})) AS duplicate_keys,
  (SELECT temp_out_of_range FROM ({QUALITY_METRICS})) AS temp_outliers,
  (SELECT coalesce(100 * avg(quality_passed::INT), 0) FROM {READINGS}) AS pass_rate,
  avg_coverage, min_coverage, max_coverage
FROM ({VOLUME_OVERVIEW}) POSITIONAL JOIN ({COVERAGE_SUMMARY})"""
