"""DuckDB SQL fragments shared by the query modules."""

from isohyet.schemas import FEATURES

IN_AREA = "latitude BETWEEN -35 AND 37 AND longitude BETWEEN -18 AND 52"

REGION = """
CASE WHEN latitude > 23 THEN 'North_Africa' WHEN latitude < -10 THEN 'Southern_Africa'
     WHEN longitude < 10 THEN 'West_Africa' WHEN longitude > 30 THEN 'East_Africa'
     ELSE 'Central_Africa' END"""

IS_TEMPERATURE = "element IN ('TMAX', 'TMIN', 'TAVG')"


def clean_readings(source: str) -> str:
    """Build a subquery over ``source`` with parsed dates, converted values and a quality flag."""
    return f"""(
    SELECT *, year(date)::INT AS year, month(date)::INT AS month,
      value / CASE WHEN element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')
                   THEN 10 ELSE 1 END AS value_converted,
      coalesce(qflag, '') = '' AS quality_passed
    FROM (SELECT * REPLACE (CASE WHEN regexp_full_match(date, '[0-9]{{8}}') AND date >= '0001'
                            THEN try_strptime(date, '%Y%m%d')::DATE END AS date) FROM {source}))"""


def nan_to_null(expr: str) -> str:
    """Convert NaN to null. Parquet statistics omit NaN, so DuckDB would optimize away a NaN comparison."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def class_name(index: str) -> str:
    names = "['Normal', 'Drought', 'Flood', 'Heatwave', 'Cold']"
    return f"""CASE WHEN {index} BETWEEN 0 AND 4 THEN {names}[{index} + 1]
                    ELSE 'Class_' || {index} END"""


def rank(*order_by: str) -> str:
    sort_key, *tiebreakers = order_by
    sort_exprs = [f"{sort_key} DESC", *(f"{key} NULLS FIRST" for key in tiebreakers)]
    return f"(row_number() OVER (ORDER BY {', '.join(sort_exprs)}))::INT"


READINGS = clean_readings("observations")

AREA = f"""(
    SELECT *, station_id[:2] AS country_code, {REGION} AS region FROM stations WHERE {IN_AREA})"""

USABLE_EXAMPLES = f"""(
    SELECT * FROM labelled_days WHERE extreme_event BETWEEN 0 AND 4
      AND {" AND ".join(f"NOT isnan({name}::DOUBLE)" for name in FEATURES)})"""

SCORES = """(
    SELECT *, (list_position(probability, list_max(probability)) - 1)::INT AS prediction
    FROM model_scores
    WHERE len(probability) = 5 AND len([p FOR p IN probability IF NOT isnan(p)]) = 5)"""
