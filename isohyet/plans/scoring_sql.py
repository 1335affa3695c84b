"""DuckDB SQL equivalents of the queries in ``scoring`` that do not need a model."""

from isohyet.plans.inputs_sql import SCORES, class_name, nan_to_null
from isohyet.schemas import FEATURES

VALIDATE_REQUESTS = """
SELECT request_id, station_id, error IS NULL AS valid, error FROM (
  SELECT *, CASE
    WHEN station_id IS NULL THEN 'station_id'
    WHEN features IS NULL OR len([v FOR v IN map_values(features) IF v IS NULL OR isnan(v)]) > 0
      THEN 'features'
    ELSE [k FOR k IN ['tmax', 'tmin', 'prcp', 'latitude', 'longitude']
          IF NOT map_contains(features, k)][1] END AS error
  FROM score_requests)"""

_REQUEST_FEATURES = ", ".join(nan_to_null(f"features['{name}']") for name in FEATURES)

ALIGN_FEATURES = f"""
SELECT request_id, coalesce(station_id, 'unknown') AS station_id,
  [coalesce(v, 0) FOR v IN sent] AS features, (len(sent) - list_count(sent))::INT AS filled_count
FROM (SELECT request_id, station_id, [{_REQUEST_FEATURES}] AS sent FROM score_requests)"""

UNTIMED_RESPONSES = f"""
SELECT score_id, station_id, {class_name("prediction")} AS predicted_event,
  list_max(probability) AS confidence, probability[1] AS p_normal, probability[2] AS p_drought,
  probability[3] AS p_flood, probability[4] AS p_heatwave, probability[5] AS p_cold,
  coalesce(model_version, 'unknown') AS model_version
FROM {SCORES}"""

TOP_PREDICTIONS = f"""
SELECT score_id, (row_number() OVER (PARTITION BY score_id ORDER BY p DESC, i))::INT AS rank,
  {class_name("i")} AS event_type, p AS probability
FROM (SELECT score_id, unnest(probability) AS p, unnest([0, 1, 2, 3, 4]) AS i FROM {SCORES})
QUALIFY rank <= 3"""
