"""DuckDB SQL equivalents of the queries in ``training`` that involve no random sampling."""

from isohyet.plans.inputs_sql import USABLE_EXAMPLES, class_name
from isohyet.schemas import FEATURES

DROP_INCOMPLETE_ROWS = f"SELECT * FROM {USABLE_EXAMPLES}"

ASSEMBLE_FEATURES = f"""
SELECT example_id, extreme_event AS label, [{", ".join(FEATURES)}]::DOUBLE[] AS features
FROM {USABLE_EXAMPLES}"""

_SCALED = ", ".join(
    f"coalesce(({f} - avg({f}) OVER ()) / nullif(stddev_samp({f}) OVER (), 0), 0) AS {f}"
    for f in FEATURES
)

STANDARDIZE_FEATURES = (
    f"SELECT example_id, extreme_event AS label, {_SCALED} FROM {USABLE_EXAMPLES}"
)

CLASS_DISTRIBUTION = f"""
SELECT extreme_event, {class_name("extreme_event")} AS class_name, count(*) AS row_count,
  100 * count(*) / sum(count(*)) OVER () AS percentage
FROM labelled_days GROUP BY extreme_event"""

CLASS_WEIGHTS = f"""
SELECT example_id, extreme_event AS label,
  count(*) OVER () / count(DISTINCT extreme_event) OVER ()
    / count(*) OVER (PARTITION BY extreme_event) AS weight
FROM {USABLE_EXAMPLES}"""
