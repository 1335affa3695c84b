"""Rolling, lag, anomaly and calendar features for daily time series.

All windows use the same partitioning and ordering, so the features need one shuffle and one sort.
A series has one row per date, so window partition size is bounded by the date range (37,000 rows
per century) regardless of how many readings a station reports.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, dayofyear, unix_date

from isohyet.functions.dates import season
from isohyet.functions.geo import region
from isohyet.functions.numeric import round_float_noise
from isohyet.schemas import (
    DAY_KEY,
    FEATURES,
    LAGGED_MEASURES,
    LAGS,
    ROLLING_STATISTICS,
    WINDOW_LENGTHS,
    lag_name,
    rolling_name,
)

ANOMALY_WINDOW = 30
_AGGREGATES = {"mean": avg, "sum": F.sum, "min": F.min, "max": F.max}


class WindowFrame(Enum):
    """The rows included in a window of length N."""

    PRIOR_ROWS = "the N rows before the current one"
    INCLUSIVE_ROWS = "the current row and the N - 1 before it"
    PRIOR_DAYS = "the rows dated 1 to N days earlier, so that gaps count"


def date_ordered_window(partition_cols: Sequence[str] = ("station_id",)) -> WindowSpec:
    """Return a per-series window ordered by epoch day, which supports both row and range frames."""
    return Window.partitionBy(*partition_cols).orderBy(unix_date("date"))


def rolling(
    measure: str,
    statistic: str,
    length: int,
    frame: WindowFrame = WindowFrame.PRIOR_ROWS,
    base_window: WindowSpec | None = None,
) -> Column:
    """Compute a rolling statistic, ignoring nulls. A window with no values yields null."""
    base_window = base_window or date_ordered_window()
    if frame is WindowFrame.PRIOR_DAYS:
        window = base_window.rangeBetween(-length, -1)
    elif frame is WindowFrame.PRIOR_ROWS:
        window = base_window.rowsBetween(-length, -1)
    else:
        window = base_window.rowsBetween(1 - length, 0)
    value = _AGGREGATES[statistic](measure).over(window)
    return round_float_noise(value) if statistic in ("mean", "sum") else value


def rolling_features(
    frame: WindowFrame = WindowFrame.PRIOR_ROWS, lengths: Sequence[int] = WINDOW_LENGTHS
) -> dict[str, Column]:
    window = date_ordered_window()
    return {
        rolling_name(measure, length, statistic): rolling(
            measure, statistic, length, frame, window
        )
        for length in lengths
        for measure, statistic in ROLLING_STATISTICS
    }


def lag_features(
    frame: WindowFrame = WindowFrame.PRIOR_ROWS, lags: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Build lag features, offset by exact calendar days for ``PRIOR_DAYS`` and otherwise by rows."""
    window = date_ordered_window()

    def build_lag(measure: str, lag: int) -> Column:
        if frame is WindowFrame.PRIOR_DAYS:
            return F.max(measure).over(window.rangeBetween(-lag, -lag))
        return F.lag(measure, lag).over(window)

    return {
        lag_name(name, lag): build_lag(name, lag)
        for lag in lags
        for name in LAGGED_MEASURES
    }


def anomaly_features() -> dict[str, Column]:
    """Compute each temperature minus its rolling mean. The mean columns must already exist."""
    return {
        f"{name}_anomaly": round_float_noise(
            col(name) - col(rolling_name(name, ANOMALY_WINDOW, "mean"))
        )
        for name in ("tmax", "tmin")
    }


def calendar_features() -> dict[str, Column]:
    month = F.month("date")
    return {"month": month, "day_of_year": dayofyear("date"), "season": season(month)}


def feature_table(
    station_days: DataFrame,
    frame: WindowFrame = WindowFrame.PRIOR_ROWS,
    with_region: bool = False,
) -> DataFrame:
    """Return the 34 model features for each station-day, followed by any other input columns.

    Features do not depend on future dates, other stations or the input row order.
    """
    extra_cols = [
        name for name in station_days.columns if name not in (*DAY_KEY, *FEATURES)
    ]
    features = (
        station_days.withColumns(rolling_features(frame) | lag_features(frame))
        .withColumns(anomaly_features() | calendar_features())
        .select(*DAY_KEY, *FEATURES, *extra_cols)
    )
    return features.withColumn("region", region()) if with_region else features
