"""Thresholds, daily labels and multi-day spells for drought, flood, heat and cold events.

Thresholds are percentiles over all input rows, pooled across stations and dates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    dense_rank,
    greatest,
    inline,
    lit,
    month,
    percentile_approx,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from isohyet.functions.classes import CLASS_NAMES
from isohyet.functions.geo import region
from isohyet.functions.numeric import DECIMALS, nan_to_null
from isohyet.operators.features import WindowFrame, date_ordered_window, rolling
from isohyet.operators.percentiles import compute_exact_percentiles
from isohyet.schemas import DAY_KEY, MONTH_KEY, rolling_name

Thresholds = Mapping[str, float | None]

DROUGHT_WINDOW = 30
RAIN_SUM = rolling_name("prcp", DROUGHT_WINDOW, "sum")
SPELL_DAYS = 3


class Event(NamedTuple):
    """Event rule: ``column`` is strictly above its percentile, or below if ``above`` is false."""

    code: int
    flag: str
    threshold: str
    column: str
    percentile: float
    above: bool

    def exceeded(self, thresholds: Thresholds) -> Column:
        value = nan_to_null(self.column)
        threshold = lit(thresholds[self.threshold])
        return value > threshold if self.above else value < threshold


DROUGHT = Event(1, "is_drought", "drought_threshold", RAIN_SUM, 0.10, above=False)
FLOOD = Event(2, "is_flood", "flood_threshold", "prcp", 0.95, above=True)
HEAT = Event(3, "is_heatwave", "heat_threshold", "tmax", 0.95, above=True)
COLD = Event(4, "is_cold_spell", "cold_threshold", "tmin", 0.05, above=False)
EVENTS = (DROUGHT, FLOOD, HEAT, COLD)
SPELL_EVENTS = (HEAT, COLD)
FLAGS = tuple(event.flag for event in EVENTS)


@dataclass(frozen=True)
class LabelRules:
    """Configuration for labelling daily records.

    ``events`` are in order of precedence. Heat and cold require at least ``min_days`` consecutive
    days. A flag is null when its input is missing, or 0 if ``missing_as_zero`` is set.
    """

    frame: WindowFrame = WindowFrame.PRIOR_ROWS
    events: tuple[Event, ...] = EVENTS
    min_days: int = 1
    missing_as_zero: bool = False

    def with_percentiles(
        self, drought: float, flood: float, heat: float, cold: float
    ) -> "LabelRules":
        """Return a copy of the rules with the given percentiles, each from 0 to 100."""
        percentiles = dict(zip(FLAGS, (drought, flood, heat, cold)))
        if not all(0 <= percentile <= 100 for percentile in percentiles.values()):
            raise ValueError("percentiles must lie from 0 to 100")
        events = (
            event._replace(percentile=percentiles[event.flag] / 100)
            for event in self.events
        )
        return replace(self, events=tuple(events))

    def describe(self) -> dict[str, Any]:
        """Return the rules as a serializable dict, with percentiles in order of precedence."""
        percentiles = {
            CLASS_NAMES[e.code]: round(100 * e.percentile, 9) for e in self.events
        }
        return vars(self) | {"frame": self.frame.name, "events": percentiles}


DROUGHT_FIRST = LabelRules()
COLD_FIRST = LabelRules(WindowFrame.INCLUSIVE_ROWS, EVENTS[::-1], missing_as_zero=True)
LASTING_EVENTS = LabelRules(WindowFrame.PRIOR_DAYS, min_days=SPELL_DAYS)


def with_rain_sum(
    daily_df: DataFrame,
    frame: WindowFrame = WindowFrame.PRIOR_ROWS,
    partition_cols: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Add the rolling precipitation sum, the only rolling feature needed for labelling."""
    rain_sum = rolling(
        "prcp", "sum", DROUGHT_WINDOW, frame, date_ordered_window(partition_cols)
    )
    return daily_df.withColumn(RAIN_SUM, rain_sum)


def exact_thresholds(
    daily_df: DataFrame, events: Sequence[Event] = EVENTS
) -> dict[str, float | None]:
    """Return each event's exact threshold by name, with None if its column has no values."""
    specs = {
        event.threshold: (event.column, event.percentile) for event in sorted(events)
    }
    return {
        name: None if value is None else round(value, DECIMALS) + 0.0
        for name, value in compute_exact_percentiles(daily_df, specs).items()
    }


def approximate_thresholds(
    daily_df: DataFrame, events: Sequence[Event] = EVENTS, rank_error: float = 0.001
) -> DataFrame:
    """Lazily estimate one row of thresholds with a quantile sketch. Each is an observed value."""
    accuracy = round(1 / rank_error)
    return daily_df.agg(
        *(
            percentile_approx(e.column, e.percentile, accuracy).alias(e.threshold)
            for e in events
        )
    )


def flag_events(
    daily_df: DataFrame, thresholds: Thresholds, rules: LabelRules = DROUGHT_FIRST
) -> DataFrame:
    """Add a 0/1 flag for each event."""

    def build_flag(event: Event) -> Column:
        is_event = event.exceeded(thresholds)
        if rules.min_days > 1 and event.code in (HEAT.code, COLD.code):
            is_event = when(is_event.isNotNull(), _within_run(is_event, rules.min_days))
        return (
            zeroifnull(is_event.cast("int"))
            if rules.missing_as_zero
            else is_event.cast("int")
        )

    return daily_df.withColumns(
        {event.flag: build_flag(event) for event in sorted(rules.events)}
    )


def _within_run(is_event: Column, min_days: int) -> Column:
    """Check whether a day is in a run of at least ``min_days`` consecutive flagged dates."""
    windows = [
        date_ordered_window().rangeBetween(-k, min_days - 1 - k)
        for k in range(min_days)
    ]
    return (
        greatest(*(count_if(is_event).over(window) for window in windows)) == min_days
    )


def label_days(
    daily_df: DataFrame, thresholds: Thresholds, rules: LabelRules = DROUGHT_FIRST
) -> DataFrame:
    """Add the flags and ``extreme_event``: the first flagged event, or 0 for a normal day."""
    event_codes = [when(col(event.flag) == 1, event.code) for event in rules.events]
    flagged_df = flag_events(daily_df, thresholds, rules)
    return flagged_df.withColumn("extreme_event", coalesce(*event_codes, lit(0)))


def extreme_days(daily_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row with ``event`` and ``value`` per daily heat or cold threshold exceedance."""
    structs = [
        struct(
            lit(CLASS_NAMES[event.code]).alias("event"),
            when(event.exceeded(thresholds), col(event.column)).alias("value"),
        )
        for event in SPELL_EVENTS
    ]
    return daily_df.select(*DAY_KEY, inline(array(*structs))).filter(
        col("value").isNotNull()
    )


def find_spells(extremes: DataFrame, min_days: int = SPELL_DAYS) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive ``extreme_days`` and their peak values."""
    partition_cols = ("station_id", "event")
    # Gaps and islands: date minus rank is constant over consecutive days, so it identifies the run.
    run_id = unix_date("date") - dense_rank().over(date_ordered_window(partition_cols))
    is_heat = col("event") == CLASS_NAMES[HEAT.code]
    return (
        extremes.withColumn("run", run_id)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            (datediff(F.max("date"), F.min("date")) + 1).alias("days"),
            when(is_heat, F.max("value")).otherwise(F.min("value")).alias("peak_value"),
        )
        .filter(col("days") >= min_days)
        .drop("run")
    )


def events_by_region_month(labelled_df: DataFrame) -> DataFrame:
    """Count stations, station-days and days in each class per region and month."""
    class_counts = [
        count_if(col("extreme_event") == code).alias(f"{name.lower()}_days")
        for code, name in enumerate(CLASS_NAMES)
    ]
    group_keys = {"region": region(), "year": year("date"), "month": month("date")}
    return (
        labelled_df.withColumns(group_keys)
        .groupBy("region", *MONTH_KEY)
        .agg(
            count_distinct("station_id").alias("station_count"),
            count("*").alias("day_count"),
            *class_counts,
        )
    )
