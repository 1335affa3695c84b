"""Compute the changes a delivery makes to the archive, station register and feature table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from isohyet.functions.numeric import nan_to_null
from isohyet.operators.cleaning import (
    keep_valid_station_dates,
    parse_dates,
    with_parsed_date,
)
from isohyet.operators.features import feature_table, date_ordered_window
from isohyet.operators.quality import deduplicate
from isohyet.operators.shuffles import split_by_key_bitmap
from isohyet.schemas import (
    COORDINATES,
    DAY_KEY,
    FEATURES,
    MEASURES,
    MONTH_KEY,
    READING_KEY,
    STATIONS,
    WINDOW_LENGTHS,
)
from isohyet.sources.text_files import parse_station_lines, station_field

STATION_MONTH_KEY = ("station_id", *MONTH_KEY)

# Maximum number of preceding rows that a day's features depend on.
MAX_WINDOW_LENGTH = max(WINDOW_LENGTHS)


def _merge_action(is_new: Column, is_changed: Column) -> Column:
    return when(is_new, "inserted").when(is_changed, "updated").otherwise("unchanged")


def filter_mergeable_readings(observations: DataFrame) -> DataFrame:
    """Keep readings that have a station, valid date, element and value."""
    return keep_valid_station_dates(observations).filter(
        "element IS NOT NULL AND value IS NOT NULL"
    )


def get_rejected_readings(observations: DataFrame) -> DataFrame:
    """Return unmergeable readings as received, with the first invalid field as ``reason``."""
    fields = {
        name: "day" if name == "date" else name for name in (*READING_KEY, "value")
    }
    reason = coalesce(*(when(isnull(column), name) for name, column in fields.items()))
    checked = with_parsed_date(observations, "day").withColumn("reason", reason)
    return checked.filter(col("reason").isNotNull()).drop("day")


def deduplicate_mergeable_readings(observations: DataFrame) -> DataFrame:
    """Return the lowest mergeable reading per key, with its flags, ``year`` and ``month``."""
    return parse_dates(deduplicate(filter_mergeable_readings(observations)))


def _split_by_delivered_months(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing values into those that may fall in an incoming station-month and the rest."""
    values = parse_dates(existing.select(*READING_KEY, "value"))
    return split_by_key_bitmap(
        values, parse_dates(incoming.select(*DAY_KEY)), STATION_MONTH_KEY
    )


def detect_reading_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add ``previous_value`` and ``action`` to each incoming reading. Keys must be unique."""
    candidates, _ = _split_by_delivered_months(existing, incoming)
    previous = candidates.select(*READING_KEY, col("value").alias("previous_value"))
    action = _merge_action(
        col("previous_value").isNull(), col("value") != col("previous_value")
    )
    return incoming.join(previous, list(READING_KEY), "left").withColumn(
        "action", action
    )


def with_change_history(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every merged reading with its value before ``changes`` and its merge ``action``."""
    change_log = changes.select(*READING_KEY, "previous_value", "action")
    previous = when(col("action").isNull(), col("value")).otherwise(
        col("previous_value")
    )
    candidates, unaffected = _split_by_delivered_months(merged, changes)
    joined = candidates.join(change_log, list(READING_KEY), "left")
    return joined.unionByName(unaffected, allowMissingColumns=True).select(
        *READING_KEY,
        "value",
        previous.alias("previous_value"),
        coalesce("action", lit("unchanged")).alias("action"),
    )


def merge_stations(existing: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert a station file into the existing register and add each station's merge ``action``.

    An incoming record replaces the whole row. For duplicate ids, the lexicographically greatest
    line is kept. Lines without an id are ignored.
    """
    deduplicated = lines.groupBy(station_field("station_id")).agg(
        F.max("line").alias("line")
    )
    incoming = parse_station_lines(deduplicated.filter(col("station_id") != ""))
    attributes = struct(*STATIONS.names[1:])
    old, new = col("old"), col("new")
    return (
        existing.select("station_id", attributes.alias("old"))
        .join(
            incoming.select("station_id", attributes.alias("new")), "station_id", "full"
        )
        .select(
            "station_id",
            coalesce(new, old).alias("details"),
            _merge_action(old.isNull(), new.isNotNull() & ~new.eqNullSafe(old)).alias(
                "action"
            ),
        )
        .select("station_id", "details.*", "action")
    )


def build_station_month_index(features: DataFrame) -> DataFrame:
    """Return the number of ``days`` and the coordinates per station-month of a feature table."""
    coordinates = (F.min(name).alias(name) for name in COORDINATES)
    return features.groupBy(*STATION_MONTH_KEY).agg(
        count("*").alias("days"), *coordinates
    )


def find_months_to_recompute(
    index: DataFrame, incoming: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find the station-months a delivery or relocation can affect, and those they depend on.

    These are the months within the longest window of an incoming month, measured in rows so that
    date gaps do not matter, plus all months of any station whose coordinates changed (``moved``).
    """
    new_coords = stations.select(
        "station_id", *(nan_to_null(c).alias(f"new_{c}") for c in COORDINATES)
    )
    coords_changed = array(*COORDINATES) != array(
        *(f"new_{name}" for name in COORDINATES)
    )
    has_moved = col("days").isNotNull() & coords_changed
    incoming_months = (
        incoming.select(*STATION_MONTH_KEY).distinct().withColumn("hit", lit(True))
    )
    months = index.join(incoming_months, list(STATION_MONTH_KEY), "full").join(
        new_coords, "station_id", "left"
    )

    def count_rows_since_incoming(sort_order: Callable[[str], Column]) -> Column:
        window = Window.partitionBy("station_id").orderBy(*map(sort_order, MONTH_KEY))
        days = zeroifnull("days")
        cumulative_days = F.sum(days).over(window)
        return (
            cumulative_days
            - days
            - F.max(when(col("hit"), cumulative_days)).over(window)
        )

    distance = least(count_rows_since_incoming(asc), count_rows_since_incoming(desc))
    flagged = months.withColumns(
        {"moved": has_moved, "near": distance < MAX_WINDOW_LENGTH}
    )
    return flagged.filter("moved OR near").select(*STATION_MONTH_KEY, "moved")


def recompute_features(
    existing: DataFrame, incoming: DataFrame, stations: DataFrame
) -> DataFrame:
    """Recompute features for incoming days, rows whose lookback includes one, and ``moved`` rows.

    ``existing`` holds the feature rows for the months returned by ``find_months_to_recompute``.
    Non-null incoming values take precedence over existing ones.
    """
    previous = existing.select(
        *DAY_KEY, "moved", *(col(c).alias(f"old_{c}") for c in MEASURES)
    )
    station_days = incoming.withColumn("hit", lit(True)).join(
        previous, list(DAY_KEY), "full"
    )
    coordinates = stations.select(
        "station_id", *(nan_to_null(c).alias(c) for c in COORDINATES)
    )
    series = station_days.join(coordinates, "station_id", "left").select(
        *DAY_KEY,
        *COORDINATES,
        *(coalesce(name, f"old_{name}").alias(name) for name in MEASURES),
        "moved",
        "hit",
    )
    is_affected = F.max("hit").over(
        date_ordered_window().rowsBetween(-MAX_WINDOW_LENGTH, 0)
    )
    features = feature_table(series).withColumn("reached", is_affected)
    return features.filter("moved OR reached").select(*DAY_KEY, *FEATURES)


def feature_changes(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the ``recomputed`` feature rows that are new or differ from the ``existing`` ones."""
    old, new = col("old"), struct(*FEATURES)
    return (
        recomputed.join(
            existing.select(*DAY_KEY, new.alias("old")), list(DAY_KEY), "left"
        )
        .select(
            *DAY_KEY,
            _merge_action(old.isNull(), ~new.eqNullSafe(old)).alias("action"),
            *FEATURES,
        )
        .filter(col("action") != "unchanged")
    )
