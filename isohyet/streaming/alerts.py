"""Heatwave and cold-spell alerts from station-days that may arrive out of order."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod, unix_date
from pyspark.sql.streaming.state import GroupStateTimeout

from isohyet.functions.classes import CLASS_NAMES
from isohyet.operators.events import (
    HEAT,
    SPELL_DAYS,
    SPELL_EVENTS,
    Thresholds,
    exact_thresholds,
    extreme_days,
)
from isohyet.sources import filesystem
from isohyet.sources.parquet import KeyedTable
from isohyet.sources.tables import table_path
from isohyet.streaming.sinks import StreamingTable, merge_into_table

SERIES_KEY = ("station_id", "event")
NUM_BUCKETS = 16


def load_or_compute_thresholds(history: DataFrame, output: str) -> Thresholds:
    """Load the saved heat and cold thresholds, or compute them from ``history`` and save them."""
    spark = history.sparkSession
    path = f"{output}/spell_thresholds.json"
    thresholds = filesystem.read_json(spark, path)
    if not thresholds:
        thresholds = exact_thresholds(history, SPELL_EVENTS)
        filesystem.write_json(spark, path, thresholds)
    return thresholds


def start_spell_alerts(
    station_days: DataFrame,
    thresholds: Thresholds,
    output: str,
    every: str | None = None,
    min_days: int = SPELL_DAYS,
) -> StreamingTable:
    """Upsert an alert for each run of consecutive hot or cold days once it reaches ``min_days``.

    The state stores each station's runs rather than individual days. A late day can extend or merge
    runs. Only changed alerts are written, and alerts merged into another are deleted. Runs only
    grow, so no ``bucket`` partition ever becomes empty.
    """
    changes = _detect_run_changes(
        extreme_days(station_days, thresholds), min_days
    ).select(
        *SERIES_KEY,
        date_from_unix_date("first").alias("start_date"),
        date_from_unix_date("last").alias("end_date"),
        (col("last") - col("first") + 1).alias("days"),
        "peak_value",
        pmod(F.hash("station_id"), lit(NUM_BUCKETS)).alias("bucket"),
        "removed",
    )
    path = table_path(output, "spell_alerts")
    schema = changes.drop("removed").schema
    table = KeyedTable(
        station_days.sparkSession, path, schema, (*SERIES_KEY, "start_date"), ["bucket"]
    )
    return merge_into_table(
        changes, table, every, lambda batch_df, _: table.upsert(batch_df)
    )


def _detect_run_changes(extremes: DataFrame, min_days: int) -> DataFrame:
    """Emit the new, updated and ``removed`` runs of at least ``min_days`` for each micro-batch."""
    columns = [*SERIES_KEY, "first", "last", "peak_value", "removed"]
    heat_event = CLASS_NAMES[HEAT.code]

    def update_runs(key, batches, state):
        previous_runs = set(zip(*state.get)) if state.exists else set()
        new_days = pd.concat(batches)
        single_day_runs = zip(
            new_days.day.tolist(), new_days.day.tolist(), new_days.value.tolist()
        )
        runs = []
        peak_fn = max if key[1] == heat_event else min
        for start, end, peak in sorted([*previous_runs, *single_day_runs]):
            if runs and start <= runs[-1][1] + 1:
                start, previous_end, previous_peak = runs.pop()
                end, peak = max(end, previous_end), peak_fn(peak, previous_peak)
            runs.append((start, end, peak))
        state.update(tuple(map(list, zip(*runs))))

        starts = {start for start, _, _ in runs}
        changed_runs = [run for run in runs if run not in previous_runs]
        removed_runs = [run for run in previous_runs if run[0] not in starts]
        rows = [
            (*key, start, end, peak, start not in starts)
            for start, end, peak in changed_runs + removed_runs
            if end - start + 1 >= min_days
        ]
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    daily_values = extremes.select(*SERIES_KEY, unix_date("date").alias("day"), "value")
    return (
        daily_values.dropna(subset="day")
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            update_runs,
            "station_id string, event string, first int, last int, peak_value double,"
            " removed boolean",
            "firsts array<int>, lasts array<int>, peaks array<double>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
