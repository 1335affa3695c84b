"""Streaming jobs that maintain the observation, monthly summary and station-day tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from isohyet.operators.cleaning import clean_readings, enrich, parse_dates
from isohyet.operators.station_days import pivot_elements
from isohyet.operators.tallies import union_by_name
from isohyet.operators.volume import (
    STATION_MONTH_KEY,
    SUMMARY_KEY,
    merge_monthly_aggregates,
    aggregate_station_months,
    finalize_monthly_summary,
)
from isohyet.schemas import COORDINATES, DAY_KEY, MONTH_KEY
from isohyet.session import cached
from isohyet.sources.parquet import KeyedTable, anti_join_null_safe
from isohyet.sources.tables import table_path
from isohyet.streaming.sinks import StreamingTable, append_to_table, merge_into_table


def start_ingest(
    observations: DataFrame, stations: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Append cleaned and enriched readings to a table partitioned by year and month."""
    readings = enrich(clean_readings(observations), stations)
    return append_to_table(
        readings, table_path(output, "observations"), every, MONTH_KEY
    )


def start_monthly_summary(
    observations: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Incrementally maintain an exact monthly summary, including distinct station counts.

    Each micro-batch is aggregated by station, element and month, then merged into the stored
    totals. The totals record the last batch ID, so a replayed batch is not counted twice. A station
    increments a month's distinct count only if it is not yet in ``stations_seen``. The streaming
    query itself is stateless.
    """
    spark = observations.sparkSession
    readings = clean_readings(observations)

    def make_table(name: str, df: DataFrame, *table_args: Sequence[str]) -> KeyedTable:
        return KeyedTable(spark, table_path(output, name), df.schema, *table_args)

    def compute_totals(
        partials: DataFrame, station_count: Column, batch_id: int
    ) -> DataFrame:
        return merge_monthly_aggregates(partials, station_count).withColumn(
            "batch", lit(batch_id).cast("long")
        )

    stations_seen = make_table(
        "stations_seen",
        readings.select(*STATION_MONTH_KEY),
        STATION_MONTH_KEY,
        MONTH_KEY,
    )
    totals = make_table(
        "monthly_totals",
        compute_totals(aggregate_station_months(readings), lit(0), 0),
        SUMMARY_KEY,
    )
    summary = make_table(
        "monthly_summary", finalize_monthly_summary(totals.read()), SUMMARY_KEY
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_station_months(batch_df)) as partials:
            batch_keys = partials.select(*STATION_MONTH_KEY).dropna(subset="station_id")
            existing_keys = stations_seen.read().filter(
                stations_seen.touched_by(batch_keys)
            )
            new_keys = anti_join_null_safe(batch_keys, existing_keys, STATION_MONTH_KEY)
            if totals.read().filter(col("batch") == batch_id).isEmpty():
                combined = union_by_name(
                    [
                        totals.read(),
                        partials,
                        new_keys.withColumn("unique_stations", lit(1)),
                    ]
                )
                totals.rewrite(
                    compute_totals(combined, zeroifnull("unique_stations"), batch_id)
                )
            stations_seen.upsert(new_keys)
        summary.rewrite(finalize_monthly_summary(totals.read()))

    return merge_into_table(readings, summary, every, merge_batch)


def start_station_days(
    observations: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Upsert readings into the wide daily table, partitioned by year and month.

    Conflicts resolve to the minimum value, so merges are idempotent and order-independent and the
    query needs no state beyond the table. Coordinate columns are preserved if present.
    """
    coordinate_cols = [name for name in COORDINATES if name in observations.columns]

    def to_station_days(readings: DataFrame) -> DataFrame:
        return parse_dates(pivot_elements(readings, *coordinate_cols))

    path = table_path(output, "station_days")
    schema = to_station_days(observations).schema
    table = KeyedTable(
        observations.sparkSession, path, schema, DAY_KEY, MONTH_KEY, lowest_wins=True
    )
    return merge_into_table(
        observations,
        table,
        every,
        lambda batch_df, _: table.upsert(to_station_days(batch_df)),
    )
