"""Date coverage and reporting gaps per station."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    shiftright,
    unix_date,
    zeroifnull,
)

from isohyet.functions.numeric import percentage
from isohyet.operators.cleaning import keep_valid_station_dates
from isohyet.operators.tallies import count_rows, count_by_key
from isohyet.schemas import DAY_KEY, READING_KEY


def date_range(df: DataFrame) -> list[Column]:
    """Return ``first_date`` and ``last_date`` aggregates over dates or existing date ranges."""
    start_col, end_col = (
        ("date", "date") if "date" in df.columns else ("first_date", "last_date")
    )
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]


def span_days() -> Column:
    return datediff("last_date", "first_date")


def station_coverage(readings: DataFrame, **count_exprs: Column) -> DataFrame:
    """Compute each station's date range and how many days in that range have readings.

    Dates are packed into 64-day bitmasks, which shuffles up to 64 times fewer rows than a
    distinct count. Any aggregates in ``count_exprs`` are summed per station in the same pass.
    """
    epoch_day = unix_date("date")
    day_bit = call_function("shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63))
    bitmasks = readings.groupBy("station_id", shiftright(epoch_day, 6)).agg(
        bit_or(day_bit).alias("days"),
        *date_range(readings),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    station_stats = bitmasks.groupBy("station_id").agg(
        *date_range(bitmasks),
        zeroifnull(F.sum(bit_count("days"))).alias("unique_dates"),
        *(F.sum(name).alias(name) for name in count_exprs),
    )
    expected = span_days() + 1
    return station_stats.withColumns(
        {
            "expected_dates": expected,
            "coverage_pct": percentage(col("unique_dates"), expected),
        }
    )


def station_records(readings: DataFrame) -> DataFrame:
    """Compute coverage, ``row_count`` and the number of ``duplicate_keys`` per station."""
    return station_coverage(
        count_by_key(readings, *READING_KEY),
        row_count=F.sum("row_count"),
        duplicate_keys=count_if(col("row_count") > 1),
    )


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Compute the unweighted mean, min and max coverage across stations."""
    return coverage.agg(
        avg("coverage_pct").alias("avg_coverage"),
        F.min("coverage_pct").alias("min_coverage"),
        F.max("coverage_pct").alias("max_coverage"),
    )


def station_spans(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count``, ``first_date`` and ``last_date``, grouped by station and ``keys``."""
    row_count = count_rows(readings).alias("row_count")
    return readings.groupBy("station_id", *keys).agg(row_count, *date_range(readings))


def volume_overview(spans: DataFrame) -> DataFrame:
    """Aggregate per-station spans into totals and a date range. A null ID counts as one station."""
    return spans.agg(
        count_rows(spans).alias("total_records"),
        count("*").alias("unique_stations"),
        *date_range(spans),
    ).withColumn("span_days", span_days())


def station_gaps(readings: DataFrame) -> DataFrame:
    """Return one row per gap between a station's successive reporting dates."""
    station_dates = keep_valid_station_dates(readings).select(*DAY_KEY).distinct()
    prev_date = lag("date").over(Window.partitionBy("station_id").orderBy("date"))
    return station_dates.select(
        "station_id",
        date_add(prev_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", prev_date) - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)
