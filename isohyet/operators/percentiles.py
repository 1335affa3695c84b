"""Exact percentiles without sorting or shuffling the values.

Spark's ``percentile`` collects every distinct value in one task. This module instead builds a
bounded-size histogram and finds the bin containing the target position. If that bin has multiple
distinct values, the next scan subdivides only that bin. Readings with a resolution of 0.1 need one
scan; for continuous data, each additional scan narrows the range by a factor of about 16,000.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    struct,
    when,
)

from isohyet.functions.numeric import nan_to_null

HISTOGRAM_BINS = 2**14


class _PercentileSearch(NamedTuple):
    """Search state for one percentile: its quantile, or its position within a value range."""

    column: str
    share: float | None = None
    position: float | None = None
    between: tuple[float, float] | None = None

    def value(self) -> Column:
        value = nan_to_null(col(self.column).cast("double"))
        return when(value.between(*self.between), value) if self.between else value

    def cell(self) -> Column:
        """Return a bin index monotonic in the value. Bins are log-scaled until a range is known."""
        value = self.value()
        if self.between:
            low, high = self.between
            return floor((value - low) / (high - low) * HISTOGRAM_BINS)
        return floor(signum(value) * log1p(F.abs(value)) * HISTOGRAM_BINS)

    def position_among(self, value_count: Column) -> Column:
        return (
            lit(self.position)
            if self.between
            else (value_count - 1) * float(self.share)
        )


def compute_exact_percentiles(
    df: DataFrame, specs: Mapping[str, tuple[str, float]]
) -> dict[str, float | None]:
    """Compute each named ``(column, quantile)`` percentile, or None if the column has no values.

    Percentiles are linearly interpolated at position ``quantile * (n - 1)`` among the n sorted
    values, excluding nulls and NaNs. All percentiles share the same scans.
    """
    results: dict[str, float | None] = dict.fromkeys(specs)
    searches = {
        name: _PercentileSearch(column, quantile)
        for name, (column, quantile) in specs.items()
    }
    while searches:
        bins = _find_bins_at_positions(df, list(searches.values()))
        next_searches = {}
        for index, (name, search) in enumerate(searches.items()):
            match sorted(
                (b for b in bins if b.search == index), key=lambda b: b.before
            ):
                case [lower, upper]:
                    results[name] = _interpolate(
                        lower.high, upper.low, lower.position % 1
                    )
                case [bin_row] if bin_row.low == bin_row.high:
                    results[name] = bin_row.low
                case [bin_row]:
                    next_searches[name] = search._replace(
                        position=bin_row.position - bin_row.before,
                        between=(bin_row.low, bin_row.high),
                    )
        searches = next_searches
    return results


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if math.isinf(low) else low + fraction * (high - low)


def _find_bins_at_positions(
    df: DataFrame, searches: list[_PercentileSearch]
) -> list[Row]:
    """Return the one or two histogram bins whose values bracket each search's target position."""
    entries = [
        struct(s.value().alias("value"), s.cell().alias("cell")) for s in searches
    ]
    histogram = (
        df.select(posexplode(array(*entries)).alias("search", "entry"))
        .select("search", "entry.*")
        .filter(col("value").isNotNull())
        .groupBy("search", "cell")
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    window = Window.partitionBy("search")
    positions = array(*(search.position_among(col("total")) for search in searches))
    bin_offset = col("before")
    position = col("position")
    return (
        histogram.withColumn(
            "before", F.sum("size").over(window.orderBy("cell")) - col("size")
        )
        .withColumn("total", F.sum("size").over(window))
        .withColumn("position", positions[col("search")])
        .filter(
            (bin_offset <= ceil(position))
            & (floor(position) < bin_offset + col("size"))
        )
        .collect()
    )
