"""Count, average and rank helpers that work on both raw and pre-aggregated rows.

Pre-aggregated input has a ``row_count`` column with the number of source rows each row represents.
These helpers give the same results on either form, so a job can aggregate a large table in one
scan and derive many reports from the smaller result.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from isohyet.functions.numeric import percentage


def weight(df: DataFrame) -> Column:
    """Return the row weight: ``row_count`` if the column exists, otherwise 1."""
    return col("row_count") if "row_count" in df.columns else lit(1).cast("long")


def count_rows(df: DataFrame, condition: Column | None = None) -> Column:
    """Build a weighted row count aggregate, optionally filtered by ``condition``. Never null."""
    row_weight = weight(df) if condition is None else when(condition, weight(df))
    return coalesce(F.sum(row_weight), lit(0))


def mean_of(df: DataFrame, column: str) -> Column:
    """Build an aggregate for the weighted mean of a column's non-null values."""
    value = col(column)
    return try_divide(F.sum(value * weight(df)), count_rows(df, value.isNotNull()))


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``row_count`` for each distinct key."""
    return df.groupBy(*keys).agg(count_rows(df).alias("row_count"))


def compute_value_distribution(df: DataFrame, key: str) -> DataFrame:
    """Return ``row_count`` and ``percentage`` for each value of a low-cardinality column."""
    total = F.sum("row_count").over(Window.partitionBy())
    return count_by_key(df, key).withColumn(
        "percentage", percentage(col("row_count"), total)
    )


def rank_rows(
    totals: DataFrame, order_col: str, *tiebreakers: str, limit: int | None = None
) -> DataFrame:
    """Add a 1-based ``rank`` by descending ``order_col``, keeping the top ``limit`` rows if set."""
    sort_order = [desc(order_col), *map(asc_nulls_first, tiebreakers)]
    if limit is not None:
        totals = totals.orderBy(*sort_order).limit(limit)
    return totals.select(
        row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )


def top_per_group(
    totals: DataFrame, group_col: str, order_col: str, *tiebreakers: str, limit: int
) -> DataFrame:
    """Rank like ``rank_rows`` within each group. Spark also applies the limit before the shuffle."""
    window = Window.partitionBy(group_col).orderBy(
        desc(order_col), *map(asc_nulls_first, tiebreakers)
    )
    return totals.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= limit
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_metrics(*metric_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(metric_dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
