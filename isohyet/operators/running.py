"""Running totals and ranks within groups that are too large for one task.

A window partitioned by class or model would sort each group in a single task. Instead, rows are
bucketed by sort order, summed in a window per bucket, and offset by the totals of preceding buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, zeroifnull

from isohyet.session import checkpoint_dataframe, get_shuffle_partitions

BUCKET = "_bucket"
BUCKETS_PER_TASK = 8
MAX_BUCKETS = 2**14


def _bucket_count(df: DataFrame) -> int:
    return min(BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)


def with_uniform_buckets(df: DataFrame, uniform_value: Column) -> DataFrame:
    """Assign equal-width buckets based on a value uniformly distributed on [0, 1)."""
    return df.withColumn(BUCKET, floor(uniform_value * _bucket_count(df)))


def with_quantile_buckets(df: DataFrame, column: str) -> DataFrame:
    """Bucket a numeric column of any distribution by approximate quantiles. Triggers one scan.

    Approximation error affects only task balance, never the totals.
    """
    num_buckets = _bucket_count(df)
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(splits=splits, inputCol=column, outputCol=BUCKET).transform(df)


def with_range_buckets(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Assign roughly equal-sized buckets by range partitioning on sort columns of any type.

    Spark resamples the range boundaries for each downstream consumer, so the result is checkpointed.
    """
    num_buckets = min(get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)
    partitioned = df.repartitionByRange(num_buckets, *order_cols)
    return checkpoint_dataframe(partitioned.withColumn(BUCKET, spark_partition_id()))


def with_running_totals(
    bucketed: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_total`` for each amount.

    Bucket IDs must be non-decreasing when sorted by ``order_cols``. Group columns must not be null.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(*group_cols, BUCKET)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group_cols,
            BUCKET,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_before")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(*group_cols, BUCKET)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(f"_{name}_before") + F.sum(amount).over(bucket_window)
        for name, amount in amounts.items()
    }
    # The window reuses the join's shuffle, so a broadcast join would save nothing.
    return (
        bucketed.join(offsets.hint("shuffle_hash"), [*group_cols, BUCKET])
        .withColumns(running_totals)
        .drop(BUCKET, *(f"_{name}_before" for name in amounts))
    )


def with_running_rank(
    bucketed: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number as ``rank`` and the group size as ``rank_total``."""
    return with_running_totals(bucketed, group_cols, order_cols, {"rank": lit(1)})
