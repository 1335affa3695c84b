"""Salted joins that keep tasks balanced when join keys are skewed.

Keys are counted first, without shuffling full rows. The rows of a hot key are then salted by a
hash of their content, so salts are deterministic across task retries. Matching rows on the other
side are replicated for each salt. The result is the same as that of an unsalted join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from isohyet.operators.joins import fits_broadcast
from isohyet.session import get_shuffle_partitions, create_small_dataframe

# Keys with at most this many rows are not worth salting.
ROWS_PER_SALT = 2**12

# Salts hash to arbitrary tasks, so each task needs several to balance the load.
SALTS_PER_TASK = 4


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to an unskewed lookup table; ``how`` is inner, left or left_semi.

    A lookup table within Spark's broadcast threshold is broadcast instead of salted. Pass
    ``counts`` to reuse a precomputed ``count`` of rows per key.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    rows, lookup, salt_cols = _salt_hot_keys(rows, lookup, [key], "_salt", counts)
    return rows.join(lookup, [key, *salt_cols], how).drop(*salt_cols)


def salted_grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, using a two-dimensional salt grid."""
    right_counts = right.groupBy(*keys).count()
    left, right, left_salts = _salt_hot_keys(left, right, keys, "_left_salt")
    right, left, right_salts = _salt_hot_keys(
        right, left, keys, "_right_salt", right_counts
    )
    return left.join(right, [*keys, *left_salts, *right_salts]).drop(
        *left_salts, *right_salts
    )


def _salt_hot_keys(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``rows`` and replicate their matches in ``other_df``.

    Returns both sides and the added columns: ``salt_col``, or none if there is no hot key. At most
    one key per task is collected, since no more than that can exceed a task's share of the rows.
    """
    spark = rows.sparkSession
    num_tasks = get_shuffle_partitions(rows.sparkSession)
    counts = (
        rows.groupBy(*keys).count() if counts is None else counts.select(*keys, "count")
    )
    hot_keys = (
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"))
        .take(num_tasks)
    )
    if not hot_keys:
        return rows, other_df, []

    bucket_size = max(
        ROWS_PER_SALT,
        sum(row["count"] for row in hot_keys) // (SALTS_PER_TASK * num_tasks),
    )
    hot_df = create_small_dataframe(spark, hot_keys, counts.schema.toDDL())
    salt_counts = broadcast(
        hot_df.select(*keys, ceil(col("count") / bucket_size).alias("_ways"))
    )
    num_salts = coalesce("_ways", lit(1))
    row_salt = pmod(xxhash64(*rows.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    rows = rows.join(salt_counts, list(keys), "left").withColumn(salt_col, row_salt)
    other_df = other_df.join(salt_counts, list(keys), "left").withColumn(
        salt_col, all_salts
    )
    return rows.drop("_ways"), other_df.drop("_ways"), [salt_col]
