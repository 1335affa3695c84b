"""Helpers for reducing shuffle volume and limiting partition size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from isohyet.functions.numeric import bit_mask
from isohyet.functions.randomness import SEED

# Maximum number of 64-bit words in the key bitmap, so it can always be broadcast.
SIEVE_WORDS = 2**20

ROWS_PER_TASK = 500_000
# Fraction of rows sampled to size the shuffle. The reduction still processes every row.
PROBED_SHARE = 0.01


def split_by_key_bitmap(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``lookup`` on ``key``.

    Lookup keys are hashed into a broadcast bitmap, so ``rows`` is not shuffled and only the possible
    matches need to be joined. Nulls compare equal. The false positive rate grows with the key count.
    """
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in key))
    word_index = pmod(shiftright(key_hash, 6), SIEVE_WORDS)
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask(key_hash)).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask(key_hash)) != 0
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)


def reduce_in_small_tasks(
    rows: DataFrame, key: Sequence[str], reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reducer``, which keeps one row per ``key``, with about ``ROWS_PER_TASK`` rows per task.

    When keys are mostly unique, map-side aggregation holds a whole input split in memory for no
    benefit. It is therefore used only for hot keys estimated to exceed a tenth of ``ROWS_PER_TASK``.
    """
    if rows.isStreaming:
        return reducer(rows)
    key_hash = xxhash64(*key)
    estimated_rows = col("count") / PROBED_SHARE
    sample = rows.select(*key).sample(fraction=PROBED_SHARE, seed=SEED)
    hot_hashes_agg = collect_list(
        when(estimated_rows > ROWS_PER_TASK / 10, col("code"))
    )
    total_rows, hot_hashes = (
        sample.groupBy(key_hash.alias("code"))
        .count()
        .agg(F.sum(estimated_rows), hot_hashes_agg)
        .first()
    )
    if hot_hashes:
        rows = rows.filter(~key_hash.isin(hot_hashes)).unionByName(
            reducer(rows.filter(key_hash.isin(hot_hashes)))
        )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return reducer(
        rows.repartition(
            max(parallelism, math.ceil((total_rows or 0) / ROWS_PER_TASK)), *key
        )
    )
