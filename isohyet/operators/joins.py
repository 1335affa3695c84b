"""Skew-aware joins between readings and a station table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from isohyet.functions.randomness import SEED
from isohyet.session import get_shuffle_partitions

# A station with at least this fraction of the readings is a hot key, so there are at most 200.
HOT_KEY_FRACTION = 0.005
# Fraction of the readings sampled to detect hot keys. The join itself uses all readings.
SAMPLE_FRACTION = 0.05
# A stream cannot be sampled for hot keys, so every station gets up to this many salts.
STREAM_SALTS = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


def join_stations(
    readings: DataFrame, stations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join individual readings to stations on ``station_id``; ``how`` is left, inner or left_semi.

    Broadcast the station table if it is small enough, to avoid shuffling the readings. Otherwise
    fall back to a shuffle join with salted hot keys.
    """
    if fits_broadcast(stations):
        return readings.join(broadcast(stations), "station_id", how)
    return _salted_join(readings, stations, how)


def _salted_join(readings: DataFrame, stations: DataFrame, how: str) -> DataFrame:
    """Join with hot and null keys salted to spread their readings across shuffle partitions.

    The salt comes from the input partition id, so it can separate identical rows and is stable
    across task retries. Only the station rows for hot keys are replicated for every salt.
    """
    num_salts = get_shuffle_partitions(readings.sparkSession)
    if readings.isStreaming:
        is_hot_key = lit(True)
        num_salts = min(num_salts, STREAM_SALTS)
    else:
        sample = (
            readings.select("station_id")
            .dropna()
            .sample(fraction=SAMPLE_FRACTION, seed=SEED)
        )
        [hot_keys] = sample.stat.freqItems(["station_id"], HOT_KEY_FRACTION).first()
        is_hot_key = col("station_id").isin(hot_keys)

    salt = when(
        is_hot_key | col("station_id").isNull(), spark_partition_id() % num_salts
    )
    max_salt = when(is_hot_key, num_salts - 1).otherwise(0)
    salted = readings.withColumn("_salt", salt.otherwise(0))
    replicated = stations.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, ["station_id", "_salt"], how).drop("_salt")
