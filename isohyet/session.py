"""SparkSession setup and helpers for caching, checkpointing and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isohyet.sources.filesystem import get_scratch_root

Item = TypeVar("Item")
Result = TypeVar("Result")

# When enabled, a duplicate JSON key resolves to its last value, as it does in JSON libraries.
ALLOW_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def build_session(app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Build a UTC SparkSession. The master and resources come from ``conf`` or ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        ALLOW_DUPLICATE_JSON_KEYS_CONF: "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (conf or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(frame.sparkSession))
    return frame.checkpoint()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that small jobs share the cluster.

    Each inherits the caller's job group and tags, so cancelling the caller cancels them all.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
