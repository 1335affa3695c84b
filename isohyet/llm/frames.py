"""DataFrame helpers shared by the corpus operators."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from isohyet.llm.ragged import SLICE_BYTES
from isohyet.session import create_small_dataframe
from isohyet.sources import filesystem

Batches = Iterator[pa.RecordBatch]

# Broadcast join threshold, in fixed-size entries. Larger tables are shuffled.
BROADCAST_ENTRIES = 2_000_000

# The seed of Spark's xxhash64, for computing the same hash outside Spark.
HASH_SEED = 42

_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, in case it is only installed on the submitting machine."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{filesystem.new_scratch_path(spark, package_dir.name)}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about one slice to reduce memory use."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES * 7 // 8)


def map_batches(
    frame: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to the Arrow batches of each partition."""
    distribute_package(frame.sparkSession)
    return frame.mapInArrow(work, schema)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key() -> Column:
    """Hash the id and text into a 16-byte join key that supports null and duplicate ids."""
    composite_key = concat_ws(":", doc_id(), xxhash64(text_or_empty()))
    return unhex(md5(composite_key)).alias("row_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Materialise ``frame`` as a new Parquet table in the shared directory and read it back."""
    path = filesystem.new_scratch_path(frame.sparkSession, name)
    options = {
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": 16 * 2**20,
    }
    frame.write.options(**options).parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def is_broadcastable(df: DataFrame, entries: Column | None = None) -> bool:
    """Check if a stored table is small enough to broadcast. ``entries`` sizes rows with arrays."""
    total = df.count() if entries is None else df.agg(F.sum(entries)).first()[0] or 0
    return total <= BROADCAST_ENTRIES


def broadcast_if_small(df: DataFrame, entries: Column | None = None) -> DataFrame:
    return broadcast(df) if is_broadcastable(df, entries) else df


def deduplicate_by_row_key(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Deduplicate rows whose ``row_key`` is in ``duplicate_keys`` without shuffling other rows."""
    if duplicate_keys.isEmpty():
        return df
    keys = broadcast_if_small(duplicate_keys.select("row_key"))
    row_struct = struct("*")
    duplicates = df.join(keys, "row_key", "left_semi").select(
        "row_key", row_struct.alias("whole")
    )
    deduplicated = duplicates.groupBy("row_key").agg(
        min_by("whole", to_json("whole")).alias("first")
    )
    return df.join(keys, "row_key", "left_anti").unionByName(
        deduplicated.select("first.*")
    )


def with_global_start(df: DataFrame) -> DataFrame:
    """Add ``global_start``: a row's ``offset`` in its ``shard`` plus earlier shards' ``length``.

    This is the second pass of a prefix sum. It collects one total per shard and shuffles no rows.
    """
    totals = sorted(df.groupBy("shard").agg(F.sum("length")).collect())
    offsets = accumulate((total for _, total in totals), initial=0)
    rows = [(shard, offset) for (shard, _), offset in zip(totals, offsets)]
    shard_offsets = create_small_dataframe(
        df.sparkSession, rows, "shard int, base long"
    )
    joined = df.join(
        broadcast(shard_offsets) if len(rows) <= BROADCAST_ENTRIES else shard_offsets,
        "shard",
    )
    return joined.withColumn("global_start", col("base") + col("offset")).drop("base")
