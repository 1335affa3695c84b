"""Streaming sinks that append to a table or merge each micro-batch into it."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isohyet.sources.parquet import KeyedTable, rebalance_by_partition, read_stored


class StreamingTable(NamedTuple):
    """A streaming query and a function that reads the current contents of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


def _build_stream_writer(
    df: DataFrame, path: str, every: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{path}.checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_to_table(
    df: DataFrame, path: str, every: str | None, partition_by: Sequence[str] = ()
) -> StreamingTable:
    """Append a stream to a Parquet table. The commit log hides files from uncommitted batches."""
    writer = _build_stream_writer(
        rebalance_by_partition(df, partition_by), path, every
    ).partitionBy(*partition_by)
    query = writer.format("parquet").start(path)
    return StreamingTable(query, partial(read_stored, df.sparkSession, path, df.schema))


def merge_into_table(
    df: DataFrame,
    table: KeyedTable,
    every: str | None,
    merge_batch: Callable[[DataFrame, int], None],
) -> StreamingTable:
    """Call ``merge_batch`` with each micro-batch and its ID.

    The callback must be idempotent because the last batch can be replayed.
    """
    writer = _build_stream_writer(df, table.path, every).outputMode("update")
    return StreamingTable(writer.foreachBatch(merge_batch).start(), table.read)


def await_termination(*tables: StreamingTable) -> list[DataFrame]:
    """Block until the queries terminate and return their tables. If one fails, all are stopped."""
    active_queries = [table.query for table in tables]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
    return [table.read() for table in tables]
