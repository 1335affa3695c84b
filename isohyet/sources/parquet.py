"""Parquet table writers: full overwrite, dynamic partition overwrite and upsert by key."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from isohyet.operators.joins import fits_broadcast
from isohyet.operators.shuffles import split_by_key_bitmap
from isohyet.session import cached
from isohyet.sources import filesystem

# A partition is compacted once its pending changes reach REWRITE_SHARE of its row count. All
# pending changes are compacted once the number of pending updates exceeds MOST_WAITING_UPDATES.
REWRITE_SHARE = 0.5
MOST_WAITING_UPDATES = 32


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str], scope: str
) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", scope)
    writer.parquet(path, partitionBy=list(partition_by), compression="snappy")


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its columns in ``schema`` order, even if it is empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and read it back."""
    _overwrite(rebalance_by_partition(rows, partition_by), path, partition_by, "static")
    return read_stored(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(
        rebalance_by_partition(rows, partition_by), path, partition_by, "dynamic"
    )


def _partition_name(columns: Sequence[str]) -> Column:
    return concat_ws("/", *(coalesce(col(c).cast("string"), lit("")) for c in columns))


def in_partitions(
    columns: Sequence[str], partitions: Iterable[Sequence[int | None]]
) -> Column:
    """Build a predicate on the given partition values that allows partition pruning."""
    names = [
        "/".join("" if value is None else str(value) for value in row)
        for row in partitions
    ]
    return _partition_name(columns).isin(names)


def anti_join_null_safe(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.select(*(col(name).alias(f"other_{name}") for name in key))
    join_condition = [col(name).eqNullSafe(col(f"other_{name}")) for name in key]
    return rows.join(other_keys_df, join_condition, "left_anti")


def _get_unchanged_rows(
    base_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Anti-join on ``key``, shuffling only rows with a change's partition and first key column."""
    if fits_broadcast(changes_df.select(*key)):
        return anti_join_null_safe(base_df, changes_df, key)
    candidate_df, unmatched_df = split_by_key_bitmap(
        base_df, changes_df, [key[0], *partition_by]
    )
    return unmatched_df.union(anti_join_null_safe(candidate_df, changes_df, key))


def _read_state(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest table state. Writes alternate between two files so one survives a crash."""
    states = (
        filesystem.read_json(spark, f"{path}.updates/state-{slot}.json")
        for slot in (0, 1)
    )
    defaults = {"version": 0, "rows": {}, "waiting": [], "staged": None}
    return max(
        (defaults | state for state in states), key=lambda state: state["version"]
    )


def with_pending_changes(base_df: DataFrame, path: str) -> DataFrame:
    """Merge pending changes into ``base_df``. A no-op unless ``path`` is a ``KeyedTable``."""
    return _merge_pending_updates(
        base_df, path, _read_state(base_df.sparkSession, path)
    )


def _merge_pending_updates(
    base_df: DataFrame,
    path: str,
    state: dict[str, Any],
    incoming_df: DataFrame | None = None,
) -> DataFrame:
    """Apply pending updates in order. ``incoming_df`` supplies the last one if not yet written."""
    if not state["waiting"]:
        return base_df
    partition = _partition_name(state["partition_by"])
    key = state["key"]
    schema = base_df.withColumn("removed", lit(False)).schema

    def read_update(index: int) -> DataFrame:
        if incoming_df is not None and index == len(state["waiting"]) - 1:
            return incoming_df
        return read_stored(base_df.sparkSession, f"{path}.updates/{index}", schema)

    update_dfs = (
        read_update(index)
        .filter(partition.isin(*row_counts))
        .withColumn("update", lit(index))
        for index, row_counts in enumerate(state["waiting"])
        if row_counts
    )
    changes_df = reduce(DataFrame.unionByName, update_dfs)
    is_affected = partition.isin(*set().union(*state["waiting"]))
    if state["lowest_wins"]:
        grouped = (
            base_df.filter(is_affected)
            .unionByName(changes_df.select(base_df.columns))
            .groupBy(key)
        )
        merged_df = grouped.agg(
            *(F.min(c).alias(c) for c in base_df.columns if c not in key)
        )
    else:
        is_latest = col("update") == F.max("update").over(Window.partitionBy(key))
        latest_df = changes_df.withColumn("stays", is_latest & ~col("removed")).filter(
            "stays"
        )
        unchanged_df = _get_unchanged_rows(
            base_df.filter(is_affected), changes_df, key, state["partition_by"]
        )
        merged_df = unchanged_df.union(latest_df.select(base_df.columns))
    return base_df.filter(~is_affected).unionByName(merged_df)


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with upserts whose cost scales with the size of the change.

    The partition columns must be numeric, low-cardinality and derived from the key, such as the
    year and month of its date. A newer row replaces the existing one unless ``lowest_wins`` is
    set, in which case each column keeps its minimum value.

    Changes that are small relative to their partition are stored alongside the table and merged
    on read. Tools that read the Parquet files directly only see them after ``compact``.

    Spark's partition overwrite is not atomic: it deletes the old partition before moving the new
    one in, so a crash in between would lose rows. New partitions are therefore staged first, and
    opening the table completes any interrupted overwrite. Only the writer should open it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    lowest_wins: bool = False

    def __post_init__(self) -> None:
        self._publish_staged()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table from its saved metadata."""
        state = _read_state(spark, path)
        if "key" not in state:
            raise FileNotFoundError(
                f"a table that is updated by key was not found at {path}"
            )
        table_args = (state[name] for name in ("key", "partition_by", "lowest_wins"))
        return cls(spark, path, StructType.fromDDL(state["schema"]), *table_args)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has not been written yet."""
        return with_pending_changes(self._stored(), self.path)

    def touched_by(self, rows: DataFrame) -> Column:
        """Build a predicate that selects the partitions present in ``rows``."""
        return self._within(self._sizes(rows))

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table, discarding pending updates, and read it back."""
        self._save(rows={}, waiting=[], staged=None)
        stored_df = write_table(rows, self.path, self.partition_by)
        self._save(rows=self._sizes(stored_df))
        return stored_df

    def upsert(self, changes_df: DataFrame) -> None:
        """Atomically upsert ``changes_df``, which must have unique keys.

        A row whose optional ``removed`` column is true is a tombstone that deletes its key.
        Deletes must not leave a partition empty.
        """
        is_removed = col("removed") if "removed" in changes_df.columns else lit(False)
        changes_df = changes_df.select(*self.schema.names, is_removed.alias("removed"))
        if not filesystem.exists(self.spark, self.path):
            # Union onto the empty table so the write runs in the table's session. A stateful
            # stream's session has AQE disabled and would write one file per task and partition.
            self.overwrite(
                self._stored().union(changes_df.filter("NOT removed").drop("removed"))
            )
            return
        with cached(changes_df):
            if incoming_counts := self._sizes(changes_df):
                self._add(changes_df, incoming_counts)

    def compact(self) -> None:
        """Merge all pending changes into the base files of their partitions."""
        if partitions := set().union(*self._state()["waiting"]):
            self._replace(self.read().filter(self._within(partitions)), waiting=[])

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table with ``rows``, which may be derived from the table."""
        self._replace(rows, waiting=[])

    def _add(self, changes_df: DataFrame, incoming_counts: dict[str, int]) -> None:
        state = self._state()
        updates = [*state["waiting"], incoming_counts]
        rewrite_ratio = REWRITE_SHARE if len(updates) <= MOST_WAITING_UPDATES else 0
        totals = sum(map(Counter, updates), Counter())
        to_compact = {
            name
            for name, count in totals.items()
            if count >= rewrite_ratio * state["rows"].get(name, 0)
        }
        pending = [
            {name: counts[name] for name in counts.keys() - to_compact}
            for counts in updates
        ]
        if pending[-1]:
            deferred_df = changes_df.filter(self._within(pending[-1]))
            _overwrite(
                deferred_df, f"{self.path}.updates/{len(pending) - 1}", (), "static"
            )
        while pending and not pending[-1]:
            pending.pop()
        if to_compact:
            merged_df = _merge_pending_updates(
                self._stored(), self.path, state | {"waiting": updates}, changes_df
            )
            self._replace(merged_df.filter(self._within(to_compact)), pending)
        else:
            self._save(waiting=pending)

    def _replace(self, rows: DataFrame, waiting: list[dict[str, int]]) -> None:
        with filesystem.staging_folder(
            self.spark, f"{self.path}.updates"
        ) as staging_dir:
            _overwrite(
                rebalance_by_partition(rows, self.partition_by),
                staging_dir,
                (),
                "static",
            )
            row_counts = self._sizes(read_stored(self.spark, staging_dir, self.schema))
            self._save(
                rows=self._state()["rows"] | row_counts,
                waiting=waiting,
                staged=staging_dir,
            )
            self._publish_staged()

    def _publish_staged(self) -> None:
        if staging_dir := self._state()["staged"]:
            staged_df = read_stored(self.spark, staging_dir, self.schema)
            _overwrite(staged_df, self.path, self.partition_by, "dynamic")
            self._save(staged=None)

    def _stored(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return read_stored(self.spark, self.path, self.schema)

    def _sizes(self, rows: DataFrame) -> dict[str, int]:
        return dict(rows.groupBy(_partition_name(self.partition_by)).count().collect())

    def _within(self, partitions: Iterable[str]) -> Column:
        return _partition_name(self.partition_by).isin(list(partitions))

    def _state(self) -> dict[str, Any]:
        return _read_state(self.spark, self.path) | {
            "schema": self.schema.toNullable().toDDL(),
            "key": list(dict.fromkeys([*self.key, *self.partition_by])),
            "partition_by": list(self.partition_by),
            "lowest_wins": self.lowest_wins,
        }

    def _save(self, **overrides: Any) -> None:
        state = self._state() | overrides
        state["version"] += 1
        slot = state["version"] % 2
        filesystem.write_json(
            self.spark, f"{self.path}.updates/state-{slot}.json", state
        )
