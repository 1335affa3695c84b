"""Jobs that upsert deliveries of new and corrected data into stored tables.

Each job reads only the partitions affected by a delivery and writes a change log before applying
the changes. Jobs are idempotent: rerunning a delivery leaves the table unchanged, and retrying
after a failure also produces the same change log as an uninterrupted run.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64, year

from isohyet.operators import merging
from isohyet.operators.cleaning import parse_dates
from isohyet.operators.features import feature_table
from isohyet.operators.shuffles import split_by_key_bitmap
from isohyet.operators.station_days import pivot_elements, to_station_days
from isohyet.operators.tallies import union_by_name
from isohyet.schemas import COORDINATES, DAY_KEY, MONTH_KEY, READING_KEY, STATIONS
from isohyet.session import checkpoint_dataframe
from isohyet.sources import filesystem, text_files
from isohyet.sources.parquet import KeyedTable, read_stored, write_table
from isohyet.sources.tables import table_path

ChangeLogWriter = Callable[[DataFrame, DataFrame, str], DataFrame]


@contextmanager
def _resumable_change_log(
    spark: SparkSession, output: str
) -> Iterator[ChangeLogWriter]:
    """Yield a function that writes each change log exactly once across retries.

    After a table is updated, its previous values exist only in the log. Completed logs are
    therefore recorded with a checksum of their input and reused until the whole block succeeds.
    """
    state_path = f"{output}/unfinished_delivery.json"
    completed = filesystem.read_json(spark, state_path)
    run_logs = set()

    def log_changes(changes: DataFrame, source: DataFrame, name: str) -> DataFrame:
        checksum = list(source.agg(count("*"), bit_xor(xxhash64("*"))).first())
        run_logs.add(name)
        if completed.pop(name, None) != checksum:
            filesystem.write_json(spark, state_path, completed)
            write_table(changes, f"{output}/{name}")
            filesystem.write_json(spark, state_path, completed | {name: checksum})
        completed[name] = checksum
        return read_stored(spark, f"{output}/{name}", changes.schema)

    yield log_changes
    filesystem.write_json(
        spark,
        state_path,
        {name: completed[name] for name in completed.keys() - run_logs},
    )


def apply_delivery(
    spark: SparkSession,
    years: Iterable[int],
    landing: str,
    output: str,
    name: str = "delivery",
) -> DataFrame:
    """Merge landed files into the station, archive and feature tables; return the feature changes.

    The station file is optional.
    """
    filesystem.require_path(
        spark, table_path(output, "features"), "stored feature table"
    )
    files = text_files.find_yearly_files(spark, landing, years)
    delivery = checkpoint_dataframe(
        text_files.read_observation_files(spark, files.values())
    )
    station_file = f"{landing}/{text_files.STATION_FILE}"
    with _resumable_change_log(spark, output) as log_changes:
        if filesystem.exists(spark, station_file):
            _merge_stations(
                text_files.read_station_lines(spark, station_file), output, log_changes
            )
        _merge_readings(delivery, output, name, log_changes)
        return _refresh(
            delivery, _stations_table(spark, output).read(), output, log_changes
        )


def store_archive(observations: DataFrame, output: str) -> DataFrame:
    """Write deduplicated readings partitioned by year and month; quarantine incomplete keys."""
    _quarantine(observations, output, "archive")
    readings = merging.deduplicate_mergeable_readings(observations)
    return _readings_table(readings, output).overwrite(readings)


def merge_delivery(
    delivery: DataFrame, output: str, name: str = "delivery"
) -> DataFrame:
    """Upsert delivered readings into the archive; incoming values always take precedence.

    The delivery's change log and quarantined rows are stored under ``name``. Returns the merged
    archive with each key's ``previous_value`` and ``action``.
    """
    with _resumable_change_log(delivery.sparkSession, output) as log_changes:
        return _merge_readings(delivery, output, name, log_changes)


def _merge_readings(
    delivery: DataFrame, output: str, name: str, log_changes: ChangeLogWriter
) -> DataFrame:
    _quarantine(delivery, output, name)
    updates = checkpoint_dataframe(merging.deduplicate_mergeable_readings(delivery))
    table = _readings_table(updates, output)
    changes = merging.detect_reading_changes(
        table.read().filter(table.touched_by(updates)), updates
    )
    changes = log_changes(changes, updates, f"changes/source={name}")
    table.upsert(updates)
    return merging.with_change_history(table.read(), changes)


def _readings_table(readings: DataFrame, output: str) -> KeyedTable:
    path = table_path(output, "observations")
    return KeyedTable(
        readings.sparkSession, path, readings.schema, READING_KEY, MONTH_KEY
    )


def _quarantine(observations: DataFrame, output: str, name: str) -> None:
    write_table(
        merging.get_rejected_readings(observations),
        f"{output}/quarantine/source={name}",
    )


def store_stations(stations: DataFrame, output: str) -> DataFrame:
    return _stations_table(stations.sparkSession, output).overwrite(stations)


def merge_station_file(lines: DataFrame, output: str) -> DataFrame:
    """Upsert station file lines into the station table and return it with each row's ``action``."""
    with _resumable_change_log(lines.sparkSession, output) as log_changes:
        return _merge_stations(lines, output, log_changes)


def _merge_stations(
    lines: DataFrame, output: str, log_changes: ChangeLogWriter
) -> DataFrame:
    table = _stations_table(lines.sparkSession, output)
    merged = merging.merge_stations(table.read(), lines)
    merged = log_changes(merged, lines, "station_changes.parquet")
    table.rewrite(merged.drop("action"))
    return merged


def _stations_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, table_path(output, "stations"), STATIONS, ["station_id"])


def store_features(archive: DataFrame, stations: DataFrame, output: str) -> DataFrame:
    """Build and write the full feature table, partitioned by year and month, and its index."""
    features = _build_full_features(archive, stations)
    table, index = _feature_tables(features, output)
    stored = table.overwrite(features)
    index.overwrite(merging.build_station_month_index(stored))
    return stored


def refresh_features(
    delivery: DataFrame, stations: DataFrame, output: str
) -> DataFrame:
    """Incrementally refresh the feature table and return the inserted or updated rows.

    The archive is not read, since the feature table already contains the daily values. Its index of
    days per station and month identifies the months to recompute and the stations that have moved.
    """
    with _resumable_change_log(delivery.sparkSession, output) as log_changes:
        return _refresh(delivery, stations, output, log_changes)


def _refresh(
    delivery: DataFrame, stations: DataFrame, output: str, log_changes: ChangeLogWriter
) -> DataFrame:
    table, index = _feature_tables(_build_full_features(delivery, stations), output)
    filesystem.require_path(
        delivery.sparkSession, index.path, "index of the stored features"
    )
    updates = checkpoint_dataframe(
        parse_dates(pivot_elements(merging.filter_mergeable_readings(delivery)))
    )
    months = checkpoint_dataframe(
        merging.find_months_to_recompute(index.read(), updates, stations)
    )
    partition_filter = table.touched_by(months)
    join_key = list(merging.STATION_MONTH_KEY)

    def read_candidate_rows() -> DataFrame:
        candidates, _ = split_by_key_bitmap(
            table.read().filter(partition_filter), months, join_key
        )
        return candidates

    existing = read_candidate_rows().join(months, join_key)
    recomputed = merging.recompute_features(existing, updates, stations)
    changes = merging.feature_changes(existing, recomputed)
    sources = union_by_name([updates, stations.select("station_id", *COORDINATES)])
    changes = log_changes(changes, sources, "feature_changes.parquet")
    table.upsert(_with_year(changes))
    rows_to_reindex = read_candidate_rows().join(
        _with_year(changes), join_key, "left_semi"
    )
    index.upsert(merging.build_station_month_index(rows_to_reindex))
    return changes


def _build_full_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return _with_year(
        feature_table(
            to_station_days(merging.filter_mergeable_readings(readings), stations)
        )
    )


def _with_year(features: DataFrame) -> DataFrame:
    return features.withColumn("year", year("date"))


def _feature_tables(features: DataFrame, output: str) -> tuple[KeyedTable, KeyedTable]:
    spark = features.sparkSession
    index = merging.build_station_month_index(features)
    return (
        KeyedTable(
            spark, table_path(output, "features"), features.schema, DAY_KEY, MONTH_KEY
        ),
        KeyedTable(
            spark,
            table_path(output, "feature_index"),
            index.schema,
            merging.STATION_MONTH_KEY,
        ),
    )
