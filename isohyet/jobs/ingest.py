"""Full and incremental ingestion of landed text files into validated, enriched Parquet tables.

The output directory can be used as the data directory for the profile and training jobs.
"""

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from isohyet.operators.cleaning import clean_readings, enrich, stamp_ingestion
from isohyet.operators.quality import quality_metrics
from isohyet.operators.tallies import union_by_name
from isohyet.operators.volume import SUMMARY_KEY, monthly_summary
from isohyet.schemas import MONTH_KEY
from isohyet.session import run_concurrently
from isohyet.sources import filesystem
from isohyet.sources.parquet import (
    KeyedTable,
    in_partitions,
    read_stored,
    replace_partitions,
    write_table,
)
from isohyet.sources.reports import save_tables
from isohyet.sources.tables import table_path
from isohyet.sources.text_files import (
    STATION_FILE,
    find_yearly_files,
    read_observation_files,
    read_station_file,
)

log = logging.getLogger(__name__)

# A source file can contain readings for any month, as well as undated ones. Subpartitioning each
# month by source file lets one file be replaced without reading or rewriting rows from the others.
FILE_PARTITIONS = (*MONTH_KEY, "file_year")

# Marker written to a source file's partitions before it is re-ingested. It survives the overwrite
# only in months where the new file has no readings; those stale partitions are then truncated once.
MARK = "_not_replaced.json"


def ingest(
    spark: SparkSession, years: Iterable[int], landing: str, output: str
) -> DataFrame:
    """Overwrite the observation, station, summary and quality tables; return the observations.

    The text is parsed once; the summary and quality metrics are computed from the written Parquet.
    No readings are dropped. Source files are not modified, so a failed run can safely be retried.
    """
    stations = read_station_file(spark, f"{landing}/{STATION_FILE}")
    files = find_yearly_files(spark, landing, years)
    stations = write_table(stations, table_path(output, "stations"))
    readings = _clean_and_enrich(
        read_observation_files(spark, files.values()), stations
    )
    stored = write_table(readings, table_path(output, "observations"), MONTH_KEY)
    derived_tables = {
        "monthly_summary": monthly_summary(stored),
        "quality": quality_metrics(stored),
    }
    log.info(
        "quality: %s",
        save_tables(spark, output, derived_tables)["quality"].first().asDict(),
    )
    return stored


def ingest_incrementally(
    spark: SparkSession,
    years: Iterable[int],
    landing: str,
    output: str,
    force: bool = False,
) -> DataFrame:
    """Ingest new or changed yearly files and return the updated monthly summary.

    ``force`` re-ingests the given years even if their fingerprints are unchanged. A file is marked
    complete only once the summary includes it, and every run retries incomplete files. Rows keep
    the station metadata as of the time their file was ingested.
    """
    table = table_path(output, "observations")
    if filesystem.glob_paths(spark, f"{table}/year=*/month=*/*.parquet"):
        raise ValueError(
            f"{table} comes from a full ingest, which does not keep files apart"
        )
    stations = read_station_file(spark, f"{landing}/{STATION_FILE}")
    manifest_path = f"{output}/ingested_files.json"
    manifest = {
        int(year): version
        for year, version in filesystem.read_json(spark, manifest_path).items()
    }
    incomplete_years = [year for year, version in manifest.items() if version is None]
    files = find_yearly_files(spark, landing, {*years, *incomplete_years})
    versions = {
        year: filesystem.fingerprint(spark, path) for year, path in files.items()
    }
    pending = {
        year: files[year]
        for year in files
        if force or manifest.get(year) != versions[year]
    }
    log.info(
        "taking in %s, skipping %s",
        sorted(pending),
        sorted(files.keys() - pending.keys()),
    )

    filesystem.write_json(spark, manifest_path, manifest | dict.fromkeys(pending))
    stations = write_table(stations, table_path(output, "stations"))
    affected_months = _replace_files(spark, pending, stations, table) if pending else []

    schema = _clean_and_enrich(
        read_observation_files(spark, files.values()), stations
    ).schema
    partition_filter = in_partitions(MONTH_KEY, affected_months)
    recomputed = monthly_summary(
        read_stored(spark, table, schema).filter(partition_filter)
    )
    summary = KeyedTable(
        spark, table_path(output, "monthly_summary"), recomputed.schema, SUMMARY_KEY
    )
    summary.rewrite(summary.read().filter(~partition_filter).unionByName(recomputed))
    filesystem.write_json(spark, manifest_path, manifest | versions)
    return summary.read()


def _clean_and_enrich(observations: DataFrame, stations: DataFrame) -> DataFrame:
    return enrich(stamp_ingestion(clean_readings(observations)), stations)


def _replace_files(
    spark: SparkSession, files: Mapping[int, str], stations: DataFrame, table: str
) -> set[tuple[int | None, ...]]:
    """Overwrite these files' partitions and return the affected months, including emptied ones."""
    observations = union_by_name(
        read_observation_files(spark, [path]).withColumn("file_year", lit(year))
        for year, path in files.items()
    )
    readings = _clean_and_enrich(observations, stations)
    partition_glob = f"{table}/year=*/month=*/file_year={{{','.join(map(str, files))}}}"

    def write_marker(path: str, has_rows: bool) -> None:
        filesystem.write_json(spark, f"{path}/{MARK}", {"holds_rows": has_rows})

    def truncate_partition(path: str) -> None:
        write_table(readings.drop(*FILE_PARTITIONS).limit(0), path)
        write_marker(path, has_rows=False)

    for path in filesystem.glob_paths(spark, partition_glob):
        if not filesystem.read_json(spark, f"{path}/{MARK}"):
            write_marker(path, has_rows=True)
    replace_partitions(readings, table, FILE_PARTITIONS)
    partitions = filesystem.glob_paths(spark, partition_glob)
    markers = {
        path: filesystem.read_json(spark, f"{path}/{MARK}") for path in partitions
    }
    run_concurrently(
        spark,
        truncate_partition,
        [path for path in partitions if markers[path].get("holds_rows")],
    )

    month_keys = {
        re.findall(r"/year=([^/]+)/month=([^/]+)/", path)[-1] for path in partitions
    }
    return {
        tuple(int(value) if value.isdigit() else None for value in key)
        for key in month_keys
    }
