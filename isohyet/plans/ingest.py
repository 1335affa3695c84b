"""Queries that read raw deliveries, write tables and upsert deliveries into them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from isohyet.jobs import delivery
from isohyet.jobs.ingest import ingest, ingest_incrementally
from isohyet.operators.cleaning import enrich, keep_years
from isohyet.plans import inputs
from isohyet.schemas import MONTH_KEY
from isohyet.sources import text_files
from isohyet.sources.filesystem import new_scratch_path
from isohyet.sources.parquet import write_table
from isohyet.sources.tables import read_rain_grid, read_table

log = logging.getLogger(__name__)

YEARS = range(2021, 2026)


def _land_delivery(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "landing")
    text_files.land_observation_lines(
        read_table(spark, data_dir, "observation_lines"), landing_dir
    )
    text_files.land_station_lines(
        read_table(spark, data_dir, "station_lines"), landing_dir
    )
    return landing_dir


def _read_delivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_files.parse_observation_lines(
        read_table(spark, data_dir, "observation_lines")
    )


def scan_observations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw observation lines to yearly CSV files and read them as one typed table."""
    lines = read_table(spark, data_dir, "observation_lines")
    files = text_files.land_observation_lines(lines, new_scratch_path(spark, "landing"))
    return text_files.read_observation_files(spark, files)


def scan_stations_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw station lines to a fixed-width file and read it as a typed table."""
    lines = read_table(spark, data_dir, "station_lines")
    path = text_files.land_station_lines(lines, new_scratch_path(spark, "landing"))
    return text_files.read_station_file(spark, path)


def scan_precipitation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gridded daily precipitation, with missing estimates normalized to null."""
    grid = read_rain_grid(spark, data_dir)
    log.info("the rain grid has %d rows", grid.count())
    return grid


def scan_processed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned archive partitioned by year and month, and read it back in full."""
    return write_table(
        inputs.readings(spark, data_dir), new_scratch_path(spark, "readings"), MONTH_KEY
    )


def scan_processed_years(
    spark: SparkSession, data_dir: str, first: int = 2023, last: int = 2024
) -> DataFrame:
    """Write the cleaned archive partitioned by year and month, and read back a range of years."""
    return keep_years(scan_processed_parquet(spark, data_dir), first, last)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the archive with station metadata and write it partitioned by year and month."""
    enriched = enrich(
        inputs.readings(spark, data_dir), read_table(spark, data_dir, "stations")
    )
    return write_table(enriched, new_scratch_path(spark, "observations"), MONTH_KEY)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered station list as an unpartitioned table."""
    stations = text_files.parse_station_lines(
        read_table(spark, data_dir, "station_lines")
    )
    return write_table(stations, new_scratch_path(spark, "stations"))


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the delivery and return the stored observation table."""
    return ingest(
        spark, YEARS, _land_delivery(spark, data_dir), new_scratch_path(spark, "ingest")
    )


def ingest_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three years, then the rest, force a reload of the latest, and return the summary."""
    paths = _land_delivery(spark, data_dir), new_scratch_path(spark, "ingest")
    ingest_incrementally(spark, YEARS[:3], *paths)
    ingest_incrementally(spark, YEARS, *paths)
    return ingest_incrementally(spark, YEARS[-1:], *paths, force=True)


def merge_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered readings into a stored copy of the archive."""
    output_dir = new_scratch_path(spark, "archive")
    delivery.store_archive(read_table(spark, data_dir, "observations"), output_dir)
    return delivery.merge_delivery(
        _read_delivered_readings(spark, data_dir), output_dir
    )


def merge_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered station file into a stored copy of the stations table."""
    output_dir = new_scratch_path(spark, "register")
    delivery.store_stations(read_table(spark, data_dir, "stations"), output_dir)
    return delivery.merge_station_file(
        read_table(spark, data_dir, "station_lines"), output_dir
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's feature table and return the rows the delivery inserts or updates."""
    archive = read_table(spark, data_dir, "observations")
    stations = read_table(spark, data_dir, "stations")
    output_dir = new_scratch_path(spark, "features")
    delivery.store_features(archive, stations, output_dir)
    return delivery.refresh_features(
        _read_delivered_readings(spark, data_dir), stations, output_dir
    )
