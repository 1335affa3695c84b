"""Readers for tables in a data directory. Table ``t`` is the file or directory ``t.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from isohyet import schemas
from isohyet.functions.numeric import nan_to_null
from isohyet.sources import filesystem
from isohyet.sources.parquet import with_pending_changes

# Streams process a backlog in micro-batches of this size to limit reprocessing after a restart.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return filesystem.require_path(spark, table_path(data_dir, name), f"table '{name}'")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's current rows with its declared schema, raising if the table is missing.

    The schema of ``observations`` is inferred from its files instead, because it may be either the
    raw archive or the parsed and enriched table written by an ingestion job.
    """
    path = _require_table_path(spark, data_dir, name)
    if name == "observations":
        return with_pending_changes(spark.read.parquet(path), path)
    schema = schemas.TABLES[name]
    base_df = spark.read.schema(schema).parquet(path)
    return with_pending_changes(base_df, path).select(schema.names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    The table must be append-only. Year-partitioned tables only qualify if written by a streaming
    file sink, and are then read with the schema the sink wrote. Other year-partitioned tables are
    rejected, because rewriting a month would emit its rows again as duplicates.
    """
    path = _require_table_path(spark, data_dir, name)
    schema = schemas.TABLES[name]
    if filesystem.glob_paths(spark, f"{path}/year=*"):
        if not filesystem.exists(spark, f"{path}/_spark_metadata"):
            raise ValueError(
                f"{path} is rewritten by its job, so it cannot be read as a stream"
            )
        schema = read_table(spark, data_dir, name).schema
    if filesystem.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def read_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily station series, replacing NaN with null."""
    cleaned_cols = {
        name: nan_to_null(name) for name in (*schemas.COORDINATES, *schemas.MEASURES)
    }
    return read_table(spark, data_dir, "station_days").withColumns(cleaned_cols)


def read_rain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read gridded daily precipitation, replacing NaN and negative fill values with null."""
    precipitation = nan_to_null("precipitation_mm")
    grid_df = read_table(spark, data_dir, "rain_grid")
    return grid_df.withColumn(
        "precipitation_mm", when(precipitation >= 0, precipitation)
    )
