"""Writers for job reports: tables as Parquet and metrics as JSON."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from isohyet.session import run_concurrently
from isohyet.sources import filesystem
from isohyet.sources.parquet import write_table
from isohyet.sources.tables import table_path

log = logging.getLogger(__name__)


def save_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite each table's ``<name>.parquet`` concurrently and read the tables back."""

    def save_table(name: str) -> DataFrame:
        return write_table(tables[name], table_path(output_dir, name))

    stored_tables = dict(zip(tables, run_concurrently(spark, save_table, tables)))
    log.info("wrote %s to %s", ", ".join(tables), output_dir)
    return stored_tables


def save_metrics(
    spark: SparkSession, output_dir: str, name: str, metrics: dict[str, Any]
) -> None:
    """Log ``metrics`` and write them to ``<name>.json``, overwriting any existing file."""
    log.info("%s: %s", name, metrics)
    filesystem.write_json(spark, f"{output_dir}/{name}.json", metrics)
