"""Read and write raw text files: yearly observation CSVs and a fixed-width station list.

A landing folder contains ``stations.txt`` and, for each year, ``2024.csv``, ``2024.csv.gz`` or a
``file_year=2024`` directory of part files. Gzip is not splittable, so large years should arrive
uncompressed or as part files. If a year has several variants, the newest supersedes the others.
"""

import logging
import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType

from isohyet import schemas
from isohyet.functions.parsing import parse_decimal, parse_integer
from isohyet.sources import filesystem
from isohyet.sources.tables import BATCH_BYTES

log = logging.getLogger(__name__)

STATION_FILE = "stations.txt"

# Matches the prefix or suffix around the year in each file variant's name.
_YEAR_AFFIX_PATTERN = r"^file_year=|\.csv(\.gz)?$"

# Fixed-width layout of a station line: (1-based start position, length).
STATION_LAYOUT = {
    "station_id": (1, 11),
    "latitude": (13, 8),
    "longitude": (22, 9),
    "elevation": (32, 6),
    "state": (39, 2),
    "name": (42, 30),
    "gsn_flag": (73, 3),
    "hcn_flag": (77, 3),
    "wmo_id": (81, 5),
}


def parse_observation_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into a typed observation, even if it is malformed.

    Empty, missing and unparseable fields become null, and extra fields are ignored. The format has
    no quoting, so lines are split directly: a CSV parser would interpret quotes, and would fail on
    concatenated lines with too many fields.
    """
    schema = schemas.OBSERVATIONS

    def parse_field(index: int) -> Column:
        text = get("fields", index)
        if schema[index].dataType == IntegerType():
            return parse_integer(text)
        return when(text != "", text)

    return (
        lines.filter(trim("line") != "")
        .select(split("line", ",", len(schema) + 1).alias("fields"))
        .select(
            *(parse_field(index).alias(name) for index, name in enumerate(schema.names))
        )
    )


def station_field(name: str) -> Column:
    """Extract a field from a station ``line``. Blank text is '' and an invalid number is null."""
    text = trim(substring("line", *STATION_LAYOUT[name]))
    is_numeric = schemas.STATIONS[name].dataType == DoubleType()
    return (parse_decimal(text) if is_numeric else text).alias(name)


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into a typed station record."""
    return lines.select(*map(station_field, STATION_LAYOUT))


def read_observation_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read headerless observation CSVs, uncompressed or gzipped, into one DataFrame.

    A gzip file is decompressed by a single task, so its lines are rebalanced before parsing.
    """
    paths = list(paths)
    gzip_paths = [path for path in paths if path.endswith(".gz")]
    plain_paths = [path for path in paths if path not in gzip_paths]
    lines = spark.read.text(plain_paths, recursiveFileLookup=True)
    if gzip_paths:
        lines = lines.union(spark.read.text(gzip_paths).hint("rebalance"))
    return parse_observation_lines(lines.toDF("line"))


def stream_observation_files(
    spark: SparkSession,
    folder: str,
    output: str,
    new_file_suffix: str = ".csv",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream observations from ``folder``, ingesting exactly one file variant per year.

    The variant selected for each year is recorded in a manifest in ``output``. A stream cannot
    retract rows, so it is an error if another variant supersedes it. A running stream accepts new
    part files of known years, and new years whose file name ends in ``new_file_suffix``. Any other
    file fails the query and is compared with the other variants of its year on restart.
    """
    variants = _list_file_variants_by_year(spark, folder, "*")
    manifest_path = f"{output}/streamed_files.json"
    names_by_year = {
        year: list(map(posixpath.basename, paths)) for year, paths in variants.items()
    }
    manifest = filesystem.read_json(spark, manifest_path)
    selected = manifest.get("taken", {})
    for year, names in names_by_year.items():
        auto_selected = [
            name for name in names if name == year + manifest.get("new_files", "")
        ]
        if selected.setdefault(year, (auto_selected or names)[-1]) != names[-1]:
            raise ValueError(
                f"{names[-1]} supersedes streamed rows; ingest it incrementally"
            )
    filesystem.write_json(
        spark, manifest_path, {"taken": selected, "new_files": new_file_suffix}
    )

    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    name = regexp_extract(path, "/(file_year=[^/]*|[^/]*$)", 1)
    is_new = ~regexp_replace(name, _YEAR_AFFIX_PATTERN, "").isin(
        list(selected)
    ) & name.endswith(new_file_suffix)
    should_ingest = (
        when(name.isin(list(selected.values())) | is_new, True)
        .when(
            name.isin(
                [
                    superseded
                    for names in names_by_year.values()
                    for superseded in names[:-1]
                ]
            ),
            False,
        )
        .otherwise(
            raise_error(concat(name, lit(" has landed; start the stream again")))
        )
    )
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    lines = reader.text(_yearly_pattern(folder, "*"), recursiveFileLookup=True)
    return parse_observation_lines(lines.filter(should_ingest).toDF("line"))


def read_station_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(filesystem.require_path(spark, path, "station file")).toDF(
        "line"
    )


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    return parse_station_lines(read_station_lines(spark, path))


def _yearly_pattern(folder: str, year: str) -> str:
    return f"{folder}/{{{year}.csv,{year}.csv.gz,file_year={year}}}"


def _list_file_variants_by_year(
    spark: SparkSession, folder: str, year_glob: str
) -> dict[str, list[str]]:
    """List the file variants of each year matching ``year_glob``, from oldest to newest."""
    variants = {}
    for path in filesystem.glob_paths_by_mtime(
        spark, _yearly_pattern(folder, year_glob)
    ):
        variants.setdefault(
            re.sub(_YEAR_AFFIX_PATTERN, "", posixpath.basename(path)), []
        ).append(path)
    for *superseded, latest in variants.values():
        if superseded:
            log.warning("%s supersedes %s", latest, ", ".join(superseded))
    return variants


def find_yearly_files(
    spark: SparkSession, folder: str, years: Iterable[int]
) -> dict[int, str]:
    """Return the path of the latest file variant for each year.

    Years without a file are skipped. Raises ``FileNotFoundError`` if no year has one.
    """
    years, paths_by_year = sorted(years), {}
    for year in years:
        if variants := _list_file_variants_by_year(spark, folder, str(year)):
            paths_by_year[year] = variants[str(year)][-1]
        else:
            log.warning("skipping %d, which has no file in %s", year, folder)
    if not paths_by_year:
        raise FileNotFoundError(f"no file of readings for any of {years} in {folder}")
    return paths_by_year


def land_observation_lines(
    lines: DataFrame, folder: str, compression: str = "none"
) -> list[str]:
    """Write ``(file_year, line)`` rows as text partitioned by year and return the partition paths.

    Dynamic partition overwrite replaces only the years in ``lines``; other files are untouched.
    """
    (
        lines.select("file_year", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_year")
        .text(folder, compression=compression)
    )
    return filesystem.glob_paths(lines.sparkSession, f"{folder}/file_year=*")


def land_station_lines(lines: DataFrame, folder: str) -> str:
    """Write ``line`` rows as the folder's station file and return its path."""
    path = f"{folder}/{STATION_FILE}"
    lines.select("line").write.mode("overwrite").text(path)
    return path
