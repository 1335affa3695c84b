"""Helpers for building small test tables and comparing results."""

import gzip
import json
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isohyet.schemas import TABLES

NAN = float("nan")


def day(day_number: int) -> date:
    """Return the date for a 1-based day of 2023. Out-of-range values roll into other years."""
    return date(2023, 1, 1) + timedelta(day_number - 1)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing keys or trailing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, table_or_ddl: str, rows):
    schema = TABLES.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_file(folder: str, table: str, rows) -> None:
    """Write the rows as a new Parquet file in the table's directory."""
    path = f"{folder}/{table}.parquet"
    os.makedirs(path, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLES[table], rows),
        f"{path}/part-{len(os.listdir(path))}.parquet",
    )


def write_lines(path: str, lines, landed_at: int | None = None) -> None:
    """Write a text file, gzipped for ``.gz`` paths, and set its mtime to ``landed_at`` if given."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if path.endswith(".gz") else open)(
        path, "wt", encoding="utf-8"
    ) as file:
        file.writelines(f"{line}\n" for line in lines)
    if landed_at:
        os.utime(path, (landed_at, landed_at))


def read_json_lines(folder: str) -> list[dict]:
    files = sorted(Path(folder).rglob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def list_data_files(folder: str) -> set[str]:
    return {
        str(file.relative_to(folder)) for file in Path(folder).rglob("part-*.parquet")
    }


@contextmanager
def rows_written(folder: str) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of rows in new Parquet files by top-level name."""
    existing_files = list_data_files(folder)
    row_counts = Counter()
    yield row_counts
    for name in list_data_files(folder) - existing_files:
        row_counts[name.split(".")[0]] += pq.read_metadata(f"{folder}/{name}").num_rows


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = f"{data_dir}/{table}.parquet"
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                conn.read_parquet(files).create_view(table)
        return conn.sql(sql).to_arrow_table()


def sorted_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, round(value, 7) if isinstance(value, float) else value


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = left != left and right != right
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return False


def assert_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a tolerance of 1e-9."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, data_dir: str, sql: str) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_rows(actual, expected)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
