"""Helpers for small files and scratch directories on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, percent-encoded URI for use by other tools."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def uri_to_path(uri: str) -> str:
    """Decode a URI into a path that Spark's readers accept."""
    return unquote(uri)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``FileNotFoundError`` naming ``what``."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_paths_by_mtime(spark: SparkSession, pattern: str) -> list[str]:
    """Return glob matches by ascending modification time. On a tie, shorter paths sort last."""
    fs, hadoop_path = _locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    mtimes = {
        status.getPath().toString(): status.getModificationTime() for status in statuses
    }
    return sorted(mtimes, key=lambda path: (mtimes[path], -len(path)))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by size and modification time, for change detection."""
    fs, hadoop_path = _locate(spark, path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{size}@{fs.getFileStatus(hadoop_path).getModificationTime()}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Overwrite a small file. No checksum file is written, so it can be edited by hand."""
    fs, hadoop_path = _locate(spark, path)
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file. Return {} if it is missing or an interrupted write left it empty."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()) or b"{}")
    finally:
        stream.close()


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one: executors on other machines could not reach a
    temporary folder on this one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isohyet-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new staging directory, deleted on success and kept for recovery on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
