"""Predefined queries over a directory of tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
write to a new directory under ``spark.checkpoint.dir``, which is retained because the result reads
from it. Companion ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
