"""Test that results are unchanged when each task fails once after emitting partial output."""

import pytest
from pyspark import TaskContext

from isohyet.llm import frames, queries
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows


@pytest.mark.parametrize(
    "query", [queries.store_token_ids, queries.pack_sequences, queries.scan_licences]
)
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, query):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = query(spark, str(tmp_path)).toArrow()
    original_map_batches = frames.map_batches

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    (tmp_path / "lost").touch()
                    raise RuntimeError("a made-up loss of this task")

        return original_map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(frames, "map_batches", map_and_fail_once)
    assert_rows(query(spark, str(tmp_path)), expected)
    assert (tmp_path / "lost").exists()
