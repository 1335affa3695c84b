"""Tests for the built-in corpus queries against the sample tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from isohyet.llm import queries, queries_sql
from tests.llm import naive
from tests.support import assert_rows


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet").to_pandas().sort_values("doc_id")
    )


def to_pandas_by_doc_id(df, expected_schema: str):
    assert df.schema.simpleString() == f"struct<{expected_schema.replace(' ', '')}>"
    return df.toPandas().sort_values("doc_id", kind="stable").reset_index(drop=True)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def folds(docs) -> np.ndarray:
    return np.array([zlib.crc32(str(doc_id).encode()) % 5 for doc_id in docs.doc_id])


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.group_near_duplicates]
)
def test_query_matches_sql(spark, data_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def test_likelihood_beats_unigram_baseline_on_held_out_documents(spark, data_dir, docs):
    actual = to_pandas_by_doc_id(
        queries.score_likelihood(spark, data_dir),
        "doc_id: bigint, held_out: boolean, n_tokens: bigint, n_known: bigint,"
        " train_tokens: bigint, base_score: double, score: double",
    )
    assert list(actual.held_out) == list(folds(docs) == 1)
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.95


def test_packed_segment_checksums_match_reference(spark, data_dir, docs):
    actual = to_pandas_by_doc_id(
        queries.pack_sequences(spark, data_dir),
        "doc_id: bigint, start: bigint, length: bigint, ids_crc32: bigint, doc_tokens: bigint,"
        " sequence_id: bigint, offset: bigint",
    )
    tokens_by_doc = dict(
        zip(docs.doc_id, naive.encode_texts("word_bpe_49k.json", docs.text, 1))
    )
    for segment in actual.itertuples():
        expected_ids = tokens_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(pack_token_ids(expected_ids))
    assert actual.length.sum() == sum(map(len, tokens_by_doc.values()))
    assert set(actual.groupby("sequence_id").length.sum().iloc[:-1]) == {2048}


def test_repeated_passage_removal_matches_reference(spark, small_data_dir):
    actual = to_pandas_by_doc_id(
        queries.remove_repeated_passages(spark, small_data_dir),
        "doc_id: bigint, n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string",
    )
    rows = queries.read(spark, small_data_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in naive.remove_duplicate_spans(
            rows, 400
        )
    ]
    assert_rows(actual.itertuples(index=False), expected)


def test_stored_token_ids_match_reference(spark, data_dir, docs):
    actual = to_pandas_by_doc_id(
        queries.store_token_ids(spark, data_dir),
        "doc_id: bigint, start: bigint, n_tokens: bigint, ids_crc32: bigint",
    )
    expected = naive.encode_texts("byte_bpe_50k.json", docs.text, 2)
    assert list(actual.ids_crc32) == [
        zlib.crc32(pack_token_ids(ids)) for ids in expected
    ]
    assert list(actual.start + actual.n_tokens) == list(
        np.cumsum([len(ids) for ids in expected])
    )


def test_byte_pair_digests_match_reference(spark, data_dir, docs):
    actual = to_pandas_by_doc_id(
        queries.encode_byte_pairs(spark, data_dir),
        "doc_id: bigint, n_tokens: bigint, ids_sha256: string, decoded_sha256: string",
    )
    expected = [
        ids[:-1] for ids in naive.encode_texts("byte_bpe_50k.json", docs.text, 0)
    ]
    assert list(actual.n_tokens) == list(map(len, expected))
    assert list(actual.ids_sha256) == [sha256(pack_token_ids(ids)) for ids in expected]
    assert list(actual.decoded_sha256) == [sha256(text.encode()) for text in docs.text]


def test_licence_labels_match_document_text(spark, data_dir, docs):
    actual = to_pandas_by_doc_id(
        queries.scan_licences(spark, data_dir),
        "doc_id: bigint, n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint,"
        " base_labels: string, labels: string, score: double",
    )
    assert list(actual.base_labels.str.contains("mit")) == list(
        docs.text.str.contains("MIT Lic")
    )
    assert list(actual["labels"].str.contains("gpl-3")) == list(
        docs.text.str.contains("GNU Gen")
    )
    assert not actual.base_labels.str.contains("gpl").any()
    assert list(actual.first_word.isna()) == list(actual.n_base == 0)


def test_language_identification_accuracy_on_held_out_documents(spark, data_dir, docs):
    actual = to_pandas_by_doc_id(
        queries.identify_languages(spark, data_dir),
        "doc_id: bigint, held_out: boolean, lang_pred: string, score: double",
    )
    assert list(actual.held_out) == list(folds(docs) == 0)
    assert (actual.lang_pred == docs.lang.values)[actual.held_out].mean() >= 0.98
