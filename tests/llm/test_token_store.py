from pathlib import Path

import numpy as np
import pytest

from isohyet.llm.perfect_hash import PerfectHash
from isohyet.llm.token_store import TokenStore
from isohyet.llm.tokens import Encoder, tokenizer_file
from tests.llm import naive
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, frame

TOKENIZER_FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_file(TOKENIZER_FILE), end_id=2)


@pytest.fixture(scope="module")
def path(spark, encoder, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("tokens") / "a store")
    TokenStore.write(
        documents(spark, make_edge_case_rows()), store_path, encoder, keys_per_part=2
    )
    return store_path


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 65, 100_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) * 1024
    serialised = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialised).slots(keys)) == list(range(count))
    assert len(serialised) <= 100 + count / 2


def test_round_trips_all_rows_in_doc_id_order(spark, path):
    rows = make_edge_case_rows()
    actual = TokenStore.open(spark, path).read_all(spark).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in actual]
    expected = naive.encode_texts(TOKENIZER_FILE, [text for _, text in rows], 2)
    assert_rows(
        zip((row.doc_id for row in actual), ids),
        zip((row[0] for row in rows), expected),
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_doc_ids]

    shards = sorted(Path(path, "shards").iterdir(), key=lambda file: int(file.stem))
    assert np.concatenate(
        [np.fromfile(file, "<u2") for file in shards]
    ).tolist() == sum(ids, [])


def test_lookup_returns_first_row_per_id_and_skips_missing_ids(spark, path):
    store = TokenStore.open(spark, path)
    reversed_rows = (
        store.read_all(spark).dropna().orderBy("start", ascending=False).collect()
    )
    expected = {row.doc_id: row.ids for row in reversed_rows}
    assert {doc_id: store.get(doc_id).tobytes() for doc_id in expected} == expected
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1500))

    keys_df = frame(
        spark, "doc_id long", [(key,) for key in (5, 5, 21, None, *range(1000, 1500))]
    )
    assert_rows(
        store.fetch(keys_df).select("doc_id", "ids"),
        [(5, expected[5]), (21, expected[21])],
    )


def test_supports_multiple_shards_and_token_ids_exceeding_uint16(
    spark, folder, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    uint32_encoder = Encoder.from_file(tokenizer_file(TOKENIZER_FILE), end_id=70_000)
    store = TokenStore.write(
        documents(spark, [(n, "") for n in range(40)]), f"{folder}/s", uint32_encoder
    )
    assert len(list(Path(folder, "s", "shards").iterdir())) > 1
    assert_rows(store.read_all(spark).drop("ids"), [(n, n, 1) for n in range(40)])
    assert store.get(33).tolist() == [70_000]


def test_empty_store_returns_no_rows(spark, folder, encoder):
    store = TokenStore.write(documents(spark, []), f"{folder}/s", encoder)
    assert store.read_all(spark).count() == 0
    assert store.get(1) is None


def test_write_rejects_existing_path_and_open_rejects_incomplete_store(
    spark, folder, encoder
):
    with pytest.raises(FileExistsError):
        TokenStore.write(documents(spark, []), folder, encoder)
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, folder)
