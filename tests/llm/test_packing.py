import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from isohyet.llm import packing, tokens
from isohyet.llm.tokens import Encoder, tokenizer_file
from tests.llm import naive
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, physical_plan

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_file(WORDS), end_id=1)


def unpack_token_ids(data) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_distinct_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder.from_file(tokenizer_file(name), 1)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    text_strategy = st.text(list("aAs't.,1é́ß漢 \n\t\r\x1c\x85\xa0 　  ") + [" "] * 3)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=6))
    def assert_matches_tokenizer(texts):
        [(_, ids, offsets)] = encoder.encode([pa.record_batch({"text": texts})])
        actual = [
            doc_tokens.tolist()[:-1] for doc_tokens in np.split(ids, offsets[1:-1])
        ]
        assert actual == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts
        ]

    assert_matches_tokenizer()


def test_encodes_texts_exceeding_dictionary_size_limit(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "DICTIONARY_BYTES", 500)
    texts = [text or "" for _, text in make_edge_case_rows()]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=4)
    actual = np.concatenate([ids for _, ids, _ in encoder.encode(batches)])
    assert actual.tolist() == sum(naive.encode_texts(WORDS, texts, 1), [])


def test_rejects_tokenizer_requiring_full_text(folder):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{folder}/prefixed.json")
    with pytest.raises(ValueError, match="independently"):
        Encoder.from_file(f"{folder}/prefixed.json", 1)


@pytest.mark.parametrize("size", [2048, 37])
def test_sequences_are_full_and_contain_each_token_once(spark, encoder, size):
    rows = make_edge_case_rows()
    segments_df = packing.pack(documents(spark, rows), encoder, size)
    assert "Exchange hashpartitioning" not in physical_plan(segments_df)

    global_offset, rebuilt_docs = 0, []
    for segment in segments_df.orderBy("sequence_id", "offset").collect():
        assert (segment.sequence_id, segment.offset) == divmod(global_offset, size)
        assert (
            0
            < segment.length
            == len(unpack_token_ids(segment.ids))
            <= size - segment.offset
        )
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert rebuilt_docs[-1][:2] == (segment.doc_id, segment.doc_tokens)
        assert len(rebuilt_docs[-1][2]) == segment.start
        rebuilt_docs[-1][2].extend(unpack_token_ids(segment.ids))
        global_offset += segment.length
    expected = naive.encode_texts(WORDS, [text for _, text in rows], 1)
    assert_rows(
        rebuilt_docs, [(row[0], len(ids), ids) for row, ids in zip(rows, expected)]
    )


@pytest.mark.parametrize(("words", "last_length"), [(18, 16), (19, 4)])
def test_pads_only_last_sequence_unless_length_is_power_of_two(
    spark, encoder, words, last_length
):
    text = "a " * words
    segments_df = packing.pack(documents(spark, [(7, text)]), encoder, 16)
    first, last = (
        packing.assemble_sequences(segments_df, 9, 16).orderBy("sequence_id").collect()
    )
    [ids] = naive.encode_texts(WORDS, [text], 1)
    assert unpack_token_ids(first.ids) == ids[:16]
    assert unpack_token_ids(last.ids) == (ids[16:] + [9] * 16)[:last_length]
    assert last.boundaries == [(0, len(ids) - 16, 7, 16)]


def test_empty_input_returns_no_segments(spark, encoder):
    segments_df = packing.pack(documents(spark, []), encoder)
    assert (
        segments_df.count() == packing.assemble_sequences(segments_df, 0).count() == 0
    )
