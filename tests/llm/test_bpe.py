import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from isohyet.llm import bpe
from isohyet.llm.tokens import tokenizer_file
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_rows, frame


def build_tiktoken_encoder(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    pattern = bpe.WORD_PATTERN.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "table_words"),
    [("byte_bpe_50k", 2**19), ("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 200)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, table_words):
    rng = random.Random(1)
    alphabet = "aaAs't.,=1é漢😀   \n\t\x1c\x85\xa0 "
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(alphabet, k=n % 60))) for n in range(600)
    ]
    rows += [
        (size, char * size) for size in (2, 3, 7, 511, 512, 513) for char in "a= é"
    ]
    vocabulary = bpe.Vocabulary.from_file(tokenizer_file(f"{name}.tiktoken"))
    actual = bpe.encode(documents(spark, rows), vocabulary, table_words).select(
        "doc_id",
        vocabulary.serialise(col("ids")).alias("ids"),
        vocabulary.decode(col("ids")).alias("text"),
    )
    encode = build_tiktoken_encoder(vocabulary).encode_ordinary
    texts = [(doc_id, text or "") for doc_id, text in rows]
    assert_rows(
        actual,
        [(n, np.array(encode(t), "<u4").tobytes(), t.encode()) for n, t in texts],
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    vocabulary = bpe.Vocabulary([b"a", b"b", b"c", b"bc", b"ab", b"aa", b"cca"])
    words = frame(
        spark, "word binary", [(b"abc",), (b"aaa",), (b"a",), (b"cca",), (b"ccab",)]
    )
    actual = words.select(vocabulary.encode_word(col("word")).alias("ids")).collect()
    assert [row.ids for row in actual] == [[0, 3], [5, 0], [0], [6], [2, 2, 4]]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encode_handles_input_without_words(spark, rows):
    actual = bpe.encode(documents(spark, rows), bpe.Vocabulary([b"a"]))
    assert_rows(actual, [(doc_id, []) for doc_id, _ in rows])
