"""Byte-level byte-pair encoding (BPE) and decoding with Spark's higher-order functions.

A fold over a word's bytes merges the lowest-ranked adjacent pair until no ranked pair remains. Each
word in a bounded lookup table of frequent words is encoded once, and the table is then broadcast.
The remaining rare words are encoded inline, so the texts are never shuffled. Pretokenisation and
token id lookup run in Python.
"""

import base64
import json
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
    zip_with,
)

from isohyet.llm import frames, ragged
from isohyet.llm.expressions import concat_bytes, let
from isohyet.llm.tokens import ChunkedRows, decode_utf8, dictionary_encode_chunks
from isohyet.llm.words import frequent_words, vocabulary_indices

# Pretokenisation pattern for the rank files. Each match is encoded independently.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The fold is quadratic in word length, so longer words fall back to tiktoken.
MAX_FOLD_WORD_LENGTH = 512

# The fold packs each token into one integer. From high to low bits: the rank of its merge with the
# previous token, its position, and its id. The minimum value therefore identifies the next merge.
_ID_BITS = 20
_NO_RANK = _ID_MASK = 2**_ID_BITS - 1

# Spark map lookups are linear scans, so the rank map is split into this many small buckets.
_MAP_BUCKETS = 8191


def _large_literal(value, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which Spark parses once during planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _find_final_merge_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair that merges into ``token`` in any word, or more parts if it is unreachable."""
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        merge_ranks = [
            ranks.get(left + right, _NO_RANK) for left, right in pairwise(parts)
        ]
        if min(merge_ranks) == _NO_RANK:
            break
        index = merge_ranks.index(min(merge_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _decode_ids(ids: Column, tokens: list[bytes]) -> Column:
    table = _large_literal(
        [base64.b64encode(token).decode() for token in tokens], "array<binary>"
    )
    return concat_bytes(transform(ids, lambda rank: table.cast("array<string>")[rank]))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of byte strings ordered by rank. A token's rank is also its id."""

    pieces: list[bytes]

    def __post_init__(self) -> None:
        if len(self.pieces) > _NO_RANK:
            raise ValueError(f"a vocabulary can have at most {_NO_RANK} pieces")

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a file with one Base64 token and rank per line. Ranks must be contiguous from 0."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode_word(self, word: Column) -> Column:
        """Encode a word's bytes as token ids. On ties, the leftmost pair merges first."""
        by_byte, by_pair, by_word = self._rank_tables
        characters = split(F.decode(word, "ISO-8859-1"), "")
        byte_ids = transform(characters, lambda character: by_byte[F.ascii(character)])
        merged_ids = let(
            by_pair,
            lambda pair_ranks: let(
                byte_ids, lambda ids: _apply_merges(ids, pair_ranks)
            ),
        )
        whole_word_id = by_word[F.hex(word)]
        return when(whole_word_id.isNull(), merged_ids).otherwise(array(whole_word_id))

    @cached_property
    def _rank_tables(self) -> tuple[Column, Column, Column]:
        """Rank lookups for single bytes, token id pairs, and tokens that only match whole words."""
        ranks = {token: rank for rank, token in enumerate(self.pieces)}
        by_pair = [{} for _ in range(_MAP_BUCKETS)]
        by_word = {}
        for token, rank in ranks.items():
            match _find_final_merge_parts(token, ranks):
                case [left, right]:
                    pair_key = ranks[left] << _ID_BITS | ranks[right]
                    by_pair[pair_key % _MAP_BUCKETS][pair_key] = rank
                case [_, _, *_]:
                    by_word[token.hex().upper()] = rank
        return (
            _large_literal(
                [ranks.get(bytes([byte])) for byte in range(256)], "array<long>"
            ),
            _large_literal(by_pair, "array<map<string,long>>").cast(
                "array<map<long,long>>"
            ),
            _large_literal(by_word, "map<string,int>"),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes."""
        return _decode_ids(ids, self.pieces)

    def serialise(self, ids: Column) -> Column:
        """Serialise an array of token ids as little-endian unsigned 32-bit integers."""
        return _decode_ids(
            ids, [rank.to_bytes(4, "little") for rank in range(len(self.pieces))]
        )


def _apply_merges(ids: Column, pair_ranks: Column) -> Column:
    """Apply BPE merges to a word's byte-level token ids, one pair per step."""

    def pack_token(left_id: Column, position: Column, token_id: Column) -> Column:
        pair_key = shiftleft(left_id, _ID_BITS).bitwiseOR(token_id)
        rank = coalesce(pair_ranks[pair_key % _MAP_BUCKETS][pair_key], lit(_NO_RANK))
        return shiftleft(rank, 2 * _ID_BITS).bitwiseOR(position).bitwiseOR(token_id)

    def merge_pair(tokens: Column, right_token: Column, left_index: Column) -> Column:
        merged_id = shiftright(right_token, 2 * _ID_BITS)

        def update_token(token: Column, index: Column) -> Column:
            position = token.bitwiseAND(_ID_MASK << _ID_BITS)
            merged = pack_token(
                get(tokens, index - 1).bitwiseAND(_ID_MASK), position, merged_id
            )
            successor = pack_token(merged_id, position, token.bitwiseAND(_ID_MASK))
            return (
                when(index == left_index, merged)
                .when(index == left_index + 1, successor)
                .otherwise(token)
            )

        return transform(array_remove(tokens, right_token), update_token)

    def merge_best_pair(tokens: Column, _: Column) -> Column:
        def merge_if_ranked(min_token: Column) -> Column:
            left_index = array_position(tokens, min_token).cast("int") - 2
            merged = let(left_index, lambda index: merge_pair(tokens, min_token, index))
            return when(min_token < _NO_RANK << 2 * _ID_BITS, merged).otherwise(tokens)

        return let(array_min(tokens), merge_if_ranked)

    initial_tokens = transform(
        ids, lambda x, i: pack_token(get(ids, i - 1), shiftleft(i, _ID_BITS), x)
    )
    final_tokens = aggregate(ids, initial_tokens, merge_best_pair)
    return transform(final_tokens, lambda token: token.bitwiseAND(_ID_MASK).cast("int"))


def _pretokenise(chunks: pa.Array) -> pa.ListArray:
    """Split each chunk into words, returned as bytes."""
    word_arrays = [
        pa.array(
            map(WORD_PATTERN.findall, decode_utf8(chunks[chunk_slice])),
            pa.list_(pa.binary()),
        )
        for chunk_slice in ragged.slices_within_budget(
            pc.binary_length(chunks).to_numpy(), 2**16
        )
    ]
    return pa.chunked_array(word_arrays, pa.list_(pa.binary())).combine_chunks()


def _count_words(batches):
    for chunks, slices in dictionary_encode_chunks(batches):
        words = _pretokenise(chunks)
        chunk_counts = sum(
            np.bincount(rows.places.to_numpy(), minlength=len(chunks))
            for rows in slices
        )
        word_counts = np.repeat(chunk_counts, words.value_lengths().to_numpy())
        yield pa.record_batch({"word": words.flatten(), "count": word_counts})


@dataclass(frozen=True)
class _WordIdLookup:
    words: pa.Array
    ids: pa.ListArray
    pieces: pa.Array

    @cached_property
    def _long_word_encoder(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self.pieces.to_pylist())}
        return tiktoken.Encoding(
            "word", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def ids_or_gaps(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or the placeholder ``[-1 - index]`` if not yet encoded."""
        indices = vocabulary_indices(words, self.words).copy()
        lengths = pc.binary_length(words).to_numpy()
        misses = np.flatnonzero((indices < 0) & (lengths <= MAX_FOLD_WORD_LENGTH))
        oversized = np.flatnonzero(lengths > MAX_FOLD_WORD_LENGTH)
        oversized_ids = [
            self._long_word_encoder.encode_ordinary(w)
            for w in decode_utf8(words.take(oversized))
        ]
        placeholders = ragged.to_list_array(
            (-1 - misses).astype(np.int32), np.arange(len(misses) + 1)
        )
        indices[np.concatenate([misses, oversized])] = len(self.ids) + np.arange(
            len(misses) + len(oversized)
        )
        return pa.concat_arrays(
            [self.ids, placeholders, pa.array(oversized_ids, placeholders.type)]
        ).take(indices)


def _split_at_unencoded_words(
    rows: ChunkedRows, chunk_ids: pa.ListArray, words: pa.Array
) -> pa.RecordBatch:
    """Split each text into its unencoded words and the runs of token ids around them."""
    ids, offsets = rows.expand(chunk_ids)
    misses = np.flatnonzero(ids < 0)
    miss_offsets = np.searchsorted(misses, offsets)
    run_offsets = np.insert(
        misses - np.arange(len(misses)), miss_offsets, offsets - miss_offsets
    )
    runs = ragged.to_list_array(ids[ids >= 0], run_offsets)
    return pa.record_batch(
        {
            "doc_id": rows.batch["doc_id"],
            "runs": ragged.to_list_array(runs, miss_offsets + np.arange(len(offsets))),
            "rare": ragged.to_list_array(words.take(-1 - ids[misses]), miss_offsets),
        }
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_lookup_words: int = 2**19
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without special tokens.

    ``max_lookup_words`` limits the broadcast table and does not affect the result. Null or empty
    text produces no ids. Rows with a null or duplicate id are each encoded, extra columns are
    ignored, and empty input produces an empty result.
    """
    texts = docs.select(frames.doc_id(), frames.text_or_empty())
    partial_counts = frames.map_batches(
        texts.select("text"), _count_words, "word binary, count long"
    )
    word_counts = frames.stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    encoded_word = vocabulary.encode_word(col("word")).alias("ids")
    table = (
        frequent_words(word_counts, max_lookup_words)
        .select("word", encoded_word)
        .toArrow()
    )
    ids = table["ids"].cast(pa.list_(pa.int32())).combine_chunks()
    lookup = _WordIdLookup(
        table["word"].combine_chunks(), ids, pa.array(vocabulary.pieces)
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(lookup)

    def look_up_token_ids(batches):
        for chunks, slices in dictionary_encode_chunks(batches):
            words_by_chunk = _pretokenise(chunks)
            words = words_by_chunk.flatten()
            ids_by_word = broadcast_lookup.value.ids_or_gaps(words)
            chunk_offsets = ids_by_word.offsets.to_numpy()[
                words_by_chunk.offsets.to_numpy()
            ]
            chunk_ids = ragged.to_list_array(ids_by_word.flatten(), chunk_offsets)
            yield from (
                _split_at_unencoded_words(rows, chunk_ids, words) for rows in slices
            )

    def append_encoded_word(run: Column, word: Column) -> Column:
        return when(word.isNull(), run).otherwise(
            concat(run, vocabulary.encode_word(word))
        )

    schema = "doc_id long, runs array<array<int>>, rare array<binary>"
    partially_encoded = frames.map_batches(texts, look_up_token_ids, schema)
    token_ids = flatten(zip_with("runs", "rare", append_encoded_word))
    return partially_encoded.select("doc_id", token_ids.alias("ids"))
