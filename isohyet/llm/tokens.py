"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word once per batch group."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from isohyet.llm import ragged

# Byte budget for the texts that share one word dictionary.
DICTIONARY_BYTES = 40 * 2**20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE = "It's  a test, isn't it. \n\nÉté 2024,5 km.\tok  end.\n"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins, and between a lowercase letter and a comma or period."""
    data, offsets = ragged.get_string_buffers(texts)
    current = data[2:]
    prev = data[1:-1]
    second_prev = data[:-2]
    maybe_space = np.logical_or.reduce(
        [second_prev == byte for byte in _WIDE_SPACE_BYTES]
    )
    after_non_space = (prev > ord(" ")) & ~(maybe_space & (prev >= 0x80))
    after_lowercase = (prev >= ord("a")) & (prev <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        (current == ord(" ")) | (current == ord("\n"))
    ) & after_non_space
    is_boundary[2:-1] |= (
        (current == ord(",")) | (current == ord("."))
    ) & after_lowercase
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


@dataclass(frozen=True)
class ChunkedRows:
    """A record batch whose texts are encoded as indices into a dictionary of chunks."""

    batch: pa.RecordBatch
    places: pa.Array
    offsets: np.ndarray

    def expand(self, chunk_values: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each chunk in ``chunk_values`` and return flattened values and row offsets."""
        values = chunk_values.take(self.places)
        return values.flatten().to_numpy(), values.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def dictionary_encode_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, list[ChunkedRows]]]:
    """Split texts into word-sized chunks and yield each dictionary with the batches that use it."""
    return map(
        _build_shared_dictionary, ragged.group_batches(batches, DICTIONARY_BYTES)
    )


def _build_shared_dictionary(
    batches: list[pa.RecordBatch],
) -> tuple[pa.Array, list[ChunkedRows]]:
    chunks, offsets = zip(*(_split_into_chunks(batch["text"]) for batch in batches))
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    bounds = ragged.lengths_to_offsets([len(batch_chunks) for batch_chunks in chunks])
    indices = [encoded.indices[start:end] for start, end in zip(bounds, bounds[1:])]
    return encoded.dictionary, list(map(ChunkedRows, batches, indices, offsets))


def decode_utf8(chunks: pa.Array) -> list[str]:
    """Decode chunks to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and its end-of-document token id.

    The tokenizer adds no special tokens and treats any in the input as ordinary text. It must not
    merge across word boundaries, which holds for common byte-pair encoding (BPE) vocabularies.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load a tokenizer file on the driver. Executors receive it by broadcast."""
        encoder = cls(Path(path).read_text(encoding="utf-8"), end_id)
        [(_, ids, _)] = encoder.encode([pa.record_batch({"text": [_PROBE]})])
        expected = _load_tokenizer(encoder.definition).encode(
            _PROBE, add_special_tokens=False
        )
        if ids[:-1].tolist() != expected.ids:
            raise ValueError(
                f"the tokenizer at {path} does not encode words independently"
            )
        return encoder

    @property
    def id_count(self) -> int:
        return max(_load_tokenizer(self.definition).get_vocab_size(), self.end_id + 1)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices, each with its flattened token ids and the offset of each text."""
        for chunks, chunked_batches in dictionary_encode_chunks(batches):
            chunk_token_ids = self._encode_chunks(chunks)
            for rows in chunked_batches:
                ids, offsets = rows.expand(chunk_token_ids)
                terminated_ids = np.insert(ids, offsets[1:], self.end_id)
                yield rows.batch, terminated_ids, offsets + np.arange(len(offsets))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        tokenizer = _load_tokenizer(self.definition)
        ids = [np.empty(0, "<u4")]
        lengths = np.zeros(len(chunks), np.int64)
        for span in ragged.slices_within_budget(
            pc.binary_length(chunks).to_numpy(), 4096
        ):
            words = decode_utf8(chunks[span])
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            lengths[span] = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(words)
            )
        return ragged.to_list_array(
            np.concatenate(ids), ragged.lengths_to_offsets(lengths)
        )
