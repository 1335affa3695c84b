"""Compute the distinct word shingles of each text as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from isohyet.llm import ragged
from isohyet.llm.words import split_words

# Words up to this many bytes use a vectorised hash that reads eight bytes at a time.
_SHORT_WORD_BYTES = 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = ragged.get_string_buffers(words)
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    rows = np.arange(len(words))
    starts = offsets[:-1]
    remaining = np.diff(offsets).astype(np.uint64)
    hashes = remaining * _MULTIPLIER
    for _ in range(_SHORT_WORD_BYTES // 8):
        hashes[rows] = ragged.mix64(
            hashes[rows] ^ blocks[starts] << 64 - 8 * remaining.clip(0, 8)
        )
        pending = np.flatnonzero(remaining > 8)
        rows = rows[pending]
        starts = starts[pending] + 8
        remaining = remaining[pending] - 8
    for row in rows.tolist():
        hashes[row] = xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened sets of shingle hashes and the offset of each text's set.

    A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
    """
    words, offsets = split_words(texts)
    padded = np.insert(_hash_words(words), np.repeat(offsets[1:], shingle_size - 1), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * _MULTIPLIER + padded[shift : shift + len(window_hashes)]
        )

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    hashes = ragged.mix64(window_hashes[ragged.concat_ranges(starts, shingle_counts)])
    shingle_offsets = ragged.lengths_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, shingle_offsets[1:-1]):
        text_hashes.sort()
    distinct_mask = ragged.run_starts(hashes)
    distinct_mask[shingle_offsets[:-1][shingle_counts > 0]] = True
    return (
        hashes[distinct_mask],
        ragged.lengths_to_offsets(distinct_mask)[shingle_offsets],
    )
