"""Multi-string Burrows-Wheeler transforms (BWTs) and BWT merging by interleave refinement.

An interleave gives the order of the input BWTs' rows in the BWT of all strings combined (Holt and
McMillan, 2014). It is initially sorted by the first symbol of each suffix, and each pass extends
the sorted prefix. Rows that remain tied after a pass form a block that shares that prefix (Egidi
and Manzini, 2017). Merging neither reads the text nor sorts the suffixes from scratch.

The cited algorithms advance one symbol per pass. This implementation uses prefix doubling: each
row points to the row of the suffix that starts where its sorted prefix ends.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from isohyet.llm.ragged import lengths_to_offsets, run_starts

# String terminator. Terminators are distinct and sort by position. Byte b is encoded as b + 1.
END = 0

# Three ranks must fit in one 64-bit sort key.
_RANK_BITS = 21
MAX_SYMBOLS = 2**_RANK_BITS - 257


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted suffix order."""

    symbols: np.ndarray
    positions: np.ndarray


class Interleave(NamedTuple):
    """The merged row order of several BWTs, with rows numbered consecutively across the inputs.

    ``common`` is each row's longest common prefix (LCP) length with the previous row, rounded down
    to the depth of a pass. It equals the final depth if and only if the LCP is at least that long.
    """

    rows: np.ndarray
    common: np.ndarray


def _initial_ranks(symbols: np.ndarray) -> np.ndarray:
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(f"at most {MAX_SYMBOLS} symbols can be ranked at once")
    end_positions = np.flatnonzero(symbols == END)
    ranks = symbols.astype(np.uint64) + len(end_positions)
    ranks[end_positions] = np.arange(len(end_positions))
    return ranks


def transform(text: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of concatenated strings, each terminated by ``END``."""
    bits = (len(text) + 256).bit_length()
    ranks_per_key, depth = 64 // bits - 1, 1
    ranks = _initial_ranks(text)
    text_positions = np.arange(len(text), dtype=np.uint64)
    while True:
        keys = ranks << bits
        for slot in range(1, ranks_per_key):
            shifted_ranks = ranks[slot * depth :]
            keys[: len(shifted_ranks)] |= shifted_ranks
            keys <<= bits
        keys |= text_positions
        keys.sort()
        suffix_array = (keys & 2**bits - 1).view(np.int64)
        is_block_start = run_starts(keys >> bits)
        if is_block_start.all():
            return BurrowsWheelerTransform(text[suffix_array - 1], suffix_array)
        ranks[suffix_array] = np.cumsum(is_block_start, dtype=np.uint64)
        depth *= ranks_per_key


def merge(transforms: Sequence[BurrowsWheelerTransform], depth: int) -> Interleave:
    """Interleave BWTs so that their suffixes are sorted by the first ``depth`` symbols."""
    offsets = lengths_to_offsets([len(bwt.symbols) for bwt in transforms])
    # Inverse LF mapping: the k-th row starting with a symbol maps to its k-th occurrence in the BWT.
    next_rows = np.concatenate(
        [
            offset + np.argsort(bwt.symbols, kind="stable")
            for offset, bwt in zip(offsets, transforms)
        ]
    )
    symbol_ranks = _initial_ranks(
        np.concatenate([bwt.symbols for bwt in transforms])[next_rows]
    )
    block_ids = symbol_ranks.copy()
    jump_rows = next_rows
    prefix_length = 1
    rows = np.argsort(block_ids, kind="stable")
    lcp = np.where(run_starts(block_ids[rows]), 0, prefix_length)
    for depth_bit in map(int, f"{depth:b}"[1:]):
        keys = block_ids << _RANK_BITS | block_ids[jump_rows]
        jump_rows = jump_rows[jump_rows]
        prefix_length = 2 * prefix_length + depth_bit
        if depth_bit:
            keys = keys << _RANK_BITS | symbol_ranks[jump_rows]
            jump_rows = next_rows[jump_rows]
        # The keys of each BWT are already sorted, so this only merges a few sorted runs.
        rows = np.argsort(keys, kind="stable")
        is_block_start = run_starts(keys[rows])
        block_ids[rows] = np.cumsum(is_block_start, dtype=np.uint64)
        np.maximum(lcp, ~is_block_start * prefix_length, out=lcp)
    return Interleave(rows, lcp)
