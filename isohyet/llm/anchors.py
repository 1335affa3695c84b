"""Minimizer-based text segmentation that gives identical windows the same key at any position.

A window's anchor (minimizer) is its fixed-size substring with the lowest hash (Schleimer, Wilkerson
and Aiken, 2003), so it depends only on the window's content. Adjacent windows usually share an
anchor. A segment is the span covered by such a run of windows. Every window is in exactly one run.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Process windows in blocks that fit in the CPU cache.
_BLOCK_WINDOWS = 2**15

# Yield runs in batches, since a text of one repeated byte produces a run for every window.
_RUNS_AT_ONCE = 2**16


class Segments(NamedTuple):
    """The text row index, start and end byte offsets, and anchor offset of each segment."""

    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def anchor_size(window: int) -> int:
    """Return the largest power of two up to half the window size."""
    return 1 << max(1, window // 2).bit_length() - 1


def _find_window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    hashes, size = data.astype(np.uint32) + 1, 1
    while size < anchor_size(window):
        mixed = hashes * np.uint32(0x9E3779B1)
        mixed ^= mixed >> 15
        hashes = mixed[:-size] * np.uint32(0x85EBCA6B) + mixed[size:]
        size = 2 * size

    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    num_candidates = window - size + 1
    num_compared = 1
    while num_compared < num_candidates:
        step = min(num_compared, num_candidates - num_compared)
        minima = np.minimum(minima[:-step], minima[step:])
        num_compared = num_compared + step
    return minima & 2**31 - 1


def _iter_anchor_runs(
    data: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield batches of (run starts, anchors, next window index), ignoring text boundaries."""
    num_windows = len(data) - window + 1
    runs = np.empty((2, 0), np.int64)
    for block_start in range(0, num_windows, _BLOCK_WINDOWS):
        block = data[block_start : block_start + _BLOCK_WINDOWS + window - 1]
        anchors = block_start + _find_window_anchors(block, window)
        run_starts = np.flatnonzero(
            np.diff(anchors, prepend=runs[1, -1] if block_start else -1)
        )
        runs = np.hstack([runs, [block_start + run_starts, anchors[run_starts]]])
        if runs.shape[1] > _RUNS_AT_ONCE:
            yield *runs[:, :-1], runs[0, -1]
            runs = runs[:, -1:]
    if runs.size:
        yield *runs, num_windows


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield bounded batches of segments for the texts in ``data`` delimited by ``offsets``."""
    for run_starts, anchors, stop in _iter_anchor_runs(data, window):
        starts = np.union1d(
            run_starts, offsets[(offsets > run_starts[0]) & (offsets < stop)]
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], stop) + window - 1, offsets[rows + 1])
        valid = np.flatnonzero(ends - starts >= window)
        segment_anchors = anchors[
            np.searchsorted(run_starts, starts[valid], "right") - 1
        ]
        yield Segments(rows[valid], starts[valid], ends[valid], segment_anchors)
