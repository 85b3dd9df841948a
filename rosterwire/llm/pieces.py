"""Split texts into overlapping segments, so that identical windows always fall in segments with the same anchor.

A window's anchor is the hash of its minimizer: the substring of a given size that has the lowest hash
(Schleimer et al., 2003; Roberts et al., 2004). A segment is a run of consecutive windows with the same anchor.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from rosterwire.llm.arrays import sliding_uint64, concat_ranges, find_runs, mix64

_BATCH_WINDOWS = 15 * 1024
# An odd number near 2 ** 64 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by repeatedly doubling the span that each hash covers."""
    hashes, span = (sliding_uint64(data)[:-7], 8) if size >= 8 else (mix64(data), 1)
    while span < size:
        shift = min(span, size - span)
        mixed = hashes[:-shift] * np.uint64(_HASH_MULTIPLIER + 2 * span)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[shift:]
        hashes, span = mixed, span + shift
    return hashes * np.uint64(_HASH_MULTIPLIER)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = np.minimum(values[:-shift], values[shift:])
        span = span + shift
    return values


def _minimizers(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the first window, minimizer offset and minimizer hash for each run of windows that share a minimizer."""
    offsets = np.arange(_BATCH_WINDOWS + window, dtype=np.uint64)
    offset_mask = np.uint64(2 ** len(offsets).bit_length() - 1)
    runs = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _BATCH_WINDOWS):
        hashes = _substring_hashes(
            data[start : start + _BATCH_WINDOWS + window - 1], anchor_bytes
        )
        minima = _sliding_minima(
            hashes & ~offset_mask | offsets[: len(hashes)], window - anchor_bytes + 1
        )
        run_starts, _ = find_runs(minima)
        anchor_offsets = (minima[run_starts] & offset_mask).view(np.int64)
        runs.append(
            np.stack(
                [
                    start + run_starts,
                    start + anchor_offsets,
                    hashes[anchor_offsets].view(np.int64),
                ]
            )
        )
    return np.hstack(runs)


@dataclass(frozen=True)
class MinimizerSegments:
    """Text segments such that each window belongs to exactly one. Texts shorter than a window have no segments."""

    rows: np.ndarray  # row index of each segment's text
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray
    anchors: np.ndarray
    recurring: (
        np.ndarray
    )  # whether the anchor occurs at several offsets, so the segment may contain repeats

    @classmethod
    def cut(
        cls, data: np.ndarray, bounds: np.ndarray, window: int, anchor_bytes: int
    ) -> Self:
        first_windows, anchor_offsets, anchors = _minimizers(data, window, anchor_bytes)
        splits = np.sort(np.concatenate([first_windows[find_runs(anchors)[0]], bounds]))
        splits = splits[find_runs(splits)[0]]
        rows = bounds.searchsorted(splits[:-1], "right") - 1
        stops = np.minimum(splits[1:], bounds[rows + 1] - window + 1)

        # Periodic text can keep the same anchor indefinitely. Split such runs into segments under 2 * window bytes.
        n_segments = np.maximum(stops - splits[:-1] + window - 1, 0) // window
        starts = splits[:-1].repeat(n_segments) + window * concat_ranges(0, n_segments)
        last_windows = np.minimum(starts + window, stops.repeat(n_segments)) - 1
        first_runs, last_runs = (
            first_windows.searchsorted(offsets, "right") - 1
            for offsets in (starts, last_windows)
        )
        recurring = anchor_offsets[first_runs] != anchor_offsets[last_runs]
        return cls(
            rows.repeat(n_segments),
            starts,
            last_windows + window,
            anchors[first_runs],
            recurring,
        )
