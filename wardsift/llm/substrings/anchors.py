"""Anchors: the minimizers of Roberts et al., "Reducing storage requirements for biological
sequence comparison" (2004).

A window's anchor is the minimum hash of its substrings of a fixed shorter length. It depends only
on the window, so equal windows have equal anchors, and adjacent windows usually share an anchor.
"""

import numpy as np

# A run is `n_windows` consecutive windows with the same anchor, from byte `start` of row `text`.
RUN_DTYPE = np.dtype(
    [("anchor", "<i8"), ("text", "<i8"), ("start", "<i4"), ("n_windows", "u1")]
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTES = 8

# Number of windows to hash per batch, sized to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15

# The anchor never changes in periodic text, so long runs are also split at this window interval.
_LONG_RUN_LENGTH = 64


def short_anchor_length(window: int) -> int:
    """Return a length at which anchors rarely change, to keep the shuffle small."""
    return max(1, (window - 1) // 2)


def long_anchor_length(window: int) -> int:
    """Return a length at which anchors split two pieces of text close to where they diverge."""
    return max(1, window - 2)


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> np.ndarray:
    """Return runs that cover every window exactly once. No window crosses a text boundary."""
    run_batches = [np.empty(0, RUN_DTYPE)]
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1],
            anchor_length,
        )
        anchors = _sliding_minimum(hashes, window - anchor_length + 1)
        batch_offsets = offsets[
            slice(
                *offsets.searchsorted(
                    [batch_start, batch_start + len(anchors) + window]
                )
            )
        ]
        boundaries = _run_boundaries(
            anchors, np.append(batch_offsets, batch_offsets - window + 1) - batch_start
        )

        starts = boundaries[:-1] + batch_start
        runs = np.empty(len(starts), RUN_DTYPE)
        runs["anchor"], runs["n_windows"] = anchors[
            boundaries[:-1]
        ] * _HASH_MULTIPLIER, np.diff(boundaries)
        runs["text"] = text_indices = offsets.searchsorted(starts, "right") - 1
        runs["start"] = starts - offsets[text_indices]
        run_batches.append(runs.compress(starts + window <= offsets[text_indices + 1]))
    return np.concatenate(run_batches)


def find_representatives(anchors: np.ndarray) -> np.ndarray:
    """Map each row to the index of the representative row for its anchor."""
    order = anchors.argsort()
    duplicates = np.flatnonzero(np.diff(anchors[order]) == 0) + 1
    group_starts = np.maximum.accumulate(
        (duplicates - 1) * (np.diff(duplicates, prepend=-1) > 1)
    )
    representatives = np.arange(len(anchors))
    representatives[order[duplicates]] = order[group_starts]
    return representatives


def is_shared_anchor(
    representatives: np.ndarray, doc_ids: np.ndarray, known_shared: np.ndarray
) -> np.ndarray:
    """Return whether each row's anchor occurs in multiple documents or in a `known_shared` row."""
    is_shared = np.zeros(len(representatives), bool)
    is_shared[representatives[known_shared | (doc_ids != doc_ids[representatives])]] = (
        True
    )
    return is_shared[representatives]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    count = len(data) - length + 1
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=1) << 8 * max(
        0, _WORD_BYTES - length
    )
    hashes = np.zeros(count, np.uint64)
    for offset in (
        *range(0, length - _WORD_BYTES, _WORD_BYTES),
        max(0, length - _WORD_BYTES),
    ):
        hashes ^= words[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _run_boundaries(anchors: np.ndarray, forced_boundaries: np.ndarray) -> np.ndarray:
    """Return the start index of each run, followed by the end of the last run."""
    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    sampled = anchors[::_LONG_RUN_LENGTH]
    is_boundary[_LONG_RUN_LENGTH : len(anchors) : _LONG_RUN_LENGTH] |= (
        sampled[1:] == sampled[:-1]
    )
    is_boundary[forced_boundaries.clip(0, len(anchors))] = True
    return np.flatnonzero(is_boundary)
