"""Directly addressable codes: variable-length integers with random access.

Implements Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes"
(2013). The first level stores the low bits of every value. A bitmap flags the values that have
more bits, and the next level stores the next chunk of only those values. A value's index in the
next level is the number of flags set before its own, which a rank directory gives in constant time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64

# Bitmap words per rank directory entry (one cache line).
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS
_BITS_PER_FLAG = 1 + 1 / _BLOCK_WORDS

# Sized so that each batch fits in the CPU cache and packs into whole bytes.
_VALUE_BATCH_SIZE = 1 << 17


class Level(NamedTuple):
    """One level of `width`-bit chunks. The last level has an empty bitmap and directory."""

    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices."""
        unaligned_words = np.ndarray(
            self.chunks.nbytes - 7, _WORD_DTYPE, self.chunks, strides=1
        )
        bit_offsets = indices * self.width
        shifted = unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(
            np.uint8
        )
        return shifted.astype(np.uint32) & np.uint32((1 << self.width) - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the value at each index has a chunk in the next level."""
        shifts = (indices & 7).astype(np.uint8)
        return (self.bitmap.view(np.uint8)[indices >> 3] >> shifts & 1).view(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation flags set before each index."""
        blocks, offsets = np.divmod(indices, _BLOCK_BITS)
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks]
        prefix_widths = (offsets[:, None] - np.arange(0, _BLOCK_BITS, _WORD_BITS)).clip(
            0, _WORD_BITS
        )
        prefix_bits = words << (_WORD_BITS - prefix_widths).astype(np.uint8)
        return (
            self.directory[blocks] + np.bitwise_count(prefix_bits).sum(axis=1)
        ).astype(int)


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode unsigned values of up to 32 bits into levels of `widths` (optimal by default)."""
    widths = find_optimal_widths(values) if widths is None else widths
    if int(values.max(initial=0)).bit_length() > sum(widths):
        raise ValueError(f"{values.max()} does not fit into {sum(widths)} bits")
    levels = []
    for width in widths[:-1]:
        flags, next_values = [], []
        for high_bits in (batch >> width for batch in _split_into_batches(values)):
            flags.append(np.packbits(high_bits > 0, bitorder="little"))
            next_values.append(high_bits.compress(high_bits > 0))
        bitmap = _to_padded_words(flags, _BLOCK_WORDS)
        popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, _BLOCK_WORDS)
            .sum(axis=1, dtype=_WORD_DTYPE)
        )
        levels.append(
            Level(
                width,
                _pack_chunks(values, width),
                bitmap,
                popcounts.cumsum() - popcounts,
            )
        )
        values = np.concatenate(next_values)
    empty = np.empty(0, _WORD_DTYPE)
    return [*levels, Level(widths[-1], _pack_chunks(values, widths[-1]), empty, empty)]


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode only the values at the given indices."""
    level, *next_levels = levels
    values = level.chunks_at(indices)
    if next_levels:
        continued = np.flatnonzero(level.continues_at(indices))
        values[continued] |= (
            decode_at(next_levels, level.rank(indices[continued])) << level.width
        )
    return values


def decode_range(levels: Sequence[Level], start: int, stop: int) -> np.ndarray:
    """Decode a range of values. Their chunks are contiguous, so each level needs one rank query."""
    level, *next_levels = levels
    indices = np.arange(start, stop)
    values = level.chunks_at(indices)
    if next_levels:
        continued = np.flatnonzero(level.continues_at(indices))
        (offset,) = level.rank(np.array([start]))
        values[continued] |= (
            decode_range(next_levels, offset, offset + len(continued)) << level.width
        )
    return values


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize encoded size, including bitmaps and directories."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    best = {}
    for low_bit in reversed(range(max_bits)):
        min_value = 1 << low_bit if low_bit else 0
        count = sum(
            np.count_nonzero(batch >= min_value)
            for batch in _split_into_batches(values)
        )
        candidates = [(count * (max_bits - low_bit), [max_bits - low_bit])]
        for split, (cost, widths) in best.items():
            candidates.append(
                (
                    count * (split - low_bit + _BITS_PER_FLAG) + cost,
                    [split - low_bit, *widths],
                )
            )
        best[low_bit] = min(candidates)
    return best[0][1]


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_VALUE_BATCH_SIZE, len(values), _VALUE_BATCH_SIZE))


def _pack_chunks(values: np.ndarray, width: int) -> np.ndarray:
    return _to_padded_words(
        [_pack_bits(batch, width) for batch in _split_into_batches(values)], 1
    )


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each value; eight chunks occupy `width` bytes."""
    packed = np.zeros((-(-len(values) // 8), width), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * width, 8)
        chunks = (values[lane::8].astype(_WORD_DTYPE) & (1 << width) - 1) << shift
        chunk_bytes = chunks.view(np.uint8).reshape(-1, _WORD_DTYPE.itemsize)
        for byte in range(-(-(shift + width) // 8)):
            packed[: len(chunks), first_byte + byte] |= chunk_bytes[:, byte]
    return packed.ravel()


def _to_padded_words(parts: list[np.ndarray], alignment: int) -> np.ndarray:
    """Concatenate and pad to a multiple of `alignment` words, with a guard word for over-reads."""
    padding = (
        -(sum(map(len, parts)) + _WORD_DTYPE.itemsize)
        % (alignment * _WORD_DTYPE.itemsize)
        + _WORD_DTYPE.itemsize
    )
    return np.concatenate([*parts, np.zeros(padding, np.uint8)]).view(_WORD_DTYPE)
