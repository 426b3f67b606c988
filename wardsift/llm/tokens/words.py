"""Split texts into dictionary-encoded words, so each distinct word is processed once per group."""

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardsift.llm.batches import to_binary_array, flatten_binary_array, split_batches

# Each group shares one word dictionary and is processed in slices that fit in the CPU cache.
_GROUP_BYTES = 32 * 1024 * 1024
_SLICE_BYTES = 256 * 1024

_SPACE = 1
_MARK = 2
_LETTER = 3
_DIGIT = 4
_NON_ASCII = 5
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[0x80:] = _NON_ASCII
_MAY_BEGIN_WORD = np.isin(_BYTE_CLASSES, (_SPACE, _MARK)).tobytes()

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_MULTIBYTE_SPACE = np.isin(np.arange(256), (0x80, 0x81, 0x9A, 0xA0, 0xC2))


class DictionaryEncodedTexts(NamedTuple):
    """Texts as indices into a word dictionary, where row i is `codes[bounds[i]:bounds[i + 1]]`."""

    rows: pa.RecordBatch
    codes: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over each text's words."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.int64)
        np.cumsum(word_values.take(self.codes), out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets where byte-level tokenizers always split, regardless of the surrounding text.

    These are ASCII whitespace after a known visible character, or punctuation after an ASCII letter.
    """
    offsets = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_MAY_BEGIN_WORD), bool)
        )
        + 2
    )
    after_letter = _BYTE_CLASSES.take(data.take(offsets - 1)) == _LETTER
    return offsets[
        after_letter | (is_space(data, offsets) & follows_non_whitespace(data, offsets))
    ]


def no_starts(data: np.ndarray) -> np.ndarray:
    """Return no split offsets, so each text is treated as a single word."""
    return np.empty(0, np.int64)


def is_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the byte at each offset is ASCII whitespace."""
    return _BYTE_CLASSES.take(data.take(offsets)) == _SPACE


def follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset is guaranteed not to be whitespace."""
    prev_class = _BYTE_CLASSES.take(data.take(offsets - 1))
    may_be_whitespace = _IN_MULTIBYTE_SPACE.take(data.take(offsets - 2, mode="clip"))
    return (prev_class > _SPACE) & ~((prev_class == _NON_ASCII) & may_be_whitespace)


def iter_word_groups(
    batches: Iterable[pa.RecordBatch],
    find_starts: Callable[[np.ndarray], np.ndarray] = word_starts,
) -> Iterator[tuple[pa.Array, list[DictionaryEncodedTexts]]]:
    """Yield groups of consecutive rows with their distinct words. Splitting `text` is lossless."""
    group, group_bytes = [], 0
    for batch in split_batches(batches, _SLICE_BYTES):
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= _GROUP_BYTES:
            yield _dictionary_encode(group, find_starts)
            group, group_bytes = [], 0
    if group:
        yield _dictionary_encode(group, find_starts)


def _dictionary_encode(
    group: list[pa.RecordBatch], find_starts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, list[DictionaryEncodedTexts]]:
    words, text_bounds = [], []
    for batch in group:
        data, bounds = flatten_binary_array(batch["text"])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[find_starts(data)] = is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        # Arrow would drop an empty chunk, so give it an unused placeholder word.
        words.append(
            to_binary_array(data, word_bounds) if len(data) else pa.array([b" "])
        )
        text_bounds.append(word_bounds.searchsorted(bounds))

    encoded_chunks = pa.chunked_array(words).dictionary_encode().chunks
    return encoded_chunks[-1].dictionary, [
        DictionaryEncodedTexts(batch, chunk.indices.to_numpy()[: bounds[-1]], bounds)
        for batch, chunk, bounds in zip(group, encoded_chunks, text_bounds, strict=True)
    ]
