"""Feature extraction for the document classifier: text shape statistics and terms."""

import math
import string
import zlib
from collections import Counter

_PUNCTUATION = string.punctuation.encode()
_SYMBOLS = _PUNCTUATION.translate(None, b".,;:'\"()-?")
_PUNCTUATION_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

# Word prefixes approximate stems, so rare inflections of a known word still match.
_STEM_LENGTHS = (4, 5, 6)

SHAPE_FEATURES = (
    "log_words",
    "word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_end_share",
    "repeated_line_share",
    "compressed_share",
)


def extract_shape_features(text: bytes) -> tuple[float, ...]:
    """Compute the `SHAPE_FEATURES` of a text, or all zeros if it has no words."""
    words = text.split()
    if not words:
        return (0.0,) * len(SHAPE_FEATURES)
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    n_word_bytes = sum(length * count for length, count in length_counts.items())
    lines = list(filter(None, text.splitlines()))

    def compute_char_share(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / n_word_bytes

    return (
        math.log(len(words)),
        math.log(n_word_bytes / len(words)),
        (length_counts[1] + length_counts[2] + length_counts[3]) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(bytes.__eq__, words, words[1:])) / len(words),
        compute_char_share(string.ascii_uppercase.encode()),
        compute_char_share(string.digits.encode()),
        compute_char_share(_SYMBOLS),
        compute_char_share(b".?"),
        1 - len(set(lines)) / len(lines),
        min(1.0, len(zlib.compress(text, 1)) / len(text)),
    )


def extract_terms(text: bytes) -> set[str]:
    """Return a text's distinct lower-cased words and their stems; stems have a trailing hyphen."""
    words = set(
        text.translate(_PUNCTUATION_TO_SPACES).decode(errors="replace").lower().split()
    )
    stem_sets = (
        {word[:length] for word in words if len(word) > length}
        for length in _STEM_LENGTHS
    )
    return words.union(stem + "-" for stems in stem_sets for stem in stems)
