"""Normalize names so they match regardless of case, accents, spacing and punctuation."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points of accented Latin, Greek and Cyrillic letters, and of full-width forms.
_ACCENT_FOLDING_RANGES = (
    range(0xC0, 0x500),
    range(0x1E00, 0x2000),
    range(0xFF01, 0xFF5F),
)


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and keep only letters and digits; null if none remain.

    Precomposed characters and combining accents produce the same result.
    """
    unaccented = F.translate(F.lower(name), *_build_accent_translation())
    return F.nullif(F.regexp_replace(unaccented, r"[^\p{L}\p{N}\p{Mc}]", ""), F.lit(""))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the `translate` arguments that map accented characters to their NFKD base letters."""
    base_by_char = {}
    for char in (
        chr(codepoint) for block in _ACCENT_FOLDING_RANGES for codepoint in block
    ):
        base, *accents = unicodedata.normalize("NFKD", char)
        if base != char and all(map(unicodedata.combining, accents)):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
