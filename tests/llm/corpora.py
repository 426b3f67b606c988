"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.model.declarations import BIGINT, TEXT, columns
from wardsift.runtime.local import create_local_dataframe

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = """
    anchor bucket component_id content count covered digest end fingerprint host item_id kept kind
    length lines n_tokens offset original path quality row salt seed spans start text_hash value
    word words
""".split()

Rows = list[tuple[int | None, str | None]]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding all conflicting columns."""
    base_df = create_local_dataframe(
        spark, rows, columns(doc_id=BIGINT, text=TEXT)
    ).repartition(3)
    metadata_cols = {
        "lang": F.when(F.col("doc_id") % 3 != 0, "en"),
        "source": F.when(F.col("doc_id") % 5 != 0, "web"),
        "n_chars": F.length("text").cast("long"),
    }
    return base_df.withColumns(
        metadata_cols | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated"))
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words of one to four syllables, some with non-ASCII letters."""
    syllables = [
        "ta",
        "ren",
        "mo",
        "lis",
        "ke",
        "sun",
        "dé",
        "or",
        "vi",
        "naß",
        "pel",
        "gu",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(long_words: int = 20_000) -> Rows:
    """Build rows covering null, blank and long texts, null and extreme IDs, and a duplicate row."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 30)
    return [
        (-(2**63), None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-2, "Ä\xa0 𠀋\u3000 \x00 it's <|endoftext|> \u0085 x"),
        (-1, duplicate_text),
        (-1, duplicate_text),
        (None, duplicate_text),
        (2**63 - 1, generate_text(rng, long_words)),
    ]


def normalize_rows(rows: Rows) -> list[tuple[int, str]]:
    """Drop null IDs and treat null text as empty, as the operators do, then sort by ID and text."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
