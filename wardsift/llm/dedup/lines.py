"""Deduplicate repeated line sequences across the corpus.

Each sliding window of consecutive lines is hashed. A min aggregation finds each window's first
occurrence, later occurrences are collected per document, and the lines they cover are removed.
Only hashes and line numbers are aggregated, so a window present in every document shuffles one row
per task. A line that is only frequent in isolation, such as a heading, is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.arrays import bind_once, indices
from wardsift.llm.corpus import (
    TEXT_KEY_COLUMNS,
    join_without_broadcast,
    select_keyed_texts,
)
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.scratch import materialize

_LINE_PADDING = " \t\x0b\x0c\r"


def remove_repeated_lines(documents: DataFrame, *, window: int = 3) -> DataFrame:
    """Remove the lines covered by duplicate windows from each document.

    Returns `doc_id`, the remaining `text`, `n_lines`, `n_removed_lines` and `original` (the input
    row as a struct) for every row.

    Lines are split on line feeds and trimmed before comparison. A window is `window` consecutive
    non-blank lines; blank lines are removed only inside a removed window. The occurrence with the
    lowest id, then line number, is kept, including for duplicates within a document. Duplicates
    are detected on the input and not re-evaluated after removal. A text with too few lines is
    unchanged, and a null text becomes an empty string with no lines. Duplicate rows count as one
    document: they get the same result and are not deduplicated against each other.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    duplicate_windows = _find_duplicate_windows(select_keyed_texts(documents), window)
    covered_ranges = duplicate_windows.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("first_line", "last_line"))).alias(
            "covered"
        )
    )
    texts = select_keyed_texts(documents, F.struct("*").alias("original"))
    joined = join_without_broadcast(texts, covered_ranges, TEXT_KEY_COLUMNS, "left")

    lines = F.when(F.col("text") != "", _split_lines()).otherwise(F.array())
    with_lines = joined.withColumn("lines", lines)
    remaining_lines = F.when(F.col("covered").isNull(), F.col("lines")).otherwise(
        bind_once(
            F.col("lines"),
            lambda bound_lines: _uncovered_lines(bound_lines, F.col("covered")),
        )
    )
    return with_lines.withColumn("kept", remaining_lines).select(
        "doc_id",
        F.array_join("kept", "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_removed_lines"),
        "original",
    )


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the text key, `first_line` and `last_line` of each window occurrence after the first."""
    window_hashes = bind_once(
        _hashed_lines(), lambda lines: _sliding_windows(lines, window)
    )
    windows = materialize(
        texts.select(*TEXT_KEY_COLUMNS, F.inline(window_hashes)), "line-windows"
    ).rows

    position = F.struct("doc_id", "first_line", "text_hash")
    window_stats = windows.groupBy("high", "low").agg(
        F.min(position).alias("origin"), F.count("*").alias("n")
    )
    duplicates = materialize(window_stats.filter("n > 1").drop("n"), "repeated-windows")
    return join_many_to_one(windows, duplicates, ["high", "low"], "inner").filter(
        position > F.col("origin")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hashed_lines() -> Column:
    """Return the line number and 128-bit hash of each non-blank line.

    A single 64-bit hash would collide in a large corpus.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_parts = F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias(
            "low"
        )
        return F.when(line != "", F.struct(line_number.alias("number"), *hash_parts))

    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_LINE_PADDING))
    )
    return F.array_compact(F.transform(trimmed, hash_line))


def _sliding_windows(lines: Column, window: int) -> Column:
    def build_window(start: Column) -> Column:
        window_lines = [lines[start + offset] for offset in range(window)]
        return F.struct(
            window_lines[0]["number"].alias("first_line"),
            window_lines[-1]["number"].alias("last_line"),
            F.xxhash64(*(line["high"] for line in window_lines)).alias("high"),
            F.xxhash64(*(line["low"] for line in window_lines)).alias("low"),
        )

    return F.transform(indices(F.size(lines) - window + 1), build_window)


def _uncovered_lines(lines: Column, covered_ranges: Column) -> Column:
    """Return the lines outside `covered_ranges`, which must be sorted and may overlap."""

    def get_lines_before_range(index: Column) -> Column:
        start = F.coalesce(F.get(covered_ranges, index - 1)["last_line"] + 1, F.lit(0))
        stop = F.coalesce(F.get(covered_ranges, index)["first_line"], F.size(lines))
        return F.transform(indices(stop - start), lambda offset: lines[start + offset])

    return F.flatten(
        F.transform(indices(F.size(covered_ranges) + 1), get_lines_before_range)
    )
