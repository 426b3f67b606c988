"""Remove from each document the long substrings that occur in an earlier document.

The goal follows Lee et al., "Deduplicating training data makes language models better" (2022).
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.llm.batches import to_binary_array
from wardsift.llm.corpus import (
    cast_text_to_binary,
    join_without_broadcast,
    select_texts,
)
from wardsift.llm.substrings.doubling import rank_windows
from wardsift.llm.substrings.pieces import deduplicate_pieces
from wardsift.llm.substrings.spans import (
    RANGES_SCHEMA,
    TextsWithRanges,
    choose_bucket_count,
    pack_ranges,
    apply_with_ranges,
)
from wardsift.llm.substrings.stretches import find_shared_segments
from wardsift.runtime.scratch import materialize_step

_CLEANED_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, stop long>>, kept binary"
)


def remove_repeated_strings(
    documents: DataFrame, *, min_bytes: int = 50, first_bytes: int = 16
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans`, the `kept` bytes, `n_removed` and `text`.

    A byte is removed if it lies in a substring of `min_bytes` UTF-8 bytes that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never span
    documents. Null, empty and short texts are unchanged, as are repeats within a single document.
    `spans` are the maximal removed ranges, and `text` has U+FFFD where a removal split a
    character. Rows with the same id produce one result, for the text that sorts last.

    `first_bytes` caps the initial length for prefix doubling and does not affect the result.
    """
    if min(min_bytes, first_bytes) < 1:
        raise ValueError("the lengths must be positive")
    run_step = partial(materialize_step, documents.sparkSession)
    texts, total_bytes = _deduplicate_by_id(
        cast_text_to_binary(select_texts(documents))
    )
    buckets = choose_bucket_count(documents.sparkSession, total_bytes)

    segments = run_step(
        "stretches", lambda: find_shared_segments(texts, min_bytes, buckets)
    )
    deduplicated = run_step(
        "pieces", lambda: deduplicate_pieces(segments, min_bytes, buckets)
    )
    distinct = deduplicated.dropna(subset="piece")
    piece_ranges = deduplicated["bucket", "ranges"].dropna()
    window_ranges = run_step(
        "repeats",
        lambda: _find_duplicate_ranges(distinct, min_bytes, first_bytes, buckets),
    )

    cleaned = apply_with_ranges(
        texts,
        window_ranges.union(piece_ranges),
        buckets,
        _remove_ranges,
        _CLEANED_SCHEMA,
    )
    return cleaned.withColumns(
        {
            "n_removed": F.col("n_bytes") - F.length("kept"),
            "text": F.make_valid_utf8(F.col("kept").cast("string")),
        }
    )


def _deduplicate_by_id(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return one text per id and the input size in bytes. Shuffle texts only if an id repeats."""
    totals = texts.agg(
        F.count_distinct("doc_id") < F.count("*"), F.sum(F.length("text"))
    )
    has_duplicate_ids, total_bytes = totals.first()
    if has_duplicate_ids:
        texts = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return texts, total_bytes or 0


def _find_duplicate_ranges(
    pieces: DataFrame, window: int, first_bytes: int, buckets: int
) -> DataFrame:
    """Return `RANGES_SCHEMA` rows for the windows whose rank occurs in an earlier document.

    Ranges are emitted for every occurrence in a piece's `starts`.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            starts = batch["position"].to_numpy()
            yield from pack_ranges(
                doc_ids, starts, starts + window, buckets
            ).to_batches()

    with_start = pieces.withColumn("start", F.col("starts")[0])
    duplicate_windows = rank_windows(with_start, window, first_bytes).filter(
        "doc_id > first_doc_id"
    )
    repeated_pieces = with_start.filter(F.size("starts") > 1).select(
        "doc_id", "start", "starts"
    )
    occurrences = join_without_broadcast(
        duplicate_windows, repeated_pieces, ["doc_id", "start"], "left"
    ).withColumn("place", F.explode(F.coalesce("starts", F.array("start"))))
    position = (F.col("position") - F.col("start") + F.col("place")).alias("position")
    return occurrences.select("doc_id", position).mapInArrow(
        pack_batches, RANGES_SCHEMA
    )


def _remove_ranges(texts: TextsWithRanges) -> pa.Table:
    doc_ids, data, offsets, rows, starts, stops = texts
    boundaries = np.column_stack([starts, stops]) + offsets[rows, None]
    run_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]

    span_offsets = rows.searchsorted(np.arange(len(offsets)))
    cumulative_removed = np.append(0, np.cumsum(stops - starts))[span_offsets]
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(kept_bytes, offsets - cumulative_removed),
        }
    )
