"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of, get_shuffle_row_counts
from wardsift.llm.batches import flatten_binary_array
from wardsift.llm.substrings.anchors import compute_anchor_runs
from wardsift.llm.substrings.doubling import prefix_lengths, rank_windows
from wardsift.llm.substrings.pieces import deduplicate_pieces
from wardsift.llm.substrings.removal import remove_repeated_strings
from wardsift.llm.substrings.spans import apply_with_ranges
from wardsift.runtime.session import setting

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_remove_substrings(rows, length):
    seen, results = set(), []
    for doc_id, text in dict(normalize_rows(rows)).items():
        data = text.encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = True
        seen.update(windows)
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        cleaned_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, len(data), list(zip(bounds[::2], bounds[1::2])), cleaned_bytes)
        )
    return results


def collect_cleaned_rows(spark, rows, **options):
    result_df = remove_repeated_strings(make_documents_df(spark, rows), **options)
    return rows_of(result_df, "doc_id", "n_bytes", "spans", "kept")


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    passage = generate_text(rng, 80)
    digits = "".join(rng.choices("0123456789", k=120))
    rows = make_edge_case_rows() + [(doc_id, passage) for doc_id in range(100, 130)]
    for doc_id in range(60):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.randint(35, 200)]
        rows.append(
            (doc_id, generate_text(rng, 9) + excerpt + generate_text(rng, doc_id % 3))
        )
    rows += [
        (200, digits),
        (201, digits[:49]),
        (202, digits[60:110]),
        (203, digits[1:30]),
    ]
    rows += [
        (204, digits[30:59]),
        (205, "ab" * 40_000),
        (206, "ba" * 30),
        (207, "xyz " * 99),
    ]
    rows += [(208, "a shorter text under the same id"), (208, f"zz {passage}")]
    rows += [(209, "ä" + digits[::-1][:49]), (210, "Ĥ" + digits[::-1][:49])]
    with setting(spark, ARROW_BATCH_SIZE_SETTING, "37"):
        assert collect_cleaned_rows(spark, rows) == reference_remove_substrings(
            rows, 50
        )


@pytest.mark.parametrize("length", [1, 17])
def test_custom_min_bytes_on_two_letter_alphabet(spark, as_if_large, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    actual = collect_cleaned_rows(spark, rows, min_bytes=length, first_bytes=2)
    assert actual == reference_remove_substrings(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, rows):
    assert collect_cleaned_rows(spark, rows) == reference_remove_substrings(rows, 50)


def test_removes_every_occurrence_of_duplicate_piece_within_document(
    spark, as_if_large
):
    rng = random.Random(3)
    passage = generate_text(rng, 40)
    rows = [(1, passage), (2, "".join(f"{i % 3}{passage[20:90]}#" for i in range(90)))]
    rows += [
        (3, "to and fro " * 400),
        (4, "fro to and " * 5),
        (5, "and fro to " * 300 + passage),
    ]
    assert collect_cleaned_rows(spark, rows) == reference_remove_substrings(rows, 50)


@pytest.mark.parametrize("documents, repeats", [(400, 1), (2, 200)])
def test_sort_input_does_not_grow_with_repeat_count(spark, documents, repeats):
    passage = generate_text(random.Random(4), 40).encode()
    texts = [passage * repeats] * documents
    starts = pa.array([0] * documents, "int32")
    table = pa.table({"doc_id": range(documents), "start": starts, "piece": texts})
    deduplicated_df = deduplicate_pieces(
        spark.createDataFrame(table).repartition(8), 50, buckets=2477
    )
    remaining_pieces = [
        row.piece for row in deduplicated_df.dropna(subset="piece").collect()
    ]
    assert sum(len(piece) - 49 for piece in remaining_pieces) <= len(passage)


def test_ranks_order_windows_when_rank_pair_spans_partitions(spark, as_if_large):
    rng, length = random.Random(2), 7
    pieces = [bytes(rng.choices(b"a\x00\xff", k=30)) for _ in range(60)] + [
        b"a" * 60
    ] * 60
    table = pa.table(
        {"doc_id": range(120), "start": pa.array([0] * 120, "int32"), "piece": pieces}
    )
    with setting(spark, ARROW_BATCH_SIZE_SETTING, "100"):
        ranked = rank_windows(
            spark.createDataFrame(table), length, first_bytes=1
        ).collect()

    windows = {
        (doc_id, start): piece[start : start + length]
        for doc_id, piece in enumerate(pieces)
        for start in range(len(piece) - length + 1)
    }
    counts = Counter(windows.values())
    first_doc_ids = {
        window: doc_id for (doc_id, _), window in reversed(windows.items())
    }
    assert {row[:2] for row in ranked} >= {
        pos for pos, window in windows.items() if counts[window] > 1
    }
    assert all(row.first_doc_id == first_doc_ids[windows[row[:2]]] for row in ranked)
    ranks, ranked_windows = zip(
        *sorted({(row.rank, windows[row[:2]]) for row in ranked})
    )
    assert len(set(ranks)) == len(ranks) and list(ranked_windows) == sorted(
        set(ranked_windows)
    )


def test_apply_with_ranges_shuffles_each_input_once(spark):
    texts_df = spark.range(9).selectExpr("id AS doc_id", "binary('text') AS text")
    ranges_df = spark.range(9).selectExpr("int(id) AS bucket", "binary('') AS ranges")
    result_df = apply_with_ranges(
        texts_df, ranges_df, 5, lambda batch: pa.table({"id": batch.doc_ids}), "id long"
    )
    assert get_shuffle_row_counts(result_df) == [9, 9]


def test_prefix_lengths_at_most_double_per_step():
    assert prefix_lengths(50, 16) == [13, 25, 50]
    assert prefix_lengths(50, 1) == [1, 2, 4, 7, 13, 25, 50]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=200), max_size=6),
    st.integers(1, 12),
    st.integers(0, 9),
)
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_size, extra_bytes
):
    window_size = anchor_size + extra_bytes
    anchors = {}
    actual = []
    runs = compute_anchor_runs(
        *flatten_binary_array(pa.array(texts, pa.string())), window_size, anchor_size
    )
    for anchor, text_idx, run_start, count in runs.tolist():
        for start in range(run_start, run_start + count):
            actual.append((text_idx, start))
            assert (
                anchors.setdefault(texts[text_idx][start : start + window_size], anchor)
                == anchor
            )
    starts_by_text = [range(len(text) - window_size + 1) for text in texts]
    assert actual == [
        (text_idx, start)
        for text_idx, starts in enumerate(starts_by_text)
        for start in starts
    ]
