"""Tests that operators whose tasks assign IDs, salt keys or write are deterministic on retry."""

import pytest

from tests.support import losing_shuffle_output, rows_of
from wardsift.llm import queries

QUERIES = [
    queries.repeated_string_removal,
    queries.packed_pieces,
    queries.stored_token_ids,
    queries.exact_duplicate_groups,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_tables, as_if_large, query
):
    folder = str(sample_tables / "sf0.001")
    expected = rows_of(query(spark, folder))
    with losing_shuffle_output(spark):
        assert rows_of(query(spark, folder)) == expected
