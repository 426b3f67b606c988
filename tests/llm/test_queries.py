"""Tests that compare queries on the sample tables with reference SQL or the tokenizer library."""

import re
import zlib

import numpy as np
import pytest

from tests.support import assert_matches_sql, plan_of, rows_of, run_sql, written_frames
from wardsift.llm import queries
from wardsift.llm.tokens.encoding import TOKEN_ID_DTYPE

JVM_ONLY_QUERIES = [
    queries.benchmark_contamination,
    queries.exact_duplicate_groups,
    queries.repeated_line_removal,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables / "sf0.01"


@pytest.fixture(scope="module")
def ids_by_document(folder, plain_ids):
    rows = run_sql(
        folder, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    )
    return {doc_id: np.array(plain_ids(text), TOKEN_ID_DTYPE) for doc_id, text in rows}


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES[:3])
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, str(folder)), query, folder)


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_operators_or_cross_joins(spark, sample_tables, query):
    with written_frames() as dfs:
        dfs.append(query(spark, str(sample_tables / "sf0.001")))
    plans = map(plan_of, dfs)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_stored_token_ids_round_trip(spark, folder, ids_by_document):
    offsets = np.cumsum([0, *map(len, ids_by_document.values())])
    assert rows_of(queries.stored_token_ids(spark, str(folder))) == [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(ids_by_document.items(), offsets)
    ]


def test_packed_pieces_preserve_token_ids_with_under_one_percent_padding(
    spark, folder, ids_by_document
):
    pieces = queries.packed_pieces(spark, str(folder)).collect()
    for piece in pieces:
        ids = ids_by_document[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(map(len, ids_by_document.values()))
    assert n_tokens > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
