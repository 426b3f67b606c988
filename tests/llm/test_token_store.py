"""Round-trip tests for directly addressable codes and the token store built on them."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from wardsift.llm.tokens import store as store_module
from wardsift.llm.tokens.addressable import encode, decode_at, decode_range
from wardsift.llm.tokens.encoding import TOKEN_ID_DTYPE
from wardsift.llm.tokens.shards import Shard, open_shard, write_shard
from wardsift.llm.tokens.store import TokenStore
from wardsift.runtime.session import setting

WIDTHS = st.sampled_from([None, [32], [8, 8, 8, 8], [1, 30, 1], [3, 5, 7, 17]])


def total_nbytes(levels):
    return sum(array.nbytes for level in levels for array in level[1:])


@settings(deadline=None, database=None)
@given(st.sampled_from([0, 1, 7, 511, 512, 513, 140_000]), st.integers(0, 32), WIDTHS)
def test_values_round_trip_by_index_and_by_range(count, max_bits, widths):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 1 << rng.integers(0, max_bits + 1, count))
    values = values.astype(np.min_scalar_type(2**max_bits - 1))
    levels = encode(values, widths)
    indices = rng.permutation(count)
    assert np.array_equal(decode_at(levels, indices), values[indices])
    for start, stop in ((0, count), (count // 3, count // 2), (count, count)):
        assert np.array_equal(decode_range(levels, start, stop), values[start:stop])


def test_auto_widths_use_no_more_space_than_fixed_widths_on_skewed_ids():
    values = (np.random.default_rng(1).zipf(1.2, 100_000) % 50_000).astype(
        TOKEN_ID_DTYPE
    )
    fixed_sizes = [
        total_nbytes(encode(values, widths)) for widths in ([16], [8, 8], [4, 4, 4, 4])
    ]
    assert total_nbytes(encode(values)) <= min(fixed_sizes)
    with pytest.raises(ValueError, match="does not fit"):
        encode(values, [8])


def test_rejects_corrupt_shards(tmp_path):
    shard = Shard(
        np.array([-1]), np.array([0, 900]), encode(np.arange(900, dtype=TOKEN_ID_DTYPE))
    )
    assert (
        write_shard(tmp_path.as_uri(), "whole", shard)
        == (tmp_path / "whole").stat().st_size
    )
    assert open_shard((tmp_path / "whole").as_uri()).doc_ids.tolist() == [-1]
    # Both files are corrupted on purpose.
    (tmp_path / "truncated").write_bytes((tmp_path / "whole").read_bytes()[:-9])
    (tmp_path / "foreign").write_bytes(b"something else entirely")
    for name, message in {
        "truncated": "is truncated",
        "foreign": "not a token shard",
    }.items():
        with pytest.raises(ValueError, match=message):
            open_shard((tmp_path / name).as_uri())


def test_store_round_trips_documents_and_tokens_in_doc_id_order(
    spark, as_if_large, tmp_path, encoder, plain_ids, monkeypatch
):
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (rng.randrange(2**40), generate_text(rng, 30)) for _ in range(200)
    ]
    store = TokenStore(spark, str(tmp_path / "a store"))
    monkeypatch.setattr(store_module, "_TOKENS_PER_SHARD", 1000)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        store.write(make_documents_df(spark, rows), encoder)
    assert store.manifest().count() > 10

    all_ids, expected = [], []
    for doc_id, ids in (
        (doc_id, plain_ids(text)) for doc_id, text in normalize_rows(rows)
    ):
        expected.append(
            (doc_id, len(all_ids), len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        )
        all_ids += ids
    assert rows_of(store.read()) == expected
    positions_df = spark.range(-5, len(all_ids) + 5).toDF("position")
    assert rows_of(store.tokens_at(positions_df)) == list(enumerate(all_ids))


def test_store_accepts_empty_input_and_rejects_overwrite(spark, tmp_path, encoder):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(make_documents_df(spark, []), encoder)
    assert store.read().collect() == []
    with pytest.raises(FileExistsError):
        store.write(make_documents_df(spark, [(1, "text")]), encoder)
