"""Fuzzy-match records by their deletion variants, processing complete blocks within one task.

A record with two fuzzy-matched fields has about a hundred variants. They are represented as
hashes that live for a single batch, so they are never shuffled or written.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_COLUMNS = ("first_text", "second_text")

_RECORD_SORT_KEYS = [("patient_id", "ascending"), ("spelling", "ascending")]
_VARIANTS_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


class MatchRule(NamedTuple):
    """A rule matching records that are equal on `agreeing` columns and one typo apart on `open`.

    The rule applies to records blocked on the first `agreeing` column. If `leads` names a column,
    only records where that column is true can be a group's leader.
    """

    agreeing: tuple[str, ...]
    open: tuple[str, ...] = ()
    leads: str | None = None


class _DeletionVariants(NamedTuple):
    """Deletion variant hashes for each row, stored as a flattened ragged array.

    Row i has `counts[i]` hashes starting at `hashes[starts[i]]`; the last is for the full string.
    """

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def find_fuzzy_pairs(
    blocked_records: pa.Table, rules: Sequence[MatchRule]
) -> tuple[pa.Table, pa.Table]:
    """Return the higher and lower record, in sort order, of each pair matched by any rule.

    The input must contain complete blocks: each row must come with all other rows that have the
    same value in the blocking column named by `shares`.
    """
    records = blocked_records.sort_by(_RECORD_SORT_KEYS)
    ids = records["patient_id"].to_numpy()
    num_rows = len(records)
    codes = {
        name: _dictionary_encode(records[name])
        for name in {name for rule in rules for name in rule.agreeing}
    }
    variants = {
        name: _hash_deletion_variants(records[name])
        for name in {name for rule in rules for name in rule.open}
    }

    def apply_rule(rule: MatchRule) -> Iterator[np.ndarray]:
        masks = [pc.is_valid(records[name]) for name in (*rule.agreeing, *rule.open)]
        masks.append(pc.equal(records["shares"], rule.agreeing[0]))
        indices = np.flatnonzero(np.all([mask.to_numpy() for mask in masks], axis=0))
        keys = np.ones(len(indices), np.uint64)
        for name in rule.agreeing:
            keys = _mix_hash(keys) + codes[name][indices]
        may_lead = (
            records[rule.leads].to_numpy() if rule.leads else np.ones(num_rows, bool)
        )
        if may_lead[indices].any():
            yield from _generate_leader_pairs(
                ids, may_lead, indices, keys, [variants[name] for name in rule.open]
            )

    higher, lower = _decode_pairs(
        ids, (batch for rule in rules for batch in apply_rule(rule))
    )
    return records.take(higher), records.take(lower)


def with_partners(grouped: pa.Table) -> pa.Table:
    """Pair each record with the lowest `may_lead` record in each of its deletion variant groups.

    Return the higher record of each pair, in sort order, with the lower one as its `partner`.
    """
    records = grouped.sort_by(_RECORD_SORT_KEYS)
    ids = records["patient_id"].to_numpy()
    may_lead = records["may_lead"].to_numpy()
    block, check = (
        records[name].to_numpy().astype(np.uint64) for name in ("block", "check")
    )
    variants = [_hash_deletion_variants(records[name]) for name in TEXT_COLUMNS]
    all_indices = np.arange(len(records))
    higher, lower = _decode_pairs(
        ids, _generate_leader_pairs(ids, may_lead, all_indices, block + check, variants)
    )
    record_keys = records.select(["patient_id", "spelling"])
    partner_columns = [
        column.combine_chunks() for column in record_keys.take(lower).columns
    ]
    partner = pa.StructArray.from_arrays(partner_columns, record_keys.column_names)
    return record_keys.take(higher).append_column("partner", partner)


def _generate_leader_pairs(
    ids: np.ndarray,
    may_lead: np.ndarray,
    row_indices: np.ndarray,
    group_keys: np.ndarray,
    variants: list[_DeletionVariants],
) -> Iterator[np.ndarray]:
    """Split groups by each column's deletion variants and yield batches of (row, leader) pairs.

    A group's leader is its lowest row index with `may_lead` set. Each pair is encoded as a single
    integer.
    """
    num_rows = len(ids)

    def generate_pairs(
        indices: np.ndarray, keys: np.ndarray, remaining: list[_DeletionVariants]
    ) -> Iterator[np.ndarray]:
        indices, keys, sizes = _group_without_singletons(indices, keys)
        group_starts = sizes.cumsum() - sizes
        leaders = np.minimum.reduceat(
            np.where(may_lead[indices], indices, num_rows), group_starts
        )
        group_mask = (leaders < num_rows) & _varies_within_group(
            ids[indices], group_starts
        )
        if remaining:
            hashes, starts, counts = remaining[0]
            full_hashes = hashes[starts[indices] + counts[indices] - 1]
            group_mask &= _varies_within_group(full_hashes, group_starts) | (
                counts[indices[group_starts]] == 1
            )
        row_mask = group_mask.repeat(sizes)
        if remaining:
            for subgroups in _split_groups_by_variant(
                indices[row_mask], keys[row_mask], sizes[group_mask], remaining[0]
            ):
                yield from generate_pairs(*subgroups, remaining[1:])
        else:
            member_indices = indices[row_mask]
            leader_indices = leaders.repeat(sizes)[row_mask]
            yield np.maximum(member_indices, leader_indices) * num_rows + np.minimum(
                member_indices, leader_indices
            )

    return generate_pairs(row_indices, group_keys, variants)


def _decode_pairs(
    ids: np.ndarray, encoded_pairs: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and decode pairs into (higher, lower) row indices, dropping same-id pairs."""
    deduped_batches = [pa.array(batch).unique() for batch in encoded_pairs]
    higher, lower = np.divmod(
        pa.chunked_array(deduped_batches, pa.int64()).unique().to_numpy(), len(ids)
    )
    ids_differ = ids[higher] != ids[lower]
    return higher[ids_differ], lower[ids_differ]


def _dictionary_encode(column: pa.ChunkedArray) -> np.ndarray:
    """Encode each value as an integer, with equal values sharing a code."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.uint64)


def _group_without_singletons(
    indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key, drop single-row groups, and return the row indices, keys and group sizes."""
    order = keys.argsort()
    matches_next = np.diff(keys[order]) == 0
    order = order[np.append(matches_next, False) | np.append(False, matches_next)]
    return indices[order], keys[order], np.unique(keys[order], return_counts=True)[1]


def _varies_within_group(values: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, group_starts) < np.maximum.reduceat(
        values, group_starts
    )


def _split_groups_by_variant(
    indices: np.ndarray,
    keys: np.ndarray,
    sizes: np.ndarray,
    variants: _DeletionVariants,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode rows by variant, yielding row indices and subgroup keys in batches of whole groups."""
    counts = variants.counts[indices]
    group_bounds = np.append(0, sizes.cumsum())
    batch_ids = np.append(0, counts.cumsum())[group_bounds[:-1]] // _VARIANTS_PER_BATCH
    batch_bounds = group_bounds[np.append(np.diff(batch_ids, prepend=-1) > 0, True)]
    for batch in (slice(*bounds) for bounds in pairwise(batch_bounds)):
        exploded_indices = indices[batch].repeat(counts[batch])
        hashes = variants.hashes[
            variants.starts[exploded_indices] + _positions_within_groups(counts[batch])
        ]
        yield exploded_indices, _mix_hash(keys[batch]).repeat(counts[batch]) + hashes


def _hash_deletion_variants(column: pa.ChunkedArray) -> _DeletionVariants:
    """Hash each string and its single-character deletions, treating null as an empty string.

    A hash is a sum over (character, position) terms, so prefix sums give all variants at once.
    """
    encoded = column.fill_null("").combine_chunks().dictionary_encode()
    # The terminator contributes nothing to a hash, so deleting it gives the full string's hash.
    texts = [f"{text}\0" for text in encoded.dictionary.to_pylist()]
    lengths = np.array(list(map(len, texts)))
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    positions = _positions_within_groups(lengths)
    ends = lengths.cumsum()
    packed_chars = (code_points << _HALF_WORD_BITS) + positions.astype(np.uint64)
    char_hashes = _mix_hash(packed_chars)
    shifted_hashes = _mix_hash(packed_chars - np.uint64(1))
    shifted_hashes[ends - 1] = 0

    prefix_sums = char_hashes.cumsum() - char_hashes
    suffix_sums = shifted_hashes.cumsum()
    prefix_sums -= prefix_sums[ends - lengths].repeat(lengths)
    suffix_sums = suffix_sums[ends - 1].repeat(lengths) - suffix_sums
    is_run_start = (positions == 0) | (code_points != np.roll(code_points, 1))
    counts = np.add.reduceat(is_run_start, ends - lengths)
    dict_indices = encoded.indices.to_numpy()
    return _DeletionVariants(
        (prefix_sums + suffix_sums)[is_run_start],
        (counts.cumsum() - counts)[dict_indices],
        counts[dict_indices],
    )


def _positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., n - 1 for each n in `counts`."""
    return np.arange(counts.sum()) - (counts.cumsum() - counts).repeat(counts)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for _ in range(3):
        values = (values ^ (values >> _HALF_WORD_BITS)) * _HASH_MULTIPLIER
    return values ^ (values >> _HALF_WORD_BITS)
