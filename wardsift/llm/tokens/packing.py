"""Pack documents into training sequences using harmonic bin packing.

Implements Lee and Lee, "A simple on-line bin-packing algorithm" (1985). A piece belongs to size
class k if k pieces of its length fit in a sequence but k + 1 do not, and a class-k sequence is
closed as soon as it holds k pieces. This requires no search or knowledge of other pieces, so each
task packs its own partition, with one open sequence per class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardsift.llm.tokens.encoding import (
    TOKEN_ID_DTYPE,
    EncodedTexts,
    Encoder,
    prepare_texts_for_encoding,
)

_PLACEMENT_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    dict(n_tokens=pa.int64(), token_ids=pa.binary(), pieces=pa.list_(_PLACEMENT_TYPE))
)
_TOKENS_PER_BATCH = 1 << 18


class _Piece(NamedTuple):
    doc_id: int
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    documents: DataFrame, encoder: Encoder, *, capacity: int = 1024, max_slack: int = 8
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `n_tokens`, `token_ids` and `pieces`.

    `token_ids` holds little-endian 32-bit ids, padded to `capacity` with the end id unless
    `n_tokens` is a power of two. Each piece records its `doc_id`, its `start` and `length` in the
    document, the document's token count (`doc_tokens`) and its `offset` in the sequence.

    A document is split only while keeping it whole would leave more than `max_slack` tokens of its
    size class's slot unused. With `max_slack=capacity`, only documents longer than a sequence are
    split. An empty text encodes to just the end id, and rows with duplicate ids are packed
    separately. Sequence ids are unique but not consecutive, and task retries are deterministic.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "the capacity must be positive and the slack must not be negative"
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _split_into_pieces(encoder.encode(batches), capacity, max_slack)
        rows = (
            _build_sequence_row(sequence, capacity, encoder.end_id)
            for sequence in _pack_harmonic(pieces, capacity)
        )
        while batch_rows := list(islice(rows, max(1, _TOKENS_PER_BATCH // capacity))):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    texts = prepare_texts_for_encoding(documents).sortWithinPartitions("doc_id", "text")
    sequences = texts.mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of `token_ids`."""
    width = TOKEN_ID_DTYPE.itemsize
    piece_tokens = F.substring(
        "token_ids", F.col("offset") * width + 1, F.col("length") * width
    )
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces.withColumn("token_ids", piece_tokens)


def piece_lengths(n_tokens: int, capacity: int, max_slack: int) -> Iterator[int]:
    """Split off the largest full slots until the remainder fits its slot within `max_slack`."""
    while n_tokens:
        size_class = capacity // n_tokens
        within_slack = size_class and capacity // size_class - n_tokens <= max_slack
        length = n_tokens if within_slack else capacity // (size_class + 1)
        yield length
        n_tokens -= length


def _split_into_pieces(
    encoded: Iterable[EncodedTexts], capacity: int, max_slack: int
) -> Iterator[_Piece]:
    for doc_ids, ids, bounds in encoded:
        for doc_id, start, stop in zip(
            doc_ids.tolist(), bounds.tolist(), bounds[1:].tolist()
        ):
            offset = start
            for length in piece_lengths(stop - start, capacity, max_slack):
                piece_tokens = ids[offset : offset + length].tobytes()
                yield _Piece(doc_id, offset - start, length, stop - start, piece_tokens)
                offset += length


def _pack_harmonic(pieces: Iterable[_Piece], capacity: int) -> Iterator[list[_Piece]]:
    """Yield sequences of k class-k pieces, then pack the remainder with first-fit decreasing."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield open_sequences.pop(size_class)
    remaining = [piece for sequence in open_sequences.values() for piece in sequence]
    yield from _pack_first_fit_decreasing(remaining, capacity)


def _pack_first_fit_decreasing(
    pieces: list[_Piece], capacity: int
) -> Iterator[list[_Piece]]:
    pending = sorted(pieces, key=lambda piece: -piece.length)
    while pending:
        sequence = []
        deferred = []
        remaining_capacity = capacity
        for piece in pending:
            if piece.length <= remaining_capacity:
                sequence.append(piece)
                remaining_capacity -= piece.length
            else:
                deferred.append(piece)
        yield sequence
        pending = deferred


def _build_sequence_row(pieces: list[_Piece], capacity: int, pad_id: int) -> dict:
    placements, n_tokens = [], 0
    for piece in pieces:
        placements.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, n_tokens)
        )
        n_tokens += piece.length
    n_pad_tokens = 0 if n_tokens.bit_count() == 1 else capacity - n_tokens
    padding = pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little") * n_pad_tokens
    token_ids = b"".join(piece.token_ids for piece in pieces) + padding
    return {"n_tokens": n_tokens, "token_ids": token_ids, "pieces": placements}
