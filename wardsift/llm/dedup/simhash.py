"""Near-duplicate detection with SimHash, using pigeonhole blocking to find similar fingerprints.

The method follows Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007).
If fingerprints are split into d + s blocks, any two that differ in at most d bits match on at
least s blocks. Every combination of s blocks is therefore used as a join key, and the Hamming
distance is verified within each resulting bucket.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively in the same
way, on the bits that vary among their members, until all are within the size limit. Splitting
loses no matches, and each bucket emits only the edges needed to connect its similar members.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.corpus import cast_text_to_binary, select_texts
from wardsift.operators.components import connected_components
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.scratch import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shared_blocks: int = 3,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `fingerprint` and `component_id`.

    Fingerprints are linked if they differ in at most `max_distance` bits, and `component_id` is
    the lowest document id in the connected component. Texts without words have fingerprint 0 and
    are linked like any other. Rows that share an id each produce a row based on their own text.
    `shared_blocks` and `bucket_limit` tune the search without affecting the result; see
    `link_similar_fingerprints`.
    """
    doc_fingerprints = materialize(
        fingerprints(documents, shingle_words), "fingerprints"
    ).rows
    deduplicated = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_fingerprints = materialize(deduplicated, "distinct-fingerprints").rows

    edges = link_similar_fingerprints(
        distinct_fingerprints, max_distance, shared_blocks, bucket_limit
    )
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "component"
    )
    component = F.coalesce("component", "fingerprint")
    clustered = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", component)
    members = materialize(clustered, "fingerprint-components")
    component_ids = members.reduced(
        lambda df: df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = members.reduced(
        lambda df: join_many_to_one(df, component_ids, ["component"], "inner")
    )
    joined = join_many_to_one(
        doc_fingerprints, component_lookup, ["fingerprint"], "inner"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the text's SimHash as a signed 64-bit integer.

    Text is tokenised on ASCII whitespace, and only A to Z are lower-cased. A bit is set if it is
    set in the XXH64 hash of more than half of the shingles, including duplicates. A text with
    fewer than `shingle_words` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            simhashes = [
                _simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(simhashes, pa.int64()),
                }
            )

    texts = cast_text_to_binary(select_texts(documents))
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    shared_blocks: int,
    bucket_limit: int,
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all distinct `fingerprint` values within `max_distance`.

    Increasing `shared_blocks` gives longer join keys and fewer false candidates, but more keys per
    fingerprint. Buckets compared within a task are capped at the larger of `bucket_limit` and
    2 ** `max_distance` members; pigeonhole blocking cannot guarantee a split below the latter.
    """
    if max_distance < 0 or shared_blocks < 1 or max_distance + shared_blocks > _BITS:
        raise ValueError(
            f"cannot cut {_BITS} bits into {max_distance} + {shared_blocks} blocks"
        )
    limit = max(bucket_limit, 2**max_distance)
    masks = F.array(
        *map(F.lit, _block_masks(max_distance + shared_blocks, shared_blocks))
    )
    pending = _assign_buckets(
        distinct_fingerprints.withColumn("bucket", F.lit(0)), masks
    )

    within_limit_dfs = []
    while True:
        oversized = materialize(
            _find_oversized_buckets(pending, limit, max_distance), "crowded-buckets"
        )
        if not oversized.count:
            break
        within_limit_dfs.append(
            join_many_to_one(pending, oversized, ["bucket"], "left_anti")
        )
        rows_to_split = join_many_to_one(pending, oversized, ["bucket"], "inner")
        pending = materialize(
            _assign_buckets(rows_to_split, F.col("masks")), "finer-buckets"
        ).rows

    bucketed = reduce(DataFrame.unionByName, within_limit_dfs, pending)
    buckets = bucketed.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select(
        F.sort_array("members").alias("members")
    )
    return candidate_buckets.mapInArrow(
        partial(_build_verified_edges, max_distance), "a long, b long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
            -1, _BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hash_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _block_masks(n_blocks: int, n_shared: int) -> list[int]:
    """Return a signed bitmask for each combination of `n_shared` out of `n_blocks` blocks."""
    block_masks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    unsigned_masks = [
        sum(combination) for combination in combinations(block_masks, n_shared)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint one sub-bucket per mask, keyed on its bucket and the masked bits."""
    exploded = df.select("fingerprint", "bucket", F.explode(masks).alias("mask"))
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return exploded.select(
        "fingerprint", F.xxhash64("bucket", "mask", masked_bits).alias("bucket")
    )


def _find_oversized_buckets(
    bucketed: DataFrame, limit: int, max_distance: int
) -> DataFrame:
    """Return each `bucket` larger than `limit`, with `masks` that partition its varying bits."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    buckets = bucketed.groupBy("bucket").agg(
        F.count("*").alias("size"), varying_mask.alias("varying")
    )
    single_bit_masks = F.array(*map(F.lit, _block_masks(_BITS, 1)))
    varying_bits = F.filter(
        single_bit_masks, lambda bit: F.col("varying").bitwiseAND(bit) != 0
    )

    def build_block_mask(block: int) -> Column:
        block_bits = F.filter(
            varying_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = F.array(*map(build_block_mask, range(max_distance + 1)))
    return buckets.filter(F.col("size") > limit).select("bucket", masks.alias("masks"))


def _build_verified_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs within `max_distance` in each bucket's `members`."""
    for batch in batches:
        simhashes = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        stops = np.repeat(np.cumsum(sizes), sizes)
        starts = stops - np.repeat(sizes, sizes)
        components = np.arange(len(simhashes))
        active = np.arange(len(simhashes))
        edges = []
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < stops[active]]
            differing_bits = (simhashes[active] ^ simhashes[active + offset]).view(
                np.uint64
            )
            matches = active[np.bitwise_count(differing_bits) <= max_distance]
            for index in matches[components[matches] != components[matches + offset]]:
                if components[index] != components[index + offset]:
                    bucket_components = components[starts[index] : stops[index]]
                    bucket_components[
                        bucket_components == components[index + offset]
                    ] = components[index]
                    edges.append((index, index + offset))
        endpoints = simhashes[np.array(edges, np.int64).reshape(-1, 2)]
        yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})
