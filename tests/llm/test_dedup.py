"""Test exact, line-level and SimHash deduplication against brute-force implementations."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows_of
from wardsift.llm.dedup.exact import exact_duplicates, sha256
from wardsift.llm.dedup.lines import remove_repeated_lines
from wardsift.llm.dedup.simhash import link_similar_fingerprints, near_duplicates
from wardsift.model.declarations import BIGINT, columns
from wardsift.runtime.local import create_local_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

WHITESPACE_PATTERN = "[\x20\x09-\x0d]"


def colliding_digest(content):
    return (F.length(content) % 3).cast("string")


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_simhash(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = list(filter(None, re.split(WHITESPACE_PATTERN, lowercase_text)))
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("digest", [sha256, colliding_digest])
def test_keeps_longest_text_then_lowest_id_despite_hash_collisions(spark, digest):
    rng = random.Random(1)
    texts = ["".join(rng.choices("a𠀋 \n\xa0", k=rng.randrange(5))) for _ in range(200)]
    rows = make_edge_case_rows() + list(enumerate(texts + ["one hot text"] * 100))
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[re.sub(WHITESPACE_PATTERN, "", text)].append((-len(text), doc_id))
    expected = [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]
    result_df = exact_duplicates(make_documents_df(spark, rows), digest=digest, salts=2)
    assert rows_of(result_df.drop("digest")) == sorted(expected)


def test_digest_is_sha256_of_text_without_whitespace(spark):
    result_df = exact_duplicates(make_documents_df(spark, [(1, " é\tb\n"), (2, None)]))
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in ("éb", "")]
    assert rows_of(result_df, "doc_id", "digest") == list(enumerate(digests, start=1))


@pytest.mark.parametrize("window", [1, 3])
def test_removes_repeated_line_windows_across_and_within_documents(spark, window):
    rng = random.Random(window)
    line_choices = ["menu", "menu \r", "about", "login", "é", "help", "", " "]
    texts = [
        "\n".join(rng.choices(line_choices, k=rng.randrange(14))) for _ in range(60)
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts), (99, "again\n" * 30_000)]

    first_occurrences, expected = {}, []
    for doc_id, text in normalize_rows(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if re.sub(WHITESPACE_PATTERN, "", line)
        ]
        for indices in zip(*(nonblank_indices[offset:] for offset in range(window))):
            content = tuple(lines[i].strip() for i in indices)
            position = (doc_id, indices[0])
            if first_occurrences.setdefault(content, position) != position:
                removed_indices.update(range(indices[0], indices[-1] + 1))
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        expected.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(removed_indices))
        )

    result_df = remove_repeated_lines(make_documents_df(spark, rows), window=window)
    assert rows_of(result_df.drop("original")) == expected


def test_line_removal_applies_per_text_for_rows_with_same_id(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (2, "w\nx\ny\nz")]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert rows_of(result_df, "doc_id", "text") == [rows[0], (2, "d"), rows[2]]


def test_near_duplicate_components_match_all_pairs_comparison(spark):
    rng, rows = random.Random(1), make_edge_case_rows(long_words=70_000)
    for _ in range(6):
        words = generate_text(rng, 250).split()
        for _ in range(15):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            rows.append((len(rows), " ".join(words)))
    rows += [(200, "One"), (201, "one  TWO"), (202, "One\ntwo"), (203, "É"), (204, "é")]
    rows += [(doc_id, rows[20][1]) for doc_id in range(300, 350)]

    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in normalize_rows(rows)
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = reference_connected_components(fingerprints, edges)
    actual = rows_of(near_duplicates(make_documents_df(spark, rows)))
    assert [
        (doc_id, signed_hash % 2**64, component_id)
        for doc_id, signed_hash, component_id in actual
    ] == [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in normalize_rows(rows)
    ]


@pytest.mark.parametrize(("max_distance", "shared_blocks"), [(3, 3), (2, 1)])
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, shared_blocks
):
    rng = random.Random(max_distance)
    bit_masks = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 19))]
    fingerprints = {sum(rng.sample(bit_masks, rng.randint(3, 8))) for _ in range(500)}
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]

    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), columns(fingerprint=BIGINT)
    )
    edges = rows_of(
        link_similar_fingerprints(
            fingerprints_df, max_distance, shared_blocks, bucket_limit=8
        )
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    expected = reference_connected_components(fingerprints, reference_edges)
    assert (
        reference_connected_components(fingerprints, edges) == expected
        and 10 < len(set(expected.values())) < 450
    )


@pytest.mark.parametrize(
    "operator", [exact_duplicates, remove_repeated_lines, near_duplicates]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).collect() == []
