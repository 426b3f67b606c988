"""Test benchmark overlap detection against a brute-force search over all alignments."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    LARGE_TABLE_SETTINGS,
    append_table_file,
    plan_of,
    rows_of,
    settings,
    written_frames,
)
from wardsift.llm.corpus import read_table
from wardsift.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    contamination,
)
from wardsift.model.declarations import BIGINT, TEXT, columns
from wardsift.runtime.local import create_local_dataframe


def checked(spark, rows, items):
    benchmark = create_local_dataframe(spark, items, columns(item_id=BIGINT, text=TEXT))
    return rows_of(contamination(make_documents_df(spark, rows), benchmark))


def overlaps(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"\w+", text.lower()) for text in (doc_text, item_text)
    )
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= i < len(doc_words) and doc_words[i] == word
            for i, word in enumerate(item_words, offset)
        ]
        if any(
            sum(matches[start : start + 13]) >= 11 for start in range(len(item_words))
        ):
            return True
    return False


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    words = [f"word{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]
    actual = checked(spark, enumerate(texts), [(7, ", ".join(words).upper())])
    assert [contaminated for _, contaminated, _ in actual] == [
        len(positions) == 2 for positions in substitutions
    ]


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_TABLE_SETTINGS], ids=["small benchmark", "large benchmark"]
)
def test_matches_brute_force_on_noisy_and_partial_passages(spark, sizes):
    rng = random.Random(1)
    rows = make_edge_case_rows(long_words=300)
    items = [(item_id, generate_text(rng, rng.randint(11, 30))) for item_id in range(5)]
    items += [items[0], (5, f"{items[1][1]} and more")]
    for i in range(120):
        words = rng.choice(items)[1].split()[rng.randrange(4) :][: rng.randint(8, 30)]
        noisy_words = [word if rng.random() > 0.15 else "noise" for word in words]
        prefix = generate_text(rng, i % 4)
        suffix = generate_text(rng, i % 3)
        rows.append((i, " ".join([prefix, *noisy_words, suffix])))

    expected_matches = [
        (
            doc_id,
            sorted(
                {item_id for item_id, item_text in items if overlaps(text, item_text)}
            ),
        )
        for doc_id, text in normalize_rows(rows)
    ]
    with settings(spark, sizes):
        assert checked(spark, rows, items) == [
            (doc_id, bool(ids), ids) for doc_id, ids in expected_matches
        ]
    assert 20 < sum(bool(ids) for _, ids in expected_matches) < 100


def test_short_items_require_full_match_and_are_found_at_end_of_long_text(spark):
    short_item = "one two three four five six seven eight"
    too_short_item = "yes or no"
    rows = [
        (1, f"{generate_text(random.Random(1), 50_000)} {short_item}"),
        (2, short_item[:-1]),
        (3, too_short_item),
    ]
    items = [(None, short_item), (1, too_short_item), (2, None), (3, "")]
    assert checked(spark, rows, items) == [
        (1, True, []),
        (2, False, []),
        (3, False, []),
    ]


def test_hot_key_verification_is_distributed_across_tasks(spark, as_if_large):
    single_seed_text = "one two three four five six seven"
    benchmark = create_local_dataframe(
        spark, [(1, single_seed_text)], columns(item_id=BIGINT, text=TEXT)
    )
    documents = make_documents_df(spark, enumerate([single_seed_text] * 2000))
    matches_df = find_benchmark_overlaps(documents, benchmark).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [count for _, count in rows_of(matches_df.groupBy("task").count())]
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 1000


def test_text_is_scanned_once_and_not_shuffled_for_small_benchmark(spark, tmp_path):
    passage = generate_text(random.Random(1), 20)
    rows = [
        {"doc_id": 1, "text": passage},
        {"doc_id": 2, "text": generate_text(random.Random(2), 20)},
    ]
    append_table_file(tmp_path, "documents", columns(doc_id=BIGINT, text=TEXT), rows)
    benchmark = create_local_dataframe(
        spark, [(7, passage)], columns(item_id=BIGINT, text=TEXT)
    )
    with written_frames() as written_dfs:
        result_df = contamination(
            read_table(spark, str(tmp_path), "documents"), benchmark
        )

    plans = "".join(map(plan_of, [*written_dfs, result_df]))
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput (.*)", plans))
    broadcast_inputs = "".join(re.findall(r"\) BroadcastExchange\nInput (.*)", plans))
    assert "doc_id#" in shuffle_inputs and not re.search(
        r"\b(text|words|own_words)#", shuffle_inputs
    )
    assert "seed#" in broadcast_inputs and "doc_id#" not in broadcast_inputs
    assert plans.count("ReadSchema: struct<doc_id:bigint,text:string>") == 1
    assert rows_of(result_df) == [(1, True, [7]), (2, False, [])]


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_TABLE_SETTINGS], ids=["small benchmark", "large benchmark"]
)
def test_rows_with_same_id_are_matched_separately_and_share_results(spark, sizes):
    words_a, words_b = ([f"{prefix}{i}" for i in range(13)] for prefix in "ab")
    items = [(7, " ".join(words_a)), (8, " ".join(words_b)), (9, None)]
    head = " ".join(words_a[:8])
    tail = " ".join(["other"] * 5 + words_a[5:])
    rows = [(1, items[0][1]), (1, items[1][1]), (1, None), (2, head), (2, tail)]
    rows += [
        (3, items[1][1]),
        (3, items[1][1]),
        (4, None),
        (5, ""),
        (None, items[0][1]),
    ]
    with settings(spark, sizes):
        assert checked(spark, rows, items) == [
            *[(1, True, [7, 8])] * 3,
            *[(2, False, [])] * 2,
            *[(3, True, [8])] * 2,
            (4, False, []),
            (5, False, []),
        ]


def test_handles_empty_benchmark_or_documents(spark):
    text = generate_text(random.Random(1), 20)
    assert checked(spark, [(1, text)], []) == [(1, False, [])]
    assert checked(spark, [], [(1, text)]) == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapConfig(masks=("111111",))
