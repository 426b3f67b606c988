"""Tests for token encoding, counting and packing against `tokenizers` and naive references."""

import random
import re
import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from tests.llm.corpora import (
    make_documents_df,
    normalize_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import plan_of, rows_of
from wardsift.llm.tokens.counts import (
    LongestMatchAutomaton,
    count_tokens,
    rollup_token_counts,
)
from wardsift.llm.tokens.encoding import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from wardsift.llm.tokens.packing import pack_documents, piece_lengths, explode_pieces

WORD_PATTERN = re.compile("[{0}]|[^ \t-\r{0}]+".format(re.escape(string.punctuation)))


def count_greedy_tokens(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = list(
            filter(word.startswith, continuation_pieces if count else initial_pieces)
        )
        if not matches:
            return None
        word = word[max(map(len, matches)) :]
        count = count + 1
    return count


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    rng = random.Random(1)
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ] + ["\u180e", "\u200b"]
    fragments = [
        *whitespace,
        *" " * 20,
        *"\n\n''.,<|>!7é𠀋ß\x00st",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    fragments += ["a"] * 9
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    texts += [generate_text(rng, 60_000), "", ""]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )

    actual = [
        ids.tolist()
        for encoded in Encoder.from_file(get_tokenizer_path(name), 5).encode(
            [batch, batch[-1:]]
        )
        for ids in np.split(encoded.ids, encoded.bounds[1:-1])
    ]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    reference_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in [*texts, ""]
    ]
    assert actual == [[*ids, 5] for ids in reference_ids]


@pytest.mark.parametrize("text", ["", "a", "é ", "a few words"])
def test_encodes_batch_of_short_texts(encoder, plain_ids, text):
    (encoded,) = encoder.encode(
        [pa.record_batch({"doc_id": [1, 2], "text": [text.encode()] * 2})]
    )
    ids = plain_ids(text)
    assert (encoded.ids.tolist(), encoded.bounds.tolist()) == (
        ids * 2,
        [0, len(ids), 2 * len(ids)],
    )


PIECES = st.lists(st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=25)


@settings(deadline=None, database=None, max_examples=400)
@given(
    PIECES, PIECES, st.lists(st.text("abc", max_size=14).map(str.encode), max_size=20)
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    automaton = LongestMatchAutomaton(initial_pieces, continuation_pieces)
    for word in [*words, b"".join(initial_pieces[:1] + continuation_pieces)]:
        assert automaton.count_pieces(word) == count_greedy_tokens(
            word, initial_pieces, continuation_pieces
        )


def test_token_counts_match_wordpiece_model(spark, tmp_path):
    rng = random.Random(1)
    pieces = {*generate_text(rng, 150).split(), *"tarenmolisksudév.'"}
    vocab_tokens = [
        "[UNK]",
        *sorted(pieces),
        *sorted(f"##{piece[-3:]}" for piece in pieces),
    ]
    vocab = {token: token_id for token_id, token in enumerate(vocab_tokens)}
    model = WordPiece(vocab, unk_token="[UNK]", max_input_chars_per_word=10**6)
    Tokenizer(model).save(str(tmp_path / "pieces.json"))

    rows = make_edge_case_rows() + [
        (doc_id, generate_text(rng, 40) + ". ta,ta") for doc_id in range(30)
    ]
    expected = []
    for doc_id, text in normalize_rows(rows):
        ids_by_word = [
            [token.id for token in model.tokenize(word)]
            for word in WORD_PATTERN.findall(text)
        ]
        expected.append(
            (
                doc_id,
                len(ids_by_word),
                sum(map(len, ids_by_word)),
                ids_by_word.count([0]),
            )
        )
    automaton = LongestMatchAutomaton.from_file(tmp_path / "pieces.json")
    counts_df = count_tokens(make_documents_df(spark, rows), automaton, "lang")
    assert rows_of(counts_df.drop("lang")) == expected
    totals = [sum(column) for column in list(zip(*expected))[1:]]
    assert rows_of(rollup_token_counts(counts_df, "lang").filter("rolled_up = 1")) == [
        (None, 1, 37, *totals)
    ]
    assert count_tokens(make_documents_df(spark, []), automaton).collect() == []


def test_byte_level_vocabulary_tokenizes_any_word_in_linear_time():
    automaton = LongestMatchAutomaton.from_file(get_tokenizer_path())
    assert [automaton.count_pieces(word) for word in (b"future", b"futureness")] == [
        1,
        2,
    ]
    assert automaton.count_pieces(bytes(range(33, 256)) * 5000) > 0


@given(st.integers(0, 5000), st.integers(1, 1024), st.integers(0, 1024))
@settings(deadline=None, database=None)
def test_piece_lengths_sum_to_token_count_and_respect_max_slack(
    n_tokens, capacity, max_slack
):
    lengths = list(piece_lengths(n_tokens, capacity, max_slack))
    assert sum(lengths) == n_tokens
    assert (
        sum(capacity // (capacity // length) - length for length in lengths)
        <= max_slack
    )


@pytest.mark.parametrize("max_slack", [1, 64])
def test_packs_each_token_once_and_groups_pieces_by_size_class(
    spark, encoder, plain_ids, max_slack
):
    rng, capacity = random.Random(1), 64
    rows = make_edge_case_rows(3000) + [
        (doc_id, generate_text(rng, rng.randrange(40))) for doc_id in range(1500)
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows), encoder, capacity=64, max_slack=max_slack
    )
    sequences = packed_df.collect()

    actual = defaultdict(list)
    for piece in explode_pieces(packed_df).collect():
        ids = np.frombuffer(piece.token_ids, TOKEN_ID_DTYPE).tolist()
        actual[piece.doc_id, piece.doc_tokens] += enumerate(ids, piece.start)
    expected = defaultdict(list)
    for doc_id, ids in (
        (doc_id, plain_ids(text)) for doc_id, text in normalize_rows(rows)
    ):
        expected[doc_id, len(ids)] += enumerate(ids)
    assert actual.keys() == expected.keys()
    assert all(sorted(actual[key]) == sorted(expected[key]) for key in expected)

    n_harmonic_bins = 0
    for sequence in sequences:
        lengths = [piece.length for piece in sequence.pieces]
        offsets = [piece.offset for piece in sequence.pieces]
        assert [*offsets, sequence.n_tokens] == np.cumsum([0, *lengths]).tolist()
        padded_length = (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else capacity
        )
        assert (
            sequence.n_tokens
            <= len(sequence.token_ids) // 4
            == padded_length
            <= capacity
        )
        n_harmonic_bins += {capacity // length for length in lengths} == {len(lengths)}
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert n_harmonic_bins > 0.97 * len(sequences)
    fill_ratio = sum(sequence.n_tokens for sequence in sequences) / (
        capacity * len(sequences)
    )
    assert fill_ratio > (0.98 if max_slack == 1 else 0.8)


def test_packing_avoids_shuffle_and_ignores_row_order_within_partitions(spark, encoder):
    documents_df = spark.range(0, 300, 1, 2).selectExpr(
        "id AS doc_id", "repeat('ab ', id) AS text"
    )
    packed_df = pack_documents(documents_df, encoder)
    assert "Exchange" not in plan_of(packed_df)
    reversed_df = documents_df.sortWithinPartitions(documents_df.doc_id.desc())
    assert pack_documents(reversed_df, encoder).collect() == packed_df.collect()
    assert pack_documents(make_documents_df(spark, []), encoder).collect() == []
