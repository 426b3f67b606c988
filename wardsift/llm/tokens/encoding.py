"""Encode texts as token ids using a `tokenizers` library file."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardsift.llm.batches import to_binary_array, split_by_size, flatten_binary_array
from wardsift.llm.corpus import cast_text_to_binary, select_texts
from wardsift.llm.tokens.words import (
    follows_non_whitespace,
    is_space,
    no_starts,
    iter_word_groups,
    word_starts,
)

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_TEXT = 128
_BYTES_PER_CALL = 32 * 1024


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return Path(folder, name)


def prepare_texts_for_encoding(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and binary `text` for `Encoder`, replacing invalid UTF-8 with U+FFFD."""
    return cast_text_to_binary(
        select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    )


class EncodedTexts(NamedTuple):
    """Tokenized documents, where `doc_ids[i]` has token ids `ids[bounds[i]:bounds[i + 1]]`."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized with Spark tasks and appends `end_id` to each document.

    Adds no other special tokens and applies no truncation or padding.
    """

    definition: str
    end_id: int
    word_by_word: bool

    @classmethod
    def from_file(cls, path: str | Path, end_id: int = 0) -> Self:
        """Load a tokenizer JSON file. Executors do not need access to the file."""
        definition = Path(path).read_text("utf-8")
        return cls(
            definition, end_id, _supports_wordwise_encoding(json.loads(definition))
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedTexts]:
        """Encode batches from `prepare_texts_for_encoding`, preserving order.

        Words are deduplicated across texts before tokenizing, provided this yields the same ids.
        """
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.word_by_word:
            added_tokens = tokenizer.get_added_tokens_decoder().values()
            find_starts = partial(
                _word_starts_outside_added_tokens,
                [token.content.encode() for token in added_tokens],
            )
            encode_fn = partial(
                _encode_words, tokenizer, _token_byte_lengths(tokenizer)
            )
        else:
            find_starts, encode_fn = no_starts, partial(_encode_texts, tokenizer)

        for distinct_words, group in iter_word_groups(batches, find_starts):
            ranges = split_by_size(
                flatten_binary_array(distinct_words)[1], _BYTES_PER_CALL
            )
            encoded_words = pa.concat_arrays(
                [encode_fn(distinct_words[start:stop]) for start, stop in ranges]
            )
            token_counts = (
                pc.binary_length(encoded_words).to_numpy() // TOKEN_ID_DTYPE.itemsize
            )
            for texts in group:
                ids = flatten_binary_array(encoded_words.take(texts.codes))[0].view(
                    TOKEN_ID_DTYPE
                )
                lengths = texts.sum_per_text(token_counts)
                yield EncodedTexts(
                    texts.rows["doc_id"].to_numpy(),
                    np.insert(ids, np.cumsum(lengths), self.end_id),
                    np.append(0, np.cumsum(lengths + 1)),
                )


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether the tokenizer splits at all `word_starts` and has a token for every byte."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            re.search(r"\s", token["content"])
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


def _word_starts_outside_added_tokens(
    added_tokens: list[bytes], data: np.ndarray
) -> np.ndarray:
    """Return the `word_starts` that are not inside an added token such as <|endoftext|>."""
    text = data.tobytes()
    in_added_token = np.zeros(len(data), bool)
    for token in added_tokens:
        offset = -1
        while (offset := text.find(token, offset + 1)) >= 0:
            in_added_token[offset + 1 : offset + len(token)] = True
    starts = word_starts(data)
    return starts[~in_added_token[starts]]


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    return lengths


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Tokenize each text and return its token ids as a binary value."""
    strings = texts.cast(pa.string()).to_pylist()
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


def _encode_words(
    tokenizer: Tokenizer, token_lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode like `_encode_texts`, first concatenating words the tokenizer will split again."""
    data, bounds = flatten_binary_array(words)
    is_joined = np.zeros(len(bounds), bool)
    is_joined[1:-1] = is_space(data, bounds[1:-1]) & follows_non_whitespace(
        data, bounds[1:-1]
    )
    is_joined[::_WORDS_PER_TEXT] = False
    encoded = _encode_texts(tokenizer, to_binary_array(data, bounds[~is_joined]))
    ids = flatten_binary_array(encoded)[0].view(TOKEN_ID_DTYPE)
    return to_binary_array(
        ids, token_lengths.take(ids).cumsum().searchsorted(bounds, "right")
    )
