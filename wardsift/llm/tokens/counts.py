"""Count greedy WordPiece tokens in linear time without materializing them.

Implements the automaton from Song et al., "Fast WordPiece tokenization" (2021), which traverses a
vocabulary trie. When the next byte has no edge, the node's failure link leads to the state reached
after popping the longest matches, so no byte is read twice. The paper stores the popped pieces with
each link; counting only requires their number.
"""

import json
import re
import string
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.llm.corpus import cast_text_to_binary, select_texts
from wardsift.llm.tokens.words import iter_word_groups

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown_words")

# A word is one ASCII punctuation character, or a run with no ASCII punctuation or whitespace.
_PUNCTUATION = re.escape(string.punctuation)
_WORD_PATTERN = re.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+".encode())

# The trie has separate roots for word-initial pieces and continuation pieces.
_WORD_ROOT, _REST_ROOT, _DEAD_END = 0, 1, -1

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a pop count for each node."""

    def __init__(
        self, initial_pieces: Iterable[bytes], suffix_pieces: Iterable[bytes]
    ) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {self._insert(_REST_ROOT, piece) for piece in suffix_pieces}
        self._links = [_DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        self._link_nodes(terminal_nodes)

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> Self:
        """Build the automaton from a vocabulary whose continuation pieces start with `prefix`."""
        pieces = list(pieces)
        suffix_pieces = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(map(str.encode, pieces), map(str.encode, suffix_pieces))

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Build the automaton from a WordPiece or byte-level tokenizer JSON file.

        In a byte-level vocabulary, single bytes and space-prefixed pieces can start a word, and
        pieces without a leading space can continue one, so no word is out of vocabulary.
        """
        definition = json.loads(Path(path).read_text("utf-8"))
        model = definition["model"]
        if model["type"] == "WordPiece":
            return cls.from_word_pieces(
                model["vocab"], model["continuing_subword_prefix"]
            )
        if (definition.get("decoder") or {}).get("type") != "ByteLevel":
            raise ValueError(
                f"{path} holds neither a WordPiece nor a byte-level vocabulary"
            )

        non_printable = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, 0x100))
        pieces = [
            token.translate(byte_decoder).encode("latin-1") for token in model["vocab"]
        ]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(b" ")]
        suffix_pieces = [piece for piece in pieces if not piece.startswith(b" ")]
        return cls(
            initial_pieces + [piece for piece in suffix_pieces if len(piece) == 1],
            suffix_pieces,
        )

    def count_pieces(self, word: bytes) -> int | None:
        """Count a word's pieces by greedy longest match, or return None if matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, count = _WORD_ROOT, 0
        for byte in word:
            while byte not in edges[node]:
                node, count = links[node], count + pops[node]
                if node == _DEAD_END:
                    return None
            node = edges[node][byte]
        while node > _REST_ROOT:
            node, count = links[node], count + pops[node]
        return None if node == _DEAD_END else count

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _link_nodes(self, terminal_nodes: set[int]) -> None:
        """Compute failure links breadth-first, since each depends on those of shallower nodes."""
        edges = self._edges
        links = self._links
        pops = self._pops
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], pops[node] = _REST_ROOT, 1
                    continue
                state, pop_count = links[parent], pops[parent]
                while state != _DEAD_END and byte not in edges[state]:
                    state, pop_count = links[state], pop_count + pops[state]
                if state != _DEAD_END:
                    links[node], pops[node] = edges[state][byte], pop_count


def count_tokens(
    documents: DataFrame, automaton: LongestMatchAutomaton, *passthrough_cols: str
) -> DataFrame:
    """Return `doc_id`, `passthrough_cols`, `n_words`, `n_tokens` and `n_unknown_words` per row.

    An out-of-vocabulary word counts as one token regardless of length. Texts with no words get
    zero counts, and rows with duplicate ids are counted separately. Requires no shuffle.
    """
    if conflicting_cols := {"doc_id", "text", *COUNT_COLUMNS} & set(passthrough_cols):
        raise ValueError(
            f"the result has its own {', '.join(sorted(conflicting_cols))}"
        )

    def count_segment(segment: bytes) -> tuple[int, int, int]:
        piece_counts = list(map(automaton.count_pieces, _WORD_PATTERN.findall(segment)))
        n_unknown = piece_counts.count(None)
        return len(piece_counts), sum(filter(None, piece_counts)) + n_unknown, n_unknown

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct_words, group in iter_word_groups(batches):
            count_matrix = np.fromiter(
                map(count_segment, distinct_words.to_numpy(False)),
                (np.int32, len(COUNT_COLUMNS)),
            )
            counts_by_column = dict(zip(COUNT_COLUMNS, count_matrix.T.copy()))
            for dict_encoded in group:
                result = dict_encoded.rows.drop_columns("text")
                for name, counts in counts_by_column.items():
                    result = result.append_column(
                        name, pa.array(dict_encoded.sum_per_text(counts))
                    )
                yield result

    texts = cast_text_to_binary(select_texts(documents, *map(F.col, passthrough_cols)))
    schema_df = texts.drop("text").withColumns(
        dict.fromkeys(COUNT_COLUMNS, F.lit(None).cast("long"))
    )
    return texts.mapInArrow(count_partition, schema_df.schema)


def rollup_token_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return `n_documents` and summed counts per group, with subtotals and a grand total.

    `rolled_up` is the number of trailing `group_cols` a row aggregates over, which distinguishes
    a subtotal from a group with a null key.
    """
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    rolled_up = F.bit_count(F.grouping_id()).alias("rolled_up")
    return counts.rollup(*group_cols).agg(
        rolled_up, F.count("*").alias("n_documents"), *sums
    )
