"""Run one corpus operator on a folder of tables, and write its result to a new folder."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardsift.llm.corpus import read_documents, read_table
from wardsift.llm.decontamination import contamination
from wardsift.llm.dedup.exact import exact_duplicates
from wardsift.llm.dedup.lines import remove_repeated_lines
from wardsift.llm.dedup.simhash import near_duplicates
from wardsift.llm.pii.spans import find_personal_data, redact
from wardsift.llm.quality.labelled import train_and_classify
from wardsift.llm.substrings.removal import remove_repeated_strings
from wardsift.llm.tokens.counts import LongestMatchAutomaton, count_tokens
from wardsift.llm.tokens.encoding import Encoder, get_tokenizer_path
from wardsift.llm.tokens.packing import pack_documents
from wardsift.llm.tokens.store import TokenStore
from wardsift.runtime.session import get_or_create_session


@dataclass(frozen=True)
class _Corpus:
    spark: SparkSession
    folder: str
    chosen_tokenizer: Path | None

    @property
    def documents(self) -> DataFrame:
        return read_documents(self.spark, self.folder)

    @property
    def tokenizer(self) -> Path:
        return self.chosen_tokenizer or get_tokenizer_path()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


_TABLE_JOBS: dict[str, Callable[[_Corpus], DataFrame]] = {
    "quality": lambda corpus: train_and_classify(
        corpus.documents, corpus.table("labels")
    ),
    "exact-duplicates": lambda corpus: exact_duplicates(corpus.documents),
    "near-duplicates": lambda corpus: near_duplicates(corpus.documents),
    "cut-lines": lambda corpus: remove_repeated_lines(corpus.documents).drop(
        "original"
    ),
    "cut-strings": lambda corpus: remove_repeated_strings(corpus.documents).drop(
        "kept"
    ),
    "contamination": lambda corpus: contamination(
        corpus.documents, corpus.table("benchmark")
    ),
    "redact": lambda corpus: redact(
        corpus.documents, find_personal_data(corpus.documents)
    ),
    "count-tokens": lambda corpus: count_tokens(
        corpus.documents, LongestMatchAutomaton.from_file(corpus.tokenizer)
    ),
    "pack": lambda corpus: pack_documents(
        corpus.documents, Encoder.from_file(corpus.tokenizer)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="wardsift.llm", description=__doc__)
    parser.add_argument("job", choices=[*_TABLE_JOBS, "store-tokens"])
    parser.add_argument(
        "folder", help="holds documents.parquet, and labels or benchmark if needed"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--tokenizer", type=Path, help="a JSON file (default: in TOKENIZER_DIR)"
    )
    options = parser.parse_args(argv)

    corpus = _Corpus(get_or_create_session(), options.folder, options.tokenizer)
    if options.job in _TABLE_JOBS:
        _TABLE_JOBS[options.job](corpus).write.parquet(options.output)
    else:
        store = TokenStore(corpus.spark, options.output)
        store.write(corpus.documents, Encoder.from_file(corpus.tokenizer))
