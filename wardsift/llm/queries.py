"""Queries that run the corpus operators on a folder of tables, as functions of (spark, folder).

For operators that produce texts or token ids, the query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.llm.corpus import read_documents, read_table
from wardsift.llm.decontamination import contamination
from wardsift.llm.dedup.exact import exact_duplicates
from wardsift.llm.dedup.lines import remove_repeated_lines
from wardsift.llm.dedup.simhash import near_duplicates
from wardsift.llm.pii.spans import PII_KINDS, find_personal_data, spans_per_document
from wardsift.llm.quality.labelled import train_and_classify
from wardsift.llm.substrings.removal import remove_repeated_strings
from wardsift.llm.tokens.counts import LongestMatchAutomaton, count_tokens
from wardsift.llm.tokens.encoding import Encoder, get_tokenizer_path
from wardsift.llm.tokens.packing import pack_documents, explode_pieces
from wardsift.llm.tokens.store import TokenStore
from wardsift.runtime.scratch import scratch_path


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    cleaned = remove_repeated_strings(read_documents(spark, folder))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document's quality from its text and the statistics of its source."""
    return train_and_classify(
        read_documents(spark, folder), read_table(spark, folder, "labels")
    )


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen three-line windows from each document."""
    return remove_repeated_lines(read_documents(spark, folder)).drop("original")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    return contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the location of each piece."""
    sequences = pack_documents(
        read_documents(spark, folder), Encoder.from_file(get_tokenizer_path())
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        _token_ids_crc32(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words and greedy longest-match word pieces in each document."""
    automaton = LongestMatchAutomaton.from_file(get_tokenizer_path())
    return count_tokens(read_documents(spark, folder), automaton, "lang", "source")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to a scratch store, then read back and summarize each document."""
    store = TokenStore(spark, scratch_path(spark, "token-store"))
    store.write(
        read_table(spark, folder, "documents"), Encoder.from_file(get_tokenizer_path())
    )
    return store.read().select("doc_id", "start", "n_tokens", _token_ids_crc32())


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical one among those that differ only in whitespace."""
    groups = exact_duplicates(read_documents(spark, folder))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(read_documents(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in known formats."""
    documents = read_documents(spark, folder)
    doc_spans = spans_per_document(documents, find_personal_data(documents))
    format_matches = F.filter("spans", lambda span: span["by_format"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(format_matches, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return doc_spans.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(_format_spans(format_matches), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(format_matches)).cast("long").alias("n_discovered"),
    )


def _token_ids_crc32() -> Column:
    return F.crc32("token_ids").alias("ids_crc32")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
