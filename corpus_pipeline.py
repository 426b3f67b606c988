"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing `documents`,
`labels` and `benchmark`. All stages except the last preserve the input columns. Rows with a null
`doc_id` are dropped, null text is treated as empty, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.llm.corpus import join_without_broadcast, read_documents, read_table
from wardsift.llm.decontamination import contamination
from wardsift.llm.dedup.lines import remove_repeated_lines
from wardsift.llm.dedup.simhash import near_duplicates
from wardsift.llm.quality.labelled import train_and_classify
from wardsift.llm.tokens.encoding import Encoder, get_tokenizer_path
from wardsift.llm.tokens.packing import pack_documents, explode_pieces
from wardsift.operators.dedupe import last_per_key
from wardsift.runtime.scratch import scratch_path, scratch_scope
from wardsift.runtime.session import get_or_create_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with no words.

    The classifier is trained on the labelled documents in `sf_dir`. Rows that share a `doc_id`
    are all kept if any of them is accepted.
    """
    labels = read_table(spark, sf_dir, "labels")
    training_docs = read_documents(spark, sf_dir)
    return _filter_by_doc_ids(
        docs, train_and_classify(docs, labels, training_docs).filter("kept")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows and recompute `n_chars`.

    A document is dropped if the removal leaves only whitespace. Duplicate rows get the same edits.
    """
    is_emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [
        updates.get(name, F.col("original")[name]).alias(name) for name in docs.columns
    ]
    return remove_repeated_lines(docs).filter(~is_emptied).select(columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each SimHash cluster.

    If several rows share that ID, keep only the one whose text sorts last.
    """
    canonical_docs = near_duplicates(docs).filter(
        F.col("doc_id") == F.col("component_id")
    )
    candidates = _filter_by_doc_ids(docs, canonical_docs).select(
        "doc_id", F.struct("*").alias("row")
    )
    sort_key = F.coalesce(F.col("row")["text"], F.lit(""))
    return last_per_key(candidates, ["doc_id"], sort_key).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, along with all rows sharing their `doc_id`."""
    contamination_flags = contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _filter_by_doc_ids(docs, contamination_flags.filter(~F.col("contaminated")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return each piece's token IDs and position."""
    pieces = explode_pieces(
        pack_documents(docs, Encoder.from_file(get_tokenizer_path()))
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the packed pieces."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("folder")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(get_or_create_session(), args.folder).write.parquet(args.output)


def _filter_by_doc_ids(docs: DataFrame, accepted_df: DataFrame) -> DataFrame:
    return join_without_broadcast(
        docs, accepted_df.select("doc_id"), "doc_id", "left_semi"
    ).to(docs.schema)


if __name__ == "__main__":
    main()
