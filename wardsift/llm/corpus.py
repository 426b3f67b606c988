"""Read corpus tables and select the `doc_id` and `text` columns used by every operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.runtime import folders

# Identifies a text even when IDs are duplicated, so offsets are never applied to the wrong text.
TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]

# With fewer bytes per core than this, a scan may have too few row groups to keep all cores busy.
_SMALL_TABLE_BYTES_PER_CORE = 4 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it across all cores if it is small."""
    documents = read_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        folders.size_bytes(spark, f"{folder}/documents.parquet")
        < cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return documents.repartition(cores, "doc_id")
    return documents


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and `extra_cols`, dropping rows with a null ID."""
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        _text_or_empty().alias("text"),
        *extra_cols,
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like `select_texts`, but include all `TEXT_KEY_COLUMNS`."""
    return select_texts(
        documents, F.xxhash64(_text_or_empty()).alias("text_hash"), *extra_cols
    )


def join_without_broadcast(
    df: DataFrame, results: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join per-document results, which grow with the corpus and can't be broadcast."""
    return df.join(results.hint("merge"), join_key, how)


def cast_text_to_binary(texts: DataFrame) -> DataFrame:
    """Cast the `text` column to UTF-8 bytes."""
    return texts.withColumn("text", F.col("text").cast("binary"))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
