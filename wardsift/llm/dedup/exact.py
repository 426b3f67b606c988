"""Exact deduplication, using a three-stage aggregation to avoid skew from large duplicate groups.

Duplicates are first combined map-side within each input partition, then aggregated by digest and
salt, and finally merged across salts, with at most one row per salt and text. Every stage groups
by the full text as well as its digest, so a hash collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.corpus import select_texts
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.concurrency import run_concurrently
from wardsift.runtime.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return text


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lowercase hex."""
    return F.sha2(content, 256)


def exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Group duplicates and return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` per row.

    Texts are duplicates if they are identical after `normalize`, so null and blank texts form one
    group. The row with the longest original text in code points is kept, with ties broken by the
    smallest ID. Identical rows each count towards the group size and get the same result.
    """
    df = select_texts(documents).select(
        "doc_id",
        F.length("text").alias("length"),
        normalize(F.col("text")).alias("content"),
    )
    df = df.withColumn("digest", digest(F.col("content")))
    groups, doc_digests = run_concurrently(
        documents.sparkSession,
        lambda: materialize(
            _group_by_content(df, salts).drop("content"), "text-groups"
        ),
        lambda: materialize(df.select("doc_id", "digest"), "digests"),
    )

    # Rows without a hash collision can join to their group on the digest alone, without the text.
    texts_per_digest = groups.rows.groupBy("digest").count()
    collisions = materialize(
        texts_per_digest.filter("count > 1").select("digest"), "ambiguous"
    )
    non_colliding = join_many_to_one(
        doc_digests.rows, collisions, ["digest"], "left_anti"
    )
    assigned = join_many_to_one(
        non_colliding, groups.reduced(_filter_duplicate_groups), ["digest"], "left"
    )
    if collisions.count:
        colliding = join_many_to_one(df, collisions, ["digest"], "left_semi")
        colliding_groups = materialize(
            _group_by_content(colliding, salts), "colliding-groups"
        )
        resolved = join_many_to_one(
            colliding, colliding_groups, ["digest", "content"], "inner"
        )
        assigned = assigned.unionByName(resolved.select(assigned.columns))

    keep_id = F.coalesce("keep_id", "doc_id")
    return assigned.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "digest",
    )


def _group_by_content(df: DataFrame, salts: int) -> DataFrame:
    """Return `digest`, `content`, `keep_id` and `group_size` for each distinct text."""
    sort_key = F.struct((-F.col("length")).alias("shortness"), "doc_id")
    # Use one salt per partition so map-side aggregation emits one row per text and partition.
    salted = df.withColumn("salt", F.spark_partition_id() % salts)
    partial_aggregates = salted.groupBy("digest", "salt", "content").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("copies")
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.min("winner")["doc_id"].alias("keep_id"), F.sum("copies").alias("group_size")
    )


def _filter_duplicate_groups(groups: DataFrame) -> DataFrame:
    return groups.filter(F.col("group_size") > 1)
