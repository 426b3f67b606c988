"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.arrays import bind_once, indices
from wardsift.llm.corpus import (
    TEXT_KEY_COLUMNS,
    join_without_broadcast,
    select_keyed_texts,
)
from wardsift.llm.pii.bootstrap import (
    DEFAULT_BOOTSTRAP_CONFIG,
    BootstrapConfig,
    propagate_labels,
    pattern_graph,
)
from wardsift.llm.pii.formats import KNOWN_FORMATS
from wardsift.llm.pii.mentions import find_mentions
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.scratch import materialize

PII_KINDS = [pii_format.kind for pii_format in KNOWN_FORMATS]


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rules: BootstrapConfig = DEFAULT_BOOTSTRAP_CONFIG,
) -> DataFrame:
    """Return the text key, `kind`, `start`, `end`, `confidence` and `by_format` of each PII span.

    Every valid match of a known format is a span, even where two kinds overlap. These values and
    any additional `seeds` (`value`, `kind`) are used to infer other identifiers. Every occurrence
    of an inferred identifier is a span unless it overlaps a known-format span. Offsets are
    zero-based and measured in code points, and `end` is exclusive. Null and empty texts have no
    spans, and spans from duplicate rows are deduplicated.
    """
    mentions = materialize(find_mentions(documents), "mentions").rows
    format_matches = mentions.filter(F.col("kind").isNotNull())
    candidates = mentions.filter(F.col("kind").isNull()).drop("kind")

    all_seeds = format_matches.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(seeds.select("value", "kind"))
    labels = propagate_labels(pattern_graph(mentions), all_seeds, rules)

    format_spans = format_matches.withColumns(
        {"confidence": F.lit(1.0), "by_format": F.lit(True)}
    )
    inferred_spans = join_many_to_one(candidates, labels, ["value"], "inner")
    columns = [*TEXT_KEY_COLUMNS, "kind", "start", "end", "confidence", "by_format"]
    spans = format_spans.select(columns).union(
        inferred_spans.withColumn("by_format", F.lit(False)).select(columns)
    )
    should_keep = F.col("by_format") | ~_overlaps_format_span()
    return spans.withColumn("is_clear", should_keep).filter("is_clear").drop("is_clear")


def spans_per_document(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and a `spans` array for every row, sorted by start, then `PII_KINDS` order."""
    kind_rank = F.array_position(F.lit(PII_KINDS), F.col("kind")).alias("kind_no")
    span = F.struct("start", kind_rank, "kind", "end", "confidence", "by_format")
    spans_by_text = spans.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    joined = join_without_broadcast(
        select_keyed_texts(documents), spans_by_text, TEXT_KEY_COLUMNS, "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for every row, replacing each span with a tag such as `<EMAIL>`.

    A span fully contained in an earlier one does not get its own tag.
    """
    span_window = Window.partitionBy(*TEXT_KEY_COLUMNS).orderBy(
        "start", F.desc("end"), "kind"
    )
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost = spans.withColumn(
        "reached", F.coalesce(max_previous_end, F.lit(0))
    ).filter("end > reached")
    tag = F.format_string("<%s>", F.upper("kind")).alias("tag")
    redaction = F.struct(
        *(F.col(column).cast("int").alias(column) for column in ("start", "end")), tag
    )
    redactions = outermost.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(redaction)).alias("cuts")
    )

    joined = join_without_broadcast(
        select_keyed_texts(documents), redactions, TEXT_KEY_COLUMNS, "left"
    )
    # A character array allows constant-time indexing; indexing a string requires a linear scan.
    redacted = bind_once(
        F.split("text", ""),
        lambda characters: _replace_spans_with_tags(characters, F.col("cuts")),
    )
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(redacted)
    return joined.select("doc_id", text.alias("text"))


def _overlaps_format_span() -> Column:
    text_window = Window.partitionBy(*TEXT_KEY_COLUMNS)
    by_format = F.col("by_format")
    max_previous_end = F.max(F.when(by_format, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_start = F.min(F.when(by_format, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    return F.coalesce(
        (max_previous_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )


def _replace_spans_with_tags(characters: Column, redactions: Column) -> Column:
    def build_segment(index: Column) -> Column:
        start = F.coalesce(F.get(redactions, index - 1)["end"], F.lit(0))
        stop = F.coalesce(F.get(redactions, index)["start"], F.size(characters))
        unredacted = F.transform(
            indices(stop - start), lambda offset: characters[start + offset]
        )
        return F.concat_ws("", unredacted, F.get(redactions, index)["tag"])

    return F.array_join(F.transform(indices(F.size(redactions) + 1), build_segment), "")
