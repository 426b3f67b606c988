"""Extract PII format matches with their offsets and surrounding context."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.arrays import bind_once
from wardsift.llm.corpus import TEXT_KEY_COLUMNS, select_keyed_texts
from wardsift.llm.pii.formats import (
    KNOWN_FORMATS,
    PII_TRIGGER_CHARACTERS,
    UNKNOWN_FORMAT,
    PiiFormat,
)

# Maximum number of context characters on each side of a mention.
_CONTEXT_LENGTH = 64


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return the text key, `kind`, `value`, `start`, `end`, `before` and `after` of each valid match.

    `kind` is null for `UNKNOWN_FORMAT` matches. Offsets are zero-based and measured in code points,
    and `end` is exclusive. Mentions from duplicate rows are deduplicated.
    """
    text = F.col("text")
    has_trigger = reduce(operator.or_, map(text.contains, PII_TRIGGER_CHARACTERS))
    matches = F.concat(
        *(
            _extract_matches(text, pii_format)
            for pii_format in (*KNOWN_FORMATS, UNKNOWN_FORMAT)
        )
    )
    match_rows = (
        select_keyed_texts(documents)
        .filter(has_trigger)
        .select(*TEXT_KEY_COLUMNS, F.inline(matches))
    )

    # Spark does not return per-match offsets, so derive them from a running sum of gap and match lengths.
    match_window = Window.partitionBy(*TEXT_KEY_COLUMNS, "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(match_window)
    valid_matches = (
        match_rows.repartition(*TEXT_KEY_COLUMNS)
        .distinct()
        .withColumn("end", end)
        .filter("is_valid")
    )
    start = (F.col("end") - F.length("value")).alias("start")
    return valid_matches.select(
        *TEXT_KEY_COLUMNS, "kind", "value", start, "end", "before", "after"
    )


def _extract_matches(text: Column, pii_format: PiiFormat) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(pii_format.kind).cast("string").alias("kind"),
                index.alias("number"),
                value.alias("value"),
                pii_format.is_valid(value).alias("is_valid"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(_CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_LENGTH)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pii_format.pattern))
        return bind_once(
            gaps, lambda bound_gaps: build_match_structs(values, bound_gaps)
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pii_format.pattern), 0), add_context
    )
