"""Discover identifiers of unknown formats from the contexts of known ones.

The method follows Agichtein and Gravano, "Snowball: extracting relations from large plain-text
collections" (2000). Values and their context patterns form a bipartite graph. A pattern is trusted
for a PII kind if most of the values it matches are labelled with that kind, and a value is
labelled if trusted patterns match it. Newly labelled values support further patterns in the next
iteration. Conflicting kinds lower confidence, which filters out generic contexts such as "the ...".
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.scratch import MaterializedFrame, materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Confidence scoring and iteration settings for label propagation.

    A pattern's confidence for a kind is the summed confidence of its values of that kind, divided
    by the sum of its labelled value count, `unknown_weight` per unlabelled value, and the smoothing
    term `doubt`. Only distinct values count, so duplicated passages add no weight. Patterns and
    values are accepted at or above `min_confidence`, for at most `steps` iterations from the seeds.
    """

    min_confidence: float = 0.8
    unknown_weight: float = 0.25
    doubt: float = 1.0
    steps: int = 4

    def __post_init__(self) -> None:
        if (
            self.doubt <= 0
            or self.unknown_weight < 0
            or not 0 < self.min_confidence <= 1
        ):
            raise ValueError(
                "doubt and confidence must be positive, and no weight negative"
            )


DEFAULT_BOOTSTRAP_CONFIG = BootstrapConfig()


def pattern_graph(mentions: DataFrame) -> DataFrame:
    """Build distinct (`pattern`, `value`) edges from mentions with `value`, `before` and `after`.

    Patterns are the one or two words before a value, the two after it, and one on each side.
    """

    def extract_words(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit(_WORD_PATTERN), 0).alias(
            column
        )

    def build_pattern(*tokens: Column) -> Column:
        return F.concat(*(part for token in tokens for part in (token, F.lit(" "))))

    contexts = mentions.select("value", extract_words("before"), extract_words("after"))
    left_2, left_1 = (F.try_element_at("before", F.lit(index)) for index in (-2, -1))
    right_1 = F.get("after", 0)
    right_2 = F.get("after", 1)
    placeholder = F.lit("_")
    patterns = F.array(
        build_pattern(left_1, placeholder),
        build_pattern(left_2, left_1, placeholder),
        build_pattern(left_1, placeholder, right_1),
        build_pattern(placeholder, right_1, right_2),
    )
    return (
        contexts.select(F.explode(patterns).alias("pattern"), "value")
        .dropna()
        .distinct()
    )


def propagate_labels(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> MaterializedFrame:
    """Return `value`, `kind`, `confidence` and `step` for the seeds (step 0) and inferred values.

    `seeds` has `value` and `kind` columns. Ties resolve to the kind that sorts last alphabetically.
    """
    edges = materialize(graph, "pattern-graph").rows
    seed_labels = seeds.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    labels = materialize(
        seed_labels.withColumns({"confidence": F.lit(1.0), "step": F.lit(0)}), "known"
    )
    for step in range(1, config.steps + 1):
        labelled_edges = join_many_to_one(edges, labels, ["value"], "left")
        trusted_patterns = materialize(
            _select_trusted_patterns(labelled_edges, config), "trusted-patterns"
        )
        if not trusted_patterns.count:
            break
        unlabelled_edges = labelled_edges.filter(F.col("kind").isNull()).select(
            "pattern", "value"
        )
        inferred = _score_values(
            join_many_to_one(unlabelled_edges, trusted_patterns, ["pattern"], "inner"),
            config,
        )
        updated_labels = labels.rows.unionByName(
            inferred.withColumn("step", F.lit(step))
        )
        previous_count = labels.count
        labels = materialize(updated_labels, "known")
        if labels.count == previous_count:
            break
    return labels


def _select_trusted_patterns(
    labelled_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return `pattern`, `kind` and `confidence` for trusted patterns that have unlabelled values."""
    per_kind = labelled_edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), F.count("*").alias("n")
    )
    is_unknown = F.col("kind").isNull()
    total_weight = F.sum(
        F.when(is_unknown, config.unknown_weight).otherwise(1.0) * F.col("n")
    )
    best = F.max(F.struct("support", "kind"))
    scored = per_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"),
        (best["support"] / (total_weight + config.doubt)).alias("confidence"),
        F.bool_or(is_unknown).alias("is_open"),
    )
    is_eligible = F.col("is_open") & (F.col("confidence") >= config.min_confidence)
    return scored.filter(is_eligible).drop("is_open")


def _score_values(pattern_matches: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Assign each value its highest-scoring kind, keeping values that reach `min_confidence`.

    Pattern confidences are combined per kind with noisy-OR. The top score is then scaled by its
    share of the total, so competing kinds lower the confidence.
    """
    noisy_or = 1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))
    per_kind = pattern_matches.groupBy("value", "kind").agg(noisy_or.alias("belief"))
    best = F.max(F.struct("belief", "kind"))
    scored = per_kind.groupBy("value").agg(
        best["kind"].alias("kind"),
        (best["belief"] ** 2 / F.sum("belief")).alias("confidence"),
    )
    return scored.filter(F.col("confidence") >= config.min_confidence)
