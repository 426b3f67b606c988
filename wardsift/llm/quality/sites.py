"""Hierarchical empirical Bayes: derive each document's prior from its host and path statistics.

Classifier probabilities are summed per path, per host and globally. Each host's rate is shrunk
towards the global rate, and each path's towards its host's, by adding pseudo-counts at the
parent's rate. The pseudo-count is estimated from the corpus as the ratio of within-group to
between-group variance, as in the Bühlmann-Straub credibility model (1970). When sites do not
differ, it is very large and the site has no effect. Each document gets a leave-one-out prior,
which is then updated with the document's evidence using Bayes' rule.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.corpus import select_texts
from wardsift.llm.quality.classifier import Classifier, add_evidence_scores
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.scratch import MaterializedFrame, materialize

# Bounds on the prior weight (pseudo-count) of a parent's rate, measured in documents.
_LEAST_WEIGHT, _GREATEST_WEIGHT = 2.0, 1e12


class _LevelStats(NamedTuple):
    """Group count and sum of squares of one hierarchy level, for the analysis of variance."""

    groups: int
    squares: float


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def extract_path_prefix(url: Column) -> Column:
    """Return the first directory of the URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]+)/", 1)


def classify_documents(
    documents: DataFrame,
    classifiers: Mapping[str, Classifier],
    host: Column,
    path: Column,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `kept`, `host`, `path` and three scores per classifier for every row.

    The scores are `NAME_evidence`, the site's `NAME_prior` and the posterior `NAME_probability` of
    acceptance. A document is kept if it has words and every probability is at least `threshold`.
    Documents without words are excluded from site statistics. Null hosts are grouped as one site,
    as are null paths within a host. Rows with duplicate ids are scored and counted separately.
    """
    texts = select_texts(documents, host.alias("host"), path.alias("path"))
    scored = materialize(add_evidence_scores(texts, classifiers), "evidence").rows
    doc_weight = F.col("has_words").cast("long")
    doc_probs = {
        name: doc_weight
        * _sigmoid(F.col(f"{name}_evidence") + classifier.prior_log_odds)
        for name, classifier in classifiers.items()
    }
    paths, hosts = _aggregate_site_stats(scored, doc_weight, doc_probs)
    with_path = join_many_to_one(
        scored, paths, ["host", "path"], "inner", nulls_match=True
    )
    with_sites = join_many_to_one(with_path, hosts, ["host"], "inner", nulls_match=True)

    is_kept, score_columns = F.col("has_words"), []
    for name in classifiers:
        prior = F.lit(_global_rate(name, hosts))
        for level, weight in zip(
            ("host", "path"), _estimate_prior_weights(name, paths, hosts)
        ):
            leave_one_out_sum = F.greatest(
                F.col(f"{level}_{name}") - doc_probs[name], F.lit(0.0)
            )
            prior = (leave_one_out_sum + weight * prior) / (
                F.col(f"{level}_size") - doc_weight + weight
            )
        probability = _sigmoid(F.col(f"{name}_evidence") + _log_odds(prior))
        is_kept &= probability >= threshold
        score_columns += [
            F.col(f"{name}_evidence"),
            prior.alias(f"{name}_prior"),
            probability.alias(f"{name}_probability"),
        ]
    return with_sites.select(
        "doc_id", is_kept.alias("kept"), "host", "path", *score_columns
    )


def _aggregate_site_stats(
    scored: DataFrame, doc_weight: Column, doc_probs: Mapping[str, Column]
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Aggregate counts and probabilities per path and per host, with totals as observed metrics."""

    def sum_of_squares(level: str, name: str) -> Column:
        return F.sum(F.try_divide(F.col(f"{level}_{name}") ** 2, f"{level}_size"))

    per_path = scored.groupBy("host", "path").agg(
        F.sum(doc_weight).alias("path_size"),
        *(F.sum(prob).alias(f"path_{name}") for name, prob in doc_probs.items()),
        *(F.sum(prob**2).alias(f"squared_{name}") for name, prob in doc_probs.items()),
    )
    paths = materialize(
        per_path,
        "path-records",
        **{f"{name}_squares": sum_of_squares("path", name) for name in doc_probs},
        **{f"{name}_document_squares": F.sum(f"squared_{name}") for name in doc_probs},
    )
    per_host = paths.rows.groupBy("host").agg(
        F.sum("path_size").alias("host_size"),
        F.sum(F.col("path_size") ** 2).alias("squared_sizes"),
        *(F.sum(f"path_{name}").alias(f"host_{name}") for name in doc_probs),
    )
    hosts = materialize(
        per_host,
        "host-records",
        n=F.sum("host_size"),
        typical_host=F.try_divide(F.sum(F.col("host_size") ** 2), F.sum("host_size")),
        typical_paths=F.sum(F.try_divide("squared_sizes", "host_size")),
        **{f"{name}_sum": F.sum(f"host_{name}") for name in doc_probs},
        **{f"{name}_squares": sum_of_squares("host", name) for name in doc_probs},
    )
    return paths, hosts


def _global_rate(name: str, hosts: MaterializedFrame) -> float:
    """Return the mean probability, with Laplace smoothing so that it is never 0 or 1."""
    return ((hosts.observed[f"{name}_sum"] or 0) + 1) / ((hosts.observed["n"] or 0) + 2)


def _estimate_prior_weights(
    name: str, paths: MaterializedFrame, hosts: MaterializedFrame
) -> tuple[float, float]:
    """Estimate the pseudo-counts of the global rate in a host and of the host rate in a path."""
    n_docs = hosts.observed["n"]
    if not n_docs:
        return _GREATEST_WEIGHT, _GREATEST_WEIGHT
    corpus = _LevelStats(1, hosts.observed[f"{name}_sum"] ** 2 / n_docs)
    host = _LevelStats(hosts.count, hosts.observed[f"{name}_squares"])
    path = _LevelStats(paths.count, paths.observed[f"{name}_squares"])
    document = _LevelStats(n_docs, paths.observed[f"{name}_document_squares"])
    return (
        _credibility_weight(
            corpus, host, document, n_docs - hosts.observed["typical_host"]
        ),
        _credibility_weight(
            host, path, document, n_docs - hosts.observed["typical_paths"]
        ),
    )


def _credibility_weight(
    parent: _LevelStats, group: _LevelStats, document: _LevelStats, normalizer: float
) -> float:
    """Estimate the prior weight by the method of moments.

    `normalizer` is 0 if each parent has all its documents in a single group.
    """
    if document.groups <= group.groups or normalizer <= 0:
        return _GREATEST_WEIGHT
    within_var = (document.squares - group.squares) / (document.groups - group.groups)
    between_var = (
        group.squares - parent.squares - (group.groups - parent.groups) * within_var
    ) / normalizer
    if between_var <= 0:
        return _GREATEST_WEIGHT
    return min(max(within_var / between_var, _LEAST_WEIGHT), _GREATEST_WEIGHT)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return F.log((probability + 1e-9) / (1 - probability + 1e-9))
