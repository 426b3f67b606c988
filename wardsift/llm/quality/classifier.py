"""A document classifier, fitted on a bounded sample of labelled documents.

The model is a logistic regression on a text's shape features and its most informative terms: those
strongly associated with rejection in the training data. Using the top term scores instead of a sum
over all terms gives two informative words the same weight in a long text as in a short one.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.batches import split_batches
from wardsift.llm.corpus import cast_text_to_binary, select_texts
from wardsift.llm.quality.features import (
    SHAPE_FEATURES,
    extract_shape_features,
    extract_terms,
)
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.scratch import MaterializedFrame, materialize

_NUM_TOP_TERMS = 4
_NUM_FEATURES = len(SHAPE_FEATURES) + _NUM_TOP_TERMS

# Smoothing pseudo-count for each term, split between the classes by the base rejection rate.
_TERM_PRIOR = 4

# Minimum log odds ratio of rejection for a term to count as informative.
_MIN_TERM_LOG_ODDS = math.log(8)

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 100
_BATCH_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class TermStats:
    """Document frequencies of each informative term in the rejected and accepted classes."""

    counts: Mapping[str, tuple[int, int]]
    rejected_share: float

    def strongest(
        self, terms: set[str], held_out_label: bool | None = None
    ) -> list[float]:
        """Return the top log odds ratios for `terms` as margins over the threshold, zero-padded.

        For a training document, pass its label as `held_out_label` to use leave-one-out counts.
        """
        held_out_rejected = held_out_label is False
        held_out_accepted = held_out_label is True
        prior_odds = self.rejected_share / (1 - self.rejected_share)
        scores = []
        for term in terms & self.counts.keys():
            n_rejected, n_accepted = self.counts[term]
            odds = _smoothed_odds(
                n_rejected - held_out_rejected,
                n_accepted - held_out_accepted,
                self.rejected_share,
            )
            if (log_odds_ratio := math.log(odds / prior_odds)) >= _MIN_TERM_LOG_ODDS:
                scores.append(log_odds_ratio - _MIN_TERM_LOG_ODDS)
        return heapq.nlargest(_NUM_TOP_TERMS, scores + [0.0] * _NUM_TOP_TERMS)


@dataclass(frozen=True)
class Classifier:
    """A fitted model whose evidence score is the log-likelihood ratio of accepted to rejected."""

    cues: TermStats
    weights: np.ndarray
    bias: float

    @property
    def prior_log_odds(self) -> float:
        """The log odds of acceptance among the labelled documents."""
        return math.log(1 / self.cues.rejected_share - 1)

    def evidence(self, shape_features: tuple[float, ...], terms: set[str]) -> float:
        """Return the log-likelihood ratio for a text with the given shape features and terms."""
        log_odds = (
            self.weights @ [*shape_features, *self.cues.strongest(terms)] + self.bias
        )
        return log_odds - self.prior_log_odds


def fit_classifiers(
    documents: DataFrame,
    labels: DataFrame,
    criteria: Mapping[str, Column],
    *,
    max_labelled: int = 50_000,
    max_terms: int = 20_000,
) -> dict[str, Classifier]:
    """Fit one classifier per criterion, a condition on `labels` that accepted documents meet.

    At most `max_labelled` labelled documents are sampled by a hash of their ids, and each
    classifier keeps its `max_terms` most informative terms. A null condition leaves a document
    unlabelled, and conflicting labels resolve to rejection. A classifier with no rejected examples
    gives every text an evidence score of zero.
    """
    texts = cast_text_to_binary(select_texts(documents))
    doc_labels = labels.groupBy("doc_id").agg(
        *(F.bool_and(condition).alias(name) for name, condition in criteria.items())
    )
    matched_labels = doc_labels.dropna("all", subset=list(criteria)).join(
        texts, "doc_id", "left_semi"
    )
    sampled_labels = _sample_by_hash(
        max_labelled, materialize(matched_labels, "labels")
    )
    label_counts = {
        name: F.struct(F.count_if(~F.col(name)), F.count(name)) for name in criteria
    }
    grouped_texts = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", *criteria
    )
    sample = materialize(
        grouped_texts.agg(F.min("text").alias("text")), "labelled", **label_counts
    )

    classifiers = parallel_map(
        documents.sparkSession, partial(_fit_classifier, sample, max_terms), criteria
    )
    return dict(zip(criteria, classifiers))


def add_evidence_scores(
    texts: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Replace the `text` column with `has_words` and one `NAME_evidence` column per classifier."""
    score_columns = [f"{name}_evidence" for name in classifiers]

    def score_text(text: bytes) -> list[float]:
        shape_features = extract_shape_features(text)
        terms = extract_terms(text)
        return [
            classifier.evidence(shape_features, terms)
            for classifier in classifiers.values()
        ]

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            batch_texts = batch["text"].to_pylist()
            has_words = pa.array([bool(text.strip()) for text in batch_texts])
            scored = batch.drop_columns("text").append_column("has_words", has_words)
            for name, scores in zip(score_columns, zip(*map(score_text, batch_texts))):
                scored = scored.append_column(name, pa.array(scores))
            yield scored

    new_columns = {"has_words": F.lit(None).cast("boolean")}
    new_columns |= dict.fromkeys(score_columns, F.lit(None).cast("double"))
    return cast_text_to_binary(texts).mapInArrow(
        score_batches, texts.drop("text").withColumns(new_columns).schema
    )


def _sample_by_hash(sample_size: int, labels: MaterializedFrame) -> DataFrame:
    """Return the rows with the lowest id hashes, pre-filtering to limit the final task's input."""
    unit_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    oversample_fraction = (2 * sample_size + 100) / max(labels.count, 1)
    return (
        labels.rows.filter(unit_hash <= oversample_fraction)
        .orderBy(unit_hash, "doc_id")
        .limit(sample_size)
    )


def _smoothed_odds(
    n_rejected: float | Column, n_accepted: float | Column, base_rate: float
) -> float | Column:
    return (n_rejected + _TERM_PRIOR * base_rate) / (
        n_accepted + _TERM_PRIOR * (1 - base_rate)
    )


def _fit_classifier(
    sample: MaterializedFrame, max_terms: int, criterion: str
) -> Classifier:
    n_rejected, n_labelled = sample.observed[criterion]
    rejected_share = (n_rejected + 0.5) / (n_labelled + 2)
    if not n_rejected:
        empty_stats = TermStats({}, rejected_share)
        return Classifier(
            empty_stats, np.zeros(_NUM_FEATURES), math.log(1 / rejected_share - 1)
        )

    examples = sample.rows.select("text", F.col(criterion).alias("accepted")).dropna()
    term_stats = _select_informative_terms(examples, rejected_share, max_terms)
    features_df = examples.mapInArrow(
        partial(_extract_features, term_stats), "accepted boolean, x array<float>"
    )
    table = features_df.toArrow()
    features = (
        table["x"].combine_chunks().flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return Classifier(
        term_stats, *_fit_logistic_regression(features, table["accepted"].to_numpy())
    )


def _select_informative_terms(
    examples: DataFrame, rejected_share: float, max_terms: int
) -> TermStats:
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, accepted boolean, n long"
    )
    accepted = F.col("accepted").cast("long")
    counts = partial_counts.groupBy("term").agg(
        F.sum(F.col("n") * (1 - accepted)).alias("n_rejected"),
        F.sum(F.col("n") * accepted).alias("n_accepted"),
    )
    # Leave-one-out scoring also needs terms that reach the threshold only with an accepted document held out.
    leave_one_out_accepted = F.greatest(F.col("n_accepted") - 1, F.lit(0))
    best_case_odds = _smoothed_odds(
        F.col("n_rejected"), leave_one_out_accepted, rejected_share
    )
    min_odds = math.exp(_MIN_TERM_LOG_ODDS) * rejected_share / (1 - rejected_share)
    ranked_terms = counts.filter(best_case_odds >= min_odds).orderBy(
        best_case_odds.desc(), "term"
    )
    return TermStats(
        {term: tuple(doc_counts) for term, *doc_counts in ranked_terms.take(max_terms)},
        rejected_share,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        terms_per_text = (
            list(extract_terms(text)) for text in batch["text"].to_pylist()
        )
        terms = pa.array(terms_per_text, pa.list_(pa.string()))
        labels = batch["accepted"].take(terms.value_parent_indices())
        pairs = pa.table({"term": terms.flatten(), "accepted": labels})
        grouped = pairs.group_by(pairs.column_names, use_threads=False)
        counts = grouped.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _extract_features(
    term_stats: TermStats, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        features = [
            [
                *extract_shape_features(text),
                *term_stats.strongest(extract_terms(text), label),
            ]
            for text, label in zip(
                batch["text"].to_pylist(), batch["accepted"].to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "accepted": batch["accepted"],
                "x": pa.array(features, pa.list_(pa.float32())),
            }
        )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by Newton's method, with L2 regularisation on standardised features."""
    features = features.astype(float)
    mean = features.mean(axis=0)
    std = features.std(axis=0).clip(min=0.01)
    design_matrix = np.column_stack([(features - mean) / std, np.ones(len(features))])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        gradient = design_matrix.T @ (labels - probabilities) - _RIDGE_PENALTY * weights
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    unscaled_weights = weights[:-1] / std
    return unscaled_weights, float(weights[-1] - unscaled_weights @ mean)
