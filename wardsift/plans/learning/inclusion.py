"""Predict each patient's probability of inclusion in the register from past decisions.

Patients are split into folds, and each fold is scored by a logistic regression trained on the
other folds. These out-of-fold predictions prevent a patient's own label from leaking into their
probability, so the predictions for labelled patients can be used directly to evaluate the model.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import is_consent_given
from wardsift.functions.times import age_years
from wardsift.model import codes
from wardsift.model.entities import ADMISSIONS, GCS_SCORE, PATIENTS
from wardsift.plans.course.scores import summarise_patient_scores
from wardsift.plans.review.overview import with_latest_consents
from wardsift.plans.review.register import with_decision
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart

log = logging.getLogger(__name__)

NUM_FOLDS = 5
_DEFAULT_PROBABILITY = 0.5
_ADULT_AGE = 18
_CONSENT_COLUMNS = ("general_code", "unit_code")


@dataclass(frozen=True)
class InclusionScores:
    """Predictions (`patient_id`, `known_label`, `p_include`) and their held-out ROC AUC.

    The AUC is None if there were too few labelled patients to train a model.
    """

    rows: DataFrame
    held_out_auc: float | None


def score_inclusion(mart: Mart, reference_date: date) -> InclusionScores:
    """Score every stored patient using age on `reference_date`, admissions, scores and consents."""
    label = F.col("known_label")
    label_count_metrics = {
        f"{value}_in_{fold}": F.count_if((label == value) & (F.col("fold") == fold))
        for value in (0, 1)
        for fold in range(NUM_FOLDS)
    }
    consent_code_metrics = {
        name: F.collect_set(F.when(label.isNotNull(), F.col(name)))
        for name in _CONSENT_COLUMNS
    }
    patients = materialize(
        _build_patient_features(mart, reference_date),
        "features",
        **label_count_metrics,
        **consent_code_metrics,
    )
    if _minority_class_count(patients.observed, range(NUM_FOLDS)) < 2:
        default_probability = F.lit(_DEFAULT_PROBABILITY).alias("p_include")
        return InclusionScores(
            patients.rows.select("patient_id", label, default_probability), None
        )

    # One-hot encode the consent codes seen among labelled patients.
    one_hot_columns = [
        F.col(name).eqNullSafe(code).cast("double")
        for name in _CONSENT_COLUMNS
        for code in (None, *sorted(patients.observed[name]))
    ]
    encoded = patients.rows.withColumn(
        "features", F.concat("features", F.array(*one_hot_columns))
    )
    fit_fold = partial(_fit_excluding_fold, encoded, patients.observed)
    fold_probabilities = F.array(*parallel_map(mart.spark, fit_fold, range(NUM_FOLDS)))
    predictions = encoded.select(
        "patient_id", label, F.get(fold_probabilities, "fold").alias("p_include")
    )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_include", labelCol="known_label"
    )
    auc = evaluator.evaluate(predictions.dropna(subset="known_label"))
    log.info("area under the ROC curve on held-out patients: %.3f", auc)
    return InclusionScores(predictions, auc)


def _fit_excluding_fold(
    patients: DataFrame, label_counts: Mapping[str, int], fold: int
) -> Column:
    """Train on labelled patients outside `fold` and return the model's probability expression."""
    if not _minority_class_count(label_counts, set(range(NUM_FOLDS)) - {fold}):
        return F.lit(_DEFAULT_PROBABILITY)
    training_set = patients.filter(F.col("fold") != fold).dropna(subset="known_label")
    regression = LogisticRegression(
        labelCol="known_label", regParam=0.02, maxIter=25, tol=1e-4
    )
    model = regression.fit(
        training_set.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("features")[index] * weight for index, weight in enumerate(weights))
    # Round for reproducibility: partial sums merge in varying order, adding floating-point noise.
    return F.round(1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))), 6)


def _minority_class_count(
    label_counts: Mapping[str, int], folds: Collection[int]
) -> int:
    return min(
        sum(label_counts[f"{value}_in_{fold}"] for fold in folds) for value in (0, 1)
    )


def _build_patient_features(mart: Mart, reference_date: date) -> DataFrame:
    admission_stats = (
        mart.read(ADMISSIONS)
        .groupBy("patient_id")
        .agg(
            F.count("admission_date").alias("stays"),
            F.max("admission_date").alias("admitted"),
        )
    )
    patients = (
        with_decision(with_latest_consents(mart.read(PATIENTS), mart), mart)
        .join(admission_stats, "patient_id", "left")
        .join(summarise_patient_scores(mart.read(GCS_SCORE)), "patient_id", "left")
    )
    label = F.when(F.col("worklist") == "included", 1).when(
        F.col("worklist") == "excluded", 0
    )
    # Assign folds by attributes rather than id, so renumbering patients does not change predictions.
    fold = F.pmod(
        F.hash("birth_date", "admitted", "scores", "gcs_first", "gcs_last"), NUM_FOLDS
    )
    features = F.array(
        *(
            F.zeroifnull(feature.cast("double"))
            for feature in _feature_columns(reference_date)
        )
    )
    model_columns = (
        label.alias("known_label"),
        fold.alias("fold"),
        features.alias("features"),
    )
    return patients.select("patient_id", *_CONSENT_COLUMNS, *model_columns)


def _feature_columns(reference_date: date) -> list[Column]:
    """Return the feature expressions and missing-value flags. The caller imputes nulls with zero."""
    age = age_years(F.col("birth_date"), reference_date)
    age = F.when(age.between(0, codes.OLDEST_AGE), age)
    return [
        age,
        age < _ADULT_AGE,
        age.isNull(),
        F.log1p("stays"),
        *map(F.col, ["gcs_first", "gcs_last", "gcs_lowest", "gcs_mean"]),
        F.log1p("scores"),
        F.col("scores").isNull(),
        is_consent_given(*map(F.col, _CONSENT_COLUMNS)),
    ]
