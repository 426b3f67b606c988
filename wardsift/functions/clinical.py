"""Column expressions that map hospital codes to predicates and labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsift.model import codes


def series_name(parameter: Column) -> Column:
    """Map a parameter to its mart series name, or null if it is unmapped."""
    return _map_value_to_name(parameter, codes.SERIES_PARAMETERS)


def decision_text(decision: Column) -> Column:
    """Replace a null decision with the empty string, which means pending."""
    return F.coalesce(decision, F.lit(""))


def decision_to_worklist(decision: Column) -> Column:
    """Map a decision to its worklist, or null if unknown. Case- and whitespace-sensitive."""
    return _map_value_to_name(decision_text(decision), codes.DECISIONS)


def worklist_counts(worklist: Column) -> list[Column]:
    """Return one count per worklist, aliased to its name. Unlike `groupBy`, keeps zero counts."""
    return [F.count_if(worklist == name).alias(name) for name in codes.DECISIONS]


def is_valid_gcs(score: Column) -> Column:
    """Check whether a score is within the Glasgow Coma Scale (GCS) range."""
    return score.between(codes.GCS_WORST, codes.GCS_BEST)


def severity(score: Column) -> Column:
    """Return the standard severity category for a GCS score, or null if the score is null."""
    return (
        F.when(score <= codes.GCS_SEVERE, "severe")
        .when(score <= codes.GCS_MODERATE, "moderate")
        .when(score.isNotNull(), "mild")
    )


def is_consent_given(general_code: Column, unit_code: Column) -> Column:
    """Check whether either code indicates that consent was given. Never returns null."""
    has_general_consent = general_code.isin(*codes.GENERAL_CONSENT_GIVEN)
    has_unit_consent = unit_code.isin(*codes.UNIT_CONSENT_GIVEN)
    return F.coalesce(has_general_consent | has_unit_consent, F.lit(False))


def _map_value_to_name(value: Column, values_by_name: Mapping[str, object]) -> Column:
    return F.coalesce(
        *(F.when(value == code, name) for name, code in values_by_name.items())
    )
