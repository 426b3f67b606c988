"""Reports on cohort eligibility, attrition, consent and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.model import codes
from wardsift.model.declarations import Criterion
from wardsift.model.entities import GCS_SCORE, PATIENTS
from wardsift.model.source import (
    DIM_PATIENT,
    FACT_SIGNAL,
    SCREENING_CRITERIA,
    build_in_predicate,
)
from wardsift.plans.cohort.selection import (
    compute_criteria_flags,
    flag_of,
    meets_all_criteria,
)
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse

_HAS_STAY = Criterion("any_stay", DIM_PATIENT, "true")
_HAS_SIGNAL = Criterion("any_signal", FACT_SIGNAL, "true")


def _consent_criterion(
    name: str, parameter_id: int, consent_codes: Sequence[int]
) -> Criterion:
    predicate = f"parameter_id = {parameter_id} AND {build_in_predicate('text_id', consent_codes)}"
    return Criterion(name, FACT_SIGNAL, predicate)


_CONSENT_CRITERIA = (
    _consent_criterion(
        "general_given", codes.GENERAL_CONSENT_PARAMETER, codes.GENERAL_CONSENT_GIVEN
    ),
    _consent_criterion(
        "unit_given", codes.UNIT_CONSENT_PARAMETER, codes.UNIT_CONSENT_GIVEN
    ),
)


def flag_all_patients(
    source: Warehouse, criteria: Sequence[Criterion] = SCREENING_CRITERIA
) -> DataFrame:
    """Return criteria flags and `in_cohort` for every patient with a stay or a signal."""
    flags = compute_criteria_flags(source.read, [*criteria, _HAS_STAY, _HAS_SIGNAL])
    in_cohort = meets_all_criteria(criteria).alias("in_cohort")
    return flags.select("patient_id", *map(flag_of, criteria), in_cohort)


def compute_attrition(
    source: Warehouse, criteria: Sequence[Criterion] = SCREENING_CRITERIA
) -> DataFrame:
    """Compute attrition in a single aggregation: one row per criterion, then one for the cohort.

    `patients` counts those who meet the criterion, `remaining` counts those who also meet all
    earlier criteria, and `cohort_without` is the cohort size if the criterion were dropped.
    """

    def build_step(
        name: str,
        step_no: int,
        step_criteria: Sequence[Criterion],
        size_without: Column,
    ) -> Column:
        return F.struct(
            F.lit(name).alias("criterion"),
            F.lit(step_no).alias("step_no"),
            F.count_if(meets_all_criteria(step_criteria)).alias("patients"),
            F.count_if(meets_all_criteria(criteria[:step_no])).alias("remaining"),
            size_without.alias("cohort_without"),
        )

    steps = []
    for step_no, criterion in enumerate(criteria, start=1):
        other_criteria = [other for other in criteria if other is not criterion]
        steps.append(
            build_step(
                criterion.name,
                step_no,
                [criterion],
                F.count_if(meets_all_criteria(other_criteria)),
            )
        )
    steps.append(
        build_step("cohort", len(criteria) + 1, criteria, F.lit(None).cast("long"))
    )
    step_counts = compute_criteria_flags(source.read, criteria).agg(
        F.array(*steps).alias("steps")
    )
    return step_counts.select(F.inline("steps"))


def select_consenting_members(
    source: Warehouse, criteria: Sequence[Criterion] = SCREENING_CRITERIA
) -> DataFrame:
    """Return cohort members who ever gave general or unit consent, with the first consent time."""
    flags = compute_criteria_flags(
        source.read, [*criteria, *_CONSENT_CRITERIA], {FACT_SIGNAL: "time_stamp"}
    )
    general_consent, unit_consent = map(flag_of, _CONSENT_CRITERIA)
    return flags.filter(
        meets_all_criteria(criteria) & (general_consent | unit_consent)
    ).select(
        "patient_id",
        general_consent.alias("general_given"),
        unit_consent.alias("unit_given"),
        F.least("general_given_met_at", "unit_given_met_at").alias("first_given_at"),
    )


def drift(
    source: Warehouse, mart: Mart, criteria: Sequence[Criterion] = SCREENING_CRITERIA
) -> DataFrame:
    """Return patients in the current cohort or the mart but not both, with stored score counts.

    `drift` is `joined` if the patient is not yet stored, `deleted` if the source no longer has a
    stay for them, and `left` if they no longer meet the criteria.
    """
    current = compute_criteria_flags(source.read, [*criteria, _HAS_STAY]).select(
        "patient_id",
        meets_all_criteria(criteria).alias("member"),
        flag_of(_HAS_STAY).alias("known"),
    )
    stored = mart.read(PATIENTS).select("patient_id", F.lit(True).alias("stored"))
    score_counts = mart.read(GCS_SCORE).groupBy("patient_id").count()
    drift_type = (
        F.when(F.col("member"), "joined")
        .when(F.col("known"), "left")
        .otherwise("deleted")
    )
    return (
        current.join(stored, "patient_id", "full")
        .fillna(False)
        .filter(F.col("member") != F.col("stored"))
        .join(score_counts, "patient_id", "left")
        .select(
            "patient_id",
            drift_type.alias("drift"),
            F.zeroifnull("count").alias("stored_scores"),
        )
    )
