"""Tests for cohort selection."""

import pytest

from tests.hospital import stay
from tests.support import plan_of, rows_of
from wardsift.errors import SOURCE_EXCEPTIONS
from wardsift.model.declarations import Criterion, SourceTable
from wardsift.model.source import DIM_PATIENT, FACT_SIGNAL, SCREENING_CRITERIA
from wardsift.plans.cohort.selection import cohort_members, select_cohort


def members(cohort):
    return [patient_id for (patient_id,) in rows_of(cohort.members.rows)]


def test_criteria_order_does_not_affect_cohort(hospital):
    assert members(select_cohort(hospital.source)) == [1, 2, 3]
    assert members(select_cohort(hospital.source, SCREENING_CRITERIA[::-1])) == [
        1,
        2,
        3,
    ]


def test_date_and_unit_criteria_can_match_different_stays(hospital):
    hospital.add(DIM_PATIENT, stay(5, "2026-04-01 10:00", unit=1))
    assert members(select_cohort(hospital.source)) == [1, 2, 3, 5]


def test_supports_any_number_of_criteria(hospital):
    has_last_name = Criterion("named", DIM_PATIENT, "last_name IS NOT NULL")
    assert members(
        select_cohort(hospital.source, [*SCREENING_CRITERIA, has_last_name])
    ) == [1, 2]
    assert members(select_cohort(hospital.source, [])) == []


@pytest.mark.parametrize(
    "failing",
    [
        Criterion("diagnosis", SourceTable("absent", FACT_SIGNAL.schema), "true"),
        Criterion("diagnosis", FACT_SIGNAL, "assert_true(src_seq < 0) IS NULL"),
    ],
    ids=["before reading", "while reading"],
)
def test_skips_failing_criterion_only_with_skip_failed(hospital, failing):
    criteria = [*SCREENING_CRITERIA[:2], failing]
    with pytest.raises(SOURCE_EXCEPTIONS):
        select_cohort(hospital.source, criteria)
    cohort = select_cohort(hospital.source, criteria, skip_failed=True)
    assert (members(cohort), list(cohort.skipped)) == ([1, 2, 3, 6], ["diagnosis"])


def test_three_criteria_use_two_pruned_scans_and_one_shuffle(hospital):
    plan = plan_of(cohort_members(hospital.source))
    assert (plan.count("PushedFilters"), plan.count("hashpartitioning")) == (2, 1)
    assert "EqualTo(parameter_id,25671)" in plan and "last_name" not in plan
