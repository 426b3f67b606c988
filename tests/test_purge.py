"""Tests for purging patients who are neither cohort members nor included in the register."""

import pytest

from tests.support import rows_of
from wardsift.model.entities import GCS_SCORE, MART_TABLES, PATIENTS
from wardsift.model.source import EDIT_EVENTS
from wardsift.plans.cohort.selection import Cohort
from wardsift.plans.quality.integrity import find_foreign_key_violations
from wardsift.plans.review.register import apply_edits
from wardsift.plans.sync.purge import purge_former_members
from wardsift.sources.table import Table


def test_interrupted_purge_leaves_no_orphans_and_completes_on_rerun(
    spark, hospital, monkeypatch
):
    def get_table_versions():
        return [mart.table(entity).version() for entity in MART_TABLES]

    def fail_on_scores_table(table, *args, original_replace=Table.replace):
        if table.entity is GCS_SCORE:
            raise RuntimeError("stopped for the test")
        return original_replace(table, *args)

    mart = hospital.mart
    cohort_df = spark.range(3, 4).toDF("patient_id")
    hospital.sync()
    apply_edits(mart, hospital.source.read(EDIT_EVENTS))
    initial_versions = get_table_versions()
    purge_former_members(mart, Cohort.of(cohort_df.limit(0)))
    assert get_table_versions() == initial_versions

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Table, "replace", fail_on_scores_table)
        purge_former_members(mart, Cohort.of(cohort_df))
    assert find_foreign_key_violations(mart).isEmpty()

    purge_former_members(mart, Cohort.of(cohort_df))
    assert rows_of(mart.read(PATIENTS), "patient_id") == [(1,), (3,)]
    assert rows_of(mart.read(GCS_SCORE), "patient_id") == [(1,), (1,)]
    final_versions = get_table_versions()
    purge_former_members(mart, Cohort.of(cohort_df))
    assert get_table_versions() == final_versions
