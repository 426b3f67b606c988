"""Tests for creating the mart and loading its lookup tables."""

import pytest

from tests.support import rows_of
from wardsift.errors import MissingColumnsError
from wardsift.model.declarations import Lookup, Selection
from wardsift.model.entities import LOOKUP_TABLES, MART_TABLES, PATIENTS, UNITS
from wardsift.model.source import DIM_LOGICAL_UNIT, DIM_PARAMETERS_TEXT
from wardsift.plans.sync.setup import load_lookup, set_up_mart
from wardsift.sources.mart import Mart


def test_setup_creates_missing_tables_and_preserves_existing_ones(
    spark, hospital, tmp_path
):
    hospital.mart = Mart(spark, str(tmp_path / "new"))
    hospital.sync(PATIENTS)
    report = set_up_mart(hospital.source, hospital.mart)

    assert {name: count for name, count in report.row_counts.items() if count} == {
        "general_consent_master": 2,
        "icu_master": 2,
        "orstatus_master": 5,
        "patients": 3,
        "unit_consent_master": 1,
    }
    for entity in MART_TABLES:
        paths = hospital.mart.table(entity).live_folders()
        assert spark.read.parquet(*paths).schema == entity.schema


def test_load_lookup_keeps_latest_text_even_if_null_and_is_idempotent(hospital):
    hospital.add(
        DIM_LOGICAL_UNIT, dict(logical_unit_id=1), dict(logical_unit_name="no code")
    )
    hospital.add(
        DIM_LOGICAL_UNIT, dict(logical_unit_id=69, logical_unit_name=" Unit C ")
    )
    first_load = load_lookup(hospital.source, hospital.mart, UNITS)
    load_lookup(hospital.source, hospital.mart, UNITS)
    assert rows_of(first_load.codes, "outcome") == [
        ("added",),
        ("replaced",),
        ("replaced",),
    ]
    assert rows_of(hospital.mart.read(UNITS)) == [
        (1, None),
        (46, "Unit B"),
        (69, " Unit C "),
    ]


def test_lookup_with_unreadable_source_is_preserved_while_others_load(hospital):
    # Synthetic, deliberately corrupt Parquet file.
    (hospital.folder / "dim_logical_unit.parquet" / "part-99999.parquet").write_text(
        "not Parquet"
    )
    hospital.add(
        DIM_PARAMETERS_TEXT, dict(parameter_id=25583, text_id=4, code_text="by phone")
    )
    report = set_up_mart(hospital.source, hospital.mart, LOOKUP_TABLES)

    assert [load.lookup for load in report.loads if load.error] == [UNITS]
    outcomes = rows_of(report.codes(), "lookup_name", "lookup_code", "outcome")
    assert {
        ("icu", 1, "kept"),
        ("icu", 46, "kept"),
        ("unit_consent", 4, "added"),
    } <= set(outcomes)


def test_lookup_with_empty_source_is_preserved(hospital):
    empty_lookup = Lookup(
        UNITS.name, source=Selection(DIM_LOGICAL_UNIT, "false"), renames=UNITS.renames
    )
    load_lookup(hospital.source, hospital.mart, UNITS)
    load = load_lookup(hospital.source, hospital.mart, empty_lookup)
    assert rows_of(load.codes, "code_text", "outcome") == [
        ("Unit A", "kept"),
        ("Unit B", "kept"),
    ]


def test_source_missing_required_column_is_rejected(hospital):
    renames = {"logical_unit_id": "lookup_code"}
    lookup_without_text = Lookup(
        "wards", source=Selection(DIM_LOGICAL_UNIT), renames=renames
    )
    with pytest.raises(MissingColumnsError, match="code_text"):
        load_lookup(hospital.source, hospital.mart, lookup_without_text)
