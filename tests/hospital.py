"""A small source dataset that tests can append to between syncs. All patients are synthetic."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession

from tests.awkward_tables import EXPORTED_LOOKUPS
from tests.support import append_table_file, parse_timestamp
from wardsift.model import codes
from wardsift.model.declarations import SourceTable
from wardsift.model.source import (
    DIM_LOGICAL_UNIT,
    DIM_PARAMETERS_TEXT,
    DIM_PATIENT,
    EDIT_EVENTS,
    FACT_SIGNAL,
)
from wardsift.plans.sync.run import Sync, SyncReport
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse

NOW = parse_timestamp("2027-01-01 00:00:00")
TODAY = date(2027, 2, 28)


def stay(
    patient: int, admission_time: str | None, unit: int | None = 1, **fields: object
) -> dict:
    """Build a patient table row for one admission."""
    admitted_at = admission_time and parse_timestamp(admission_time)
    return dict(
        patient_id=patient, addmission_date=admitted_at, logical_unit_id=unit, **fields
    )


def score(patient: int, timestamp: str | None, value: float | None) -> dict:
    """Build a signal table row for a Glasgow Coma Scale (GCS) score."""
    signal = make_coded_signal(patient, timestamp, codes.GCS_PARAMETER, None)
    return dict(signal, signal_value=None if value is None else Decimal(str(value)))


def make_coded_signal(
    patient: int, timestamp: str | None, parameter_id: int, code: int | None
) -> dict:
    """Build a signal table row for a coded value."""
    observed_at = timestamp and parse_timestamp(timestamp)
    return dict(
        patient_id=patient,
        time_stamp=observed_at,
        parameter_id=parameter_id,
        text_id=code,
    )


def diagnosis(patient: int, code: int = codes.SCREENED_DIAGNOSIS) -> dict:
    """Build a signal table row for a diagnosis."""
    return make_coded_signal(
        patient, "2026-05-10 10:30:00", codes.DIAGNOSIS_PARAMETER, code
    )


def consent(patient: int, timestamp: str | None, code: int | None) -> dict:
    """Build a signal table row for a general consent."""
    return make_coded_signal(patient, timestamp, codes.GENERAL_CONSENT_PARAMETER, code)


def edit(patient: int | None, decision: str | None, **fields: object) -> dict:
    """Build an edit log event for a registration decision."""
    return {
        "patient_id": patient,
        "col_id": "Registered",
        "registered": decision,
        **fields,
    }


class HospitalFixture:
    """A source directory and a mart. Appended rows get increasing arrival sequence numbers."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.folder = folder / "source"
        self.folder.mkdir()
        self.source = ParquetWarehouse(spark, str(self.folder))
        self.mart = Mart(spark, str(folder / "mart"), export=str(self.folder))
        self._arrivals = count(1)

    def add(self, table: SourceTable, *rows: Mapping) -> None:
        """Append rows to a source table as a single new file."""
        sequenced_rows = [
            {table.arrival_column: next(self._arrivals), **row} for row in rows
        ]
        append_table_file(self.folder, table.name, table.schema, sequenced_rows)

    def sync(self, *entities, **options) -> SyncReport:
        """Sync the given entities, or all entities if none are given."""
        entity_kwargs = {"entities": entities} if entities else {}
        return Sync(self.source, self.mart, **entity_kwargs, **options).run(NOW)

    @classmethod
    def example(cls, spark: SparkSession, folder: Path) -> HospitalFixture:
        """Build a six-patient fixture in which patients 1 to 3 are in the cohort.

        Patient 4 is excluded by admission date, 5 by unit and 6 by diagnosis.
        """
        hospital = cls(spark, folder)
        patient_1_fields = dict(
            birth_date=date(1980, 2, 28), last_name="Abt", first_name="Ada"
        )
        patient_2_fields = dict(birth_date=date(2000, 2, 29), last_name="Zorn")
        hospital.add(
            DIM_PATIENT,
            stay(
                1,
                "2026-05-02 08:00",
                1,
                social_security="C11",
                bed_id=10,
                or_status=2,
                **patient_1_fields,
            ),
            stay(
                1,
                "2026-06-03 09:00",
                46,
                social_security="C12",
                bed_id=11,
                or_status=4,
                **patient_1_fields,
            ),
            stay(2, "2026-05-01 00:00", 1, bed_id=12, or_status=1, **patient_2_fields),
            stay(3, "2026-05-10 10:00", 46, social_security="C31", first_name="Cy"),
            stay(4, "2026-04-30 23:59:59", 1),
            stay(5, "2026-05-05 10:00", 99),
            stay(6, "2026-05-05 10:00", 1),
        )
        hospital.add(
            FACT_SIGNAL,
            *map(diagnosis, range(1, 6)),
            diagnosis(6, code=2),
            score(1, "2026-06-03 10:00:00", 14),
            score(1, "2026-06-03 11:00:00.2", 9.5),
            score(1, "2026-06-03 11:00:00.7", 3),
            score(2, "2026-05-01 01:00:00", 7),
            score(2, "2026-05-01 02:00:00", None),
            score(6, "2026-05-05 11:00:00", 12),
            consent(1, "2026-05-02 09:00", 2),
            consent(1, "2026-06-03 09:30", 1),
            consent(2, "2026-05-01 01:00", 1),
            consent(2, "2026-05-01 03:00", None),
            make_coded_signal(3, "2026-05-10 11:00", codes.UNIT_CONSENT_PARAMETER, 2),
        )
        other_column_edit = edit(3, "Ja", col_id="BedID")
        hospital.add(
            EDIT_EVENTS,
            edit(1, "Nein"),
            edit(1, "Ja"),
            edit(2, None),
            other_column_edit,
        )

        lookups = {
            "icu": {1: "Unit A", 46: "Unit B"},
            "orstatus": codes.STATUS_TEXTS,
            "general_consent": {1: "given", 2: "refused"},
            "unit_consent": {2: "by proxy"},
        }
        entries = [
            (name, *entry)
            for name, lookup in lookups.items()
            for entry in lookup.items()
        ]
        lookup_rows = [dict(zip(EXPORTED_LOOKUPS.names, entry)) for entry in entries]
        append_table_file(hospital.folder, "mart_lookup", EXPORTED_LOOKUPS, lookup_rows)
        units = {**lookups["icu"], 99: "Ward"}
        hospital.add(
            DIM_LOGICAL_UNIT,
            *(
                dict(logical_unit_id=unit, logical_unit_name=name)
                for unit, name in units.items()
            ),
        )
        hospital.add(
            DIM_PARAMETERS_TEXT,
            *(
                dict(
                    parameter_id=codes.SERIES_PARAMETERS[name],
                    text_id=code,
                    code_text=text,
                )
                for name, code, text in entries
                if name in codes.SERIES_PARAMETERS
            ),
        )
        return hospital
