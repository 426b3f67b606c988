"""Source table definitions (hospital warehouse and edit log) and the cohort criteria."""

from collections.abc import Iterable

from pyspark.sql.types import DecimalType

from wardsift.model import codes
from wardsift.model.declarations import (
    BIGINT,
    DATE,
    TEXT,
    TIMESTAMP_NTZ,
    Criterion,
    SourceTable,
    columns,
)


def build_in_predicate(column: str, values: Iterable[int]) -> str:
    """Build a SQL `IN` predicate that matches `column` against the given codes."""
    return f"{column} IN ({', '.join(map(str, values))})"


# One row per version of a hospital stay. `addmission_date` is misspelled in the source schema.
DIM_PATIENT = SourceTable(
    "dim_patient",
    columns(
        src_seq=BIGINT,
        patient_id=BIGINT,
        birth_date=DATE,
        last_name=TEXT,
        first_name=TEXT,
        social_security=TEXT,
        addmission_date=TIMESTAMP_NTZ,
        logical_unit_id=BIGINT,
        bed_id=BIGINT,
        or_status=BIGINT,
        location_from_time=TEXT,
        loaded_at=TIMESTAMP_NTZ,
    ),
)

# One row per recorded value: `text_id` for coded parameters, `signal_value` for numeric ones.
FACT_SIGNAL = SourceTable(
    "fact_signal",
    columns(
        src_seq=BIGINT,
        patient_id=BIGINT,
        parameter_id=BIGINT,
        time_stamp=TIMESTAMP_NTZ,
        text_id=BIGINT,
        signal_value=DecimalType(12, 3),
        loaded_at=TIMESTAMP_NTZ,
    ),
)

DIM_LOGICAL_UNIT = SourceTable(
    "dim_logical_unit",
    columns(src_seq=BIGINT, logical_unit_id=BIGINT, logical_unit_name=TEXT),
)

DIM_PARAMETERS_TEXT = SourceTable(
    "dim_parameters_text",
    columns(src_seq=BIGINT, parameter_id=BIGINT, text_id=BIGINT, code_text=TEXT),
)

# One row per front desk visit, with the identity fields as entered by the clerk.
INTAKE_RECORDS = SourceTable(
    "intake_records",
    columns(
        intake_id=BIGINT,
        patient_id=BIGINT,
        birth_date=DATE,
        last_name=TEXT,
        first_name=TEXT,
    ),
    arrival_column="intake_id",
)

# One row per worklist cell edit by study staff. Rows with the same `seq` are duplicates.
EDIT_EVENTS = SourceTable(
    "edit_events",
    columns(
        seq=BIGINT,
        patient_id=BIGINT,
        col_id=TEXT,
        registered=TEXT,
        grid_name=TEXT,
        session_id=BIGINT,
        edited_at=TIMESTAMP_NTZ,
    ),
    arrival_column="seq",
)

ADMITTED_RECENTLY = Criterion(
    "date",
    DIM_PATIENT,
    f"addmission_date >= TIMESTAMP_NTZ '{codes.FIRST_SCREENING_DAY}'",
)
IN_INTENSIVE_CARE = Criterion(
    "unit",
    DIM_PATIENT,
    build_in_predicate("logical_unit_id", codes.INTENSIVE_CARE_UNITS),
)
DIAGNOSED = Criterion(
    "diagnosis",
    FACT_SIGNAL,
    f"parameter_id = {codes.DIAGNOSIS_PARAMETER} AND text_id = {codes.SCREENED_DIAGNOSIS}",
)

# Criteria are evaluated per patient, so the first two may be met by different stays.
SCREENING_CRITERIA = (ADMITTED_RECENTLY, IN_INTENSIVE_CARE, DIAGNOSED)
