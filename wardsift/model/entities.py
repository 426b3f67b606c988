"""Table definitions for the screening mart."""

from wardsift.model import codes
from wardsift.model.declarations import (
    BIGINT,
    DATE,
    DOUBLE,
    BOOLEAN,
    TEXT,
    TIMESTAMP_NTZ,
    Entity,
    ForeignKey,
    Lookup,
    Selection,
    columns,
)
from wardsift.model.source import (
    DIM_LOGICAL_UNIT,
    DIM_PARAMETERS_TEXT,
    DIM_PATIENT,
    EDIT_EVENTS,
    FACT_SIGNAL,
    build_in_predicate,
)


def _parameter_lookup(name: str, parameter_id: int) -> Lookup:
    source = Selection(DIM_PARAMETERS_TEXT, f"parameter_id = {parameter_id}")
    return Lookup(name, source=source, renames={"text_id": "lookup_code"})


UNITS = Lookup(
    "icu_master",
    source=Selection(
        DIM_LOGICAL_UNIT,
        build_in_predicate("logical_unit_id", codes.INTENSIVE_CARE_UNITS),
    ),
    renames={"logical_unit_id": "lookup_code", "logical_unit_name": "code_text"},
)
STATUSES = Lookup("orstatus_master", fixed_codes=codes.STATUS_TEXTS)
GENERAL_CONSENT_CODES = _parameter_lookup(
    "general_consent_master", codes.GENERAL_CONSENT_PARAMETER
)
UNIT_CONSENT_CODES = _parameter_lookup(
    "unit_consent_master", codes.UNIT_CONSENT_PARAMETER
)

PATIENTS = Entity(
    "patients",
    columns(patient_id=BIGINT, birth_date=DATE, last_name=TEXT, first_name=TEXT),
    key=("patient_id",),
    source=Selection(DIM_PATIENT),
)
PATIENT_FOREIGN_KEY = ForeignKey("patient_id", PATIENTS, required=True)

ADMISSIONS = Entity(
    "admissions",
    columns(
        admission_id=BIGINT,
        patient_id=BIGINT,
        social_security=TEXT,
        admission_date=TIMESTAMP_NTZ,
        logical_unit_id=BIGINT,
        bed_id=BIGINT,
        or_status=BIGINT,
        location_from_time=TIMESTAMP_NTZ,
    ),
    key=("patient_id", "admission_date"),
    source=Selection(DIM_PATIENT),
    renames={"addmission_date": "admission_date"},
    id_column="admission_id",
    on_conflict="update",
    foreign_keys=(
        PATIENT_FOREIGN_KEY,
        ForeignKey("logical_unit_id", UNITS),
        ForeignKey("or_status", STATUSES),
    ),
)


def _consent_entity(name: str, code_lookup: Lookup) -> Entity:
    return Entity(
        name,
        columns(
            consent_id=BIGINT,
            patient_id=BIGINT,
            time_stamp=TIMESTAMP_NTZ,
            text_id=BIGINT,
        ),
        key=("patient_id", "time_stamp"),
        source=Selection(
            FACT_SIGNAL, f"parameter_id = {codes.SERIES_PARAMETERS[name]}"
        ),
        id_column="consent_id",
        cursor_column="time_stamp",
        days_per_partition=28,
        foreign_keys=(PATIENT_FOREIGN_KEY, ForeignKey("text_id", code_lookup)),
    )


GENERAL_CONSENT = _consent_entity("general_consent", GENERAL_CONSENT_CODES)
UNIT_CONSENT = _consent_entity("unit_consent", UNIT_CONSENT_CODES)

GCS_SCORE = Entity(
    "gcs_score",
    columns(
        score_id=BIGINT, patient_id=BIGINT, time_stamp=TIMESTAMP_NTZ, gcs_value=DOUBLE
    ),
    key=("patient_id", "time_stamp"),
    source=Selection(FACT_SIGNAL, f"parameter_id = {codes.GCS_PARAMETER}"),
    renames={"signal_value": "gcs_value"},
    id_column="score_id",
    cursor_column="time_stamp",
    foreign_keys=(PATIENT_FOREIGN_KEY,),
)

REGISTER = Entity(
    "register",
    columns(register_id=BIGINT, register_confirmed=TEXT, patient_id=BIGINT),
    key=("patient_id",),
    source=Selection(EDIT_EVENTS, f"col_id = '{codes.DECISION_COLUMN}'"),
    renames={"registered": "register_confirmed"},
    defaults={"register_confirmed": codes.DECISIONS["pending"]},
    id_column="register_id",
    on_conflict="update",
    foreign_keys=(PATIENT_FOREIGN_KEY,),
)

SYNC_STATE = Entity(
    "sync_state",
    columns(query_name=TEXT, last_synced_at=TIMESTAMP_NTZ),
    key=("query_name",),
)

# Consents from any other series in an export. Syncs never insert here, but merges and purges apply.
OTHER_CONSENTS = Entity(
    "other_consents",
    columns(
        series_name=TEXT,
        consent_id=BIGINT,
        patient_id=BIGINT,
        time_stamp=TIMESTAMP_NTZ,
        text_id=BIGINT,
    ),
    key=("series_name", "patient_id", "time_stamp"),
    id_column="consent_id",
    foreign_keys=(PATIENT_FOREIGN_KEY,),
)

# Patient IDs that were merged into another patient. The table exists only in marts with merges.
# `last_edit` is the highest `seq` among the edits that the merge took into account.
RETIRED_IDS = Entity(
    "retired_ids",
    columns(
        patient_id=BIGINT,
        survivor_id=BIGINT,
        former_decision=TEXT,
        decision_conflict=BOOLEAN,
        last_edit=BIGINT,
    ),
    key=("patient_id",),
)

LOOKUP_TABLES = (UNITS, STATUSES, GENERAL_CONSENT_CODES, UNIT_CONSENT_CODES)
CONSENT_ENTITIES = (GENERAL_CONSENT, UNIT_CONSENT)
SERIES_ENTITIES = (*CONSENT_ENTITIES, GCS_SCORE)

# In dependency order: parents come before the entities that reference them.
SYNCED_ENTITIES = (PATIENTS, ADMISSIONS, *SERIES_ENTITIES)
MART_TABLES = (*LOOKUP_TABLES, *SYNCED_ENTITIES, REGISTER, SYNC_STATE)
