"""Synthetic test tables with far more key collisions than real data.

Patient IDs and timestamps have low cardinality, so rows collide within a second, at cutoffs, at
midnight and in DST gaps and overlaps. The data is skewed: one patient has a third of all rows.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from tests.support import append_table_file, parse_timestamp
from wardsift.model import entities, source
from wardsift.model.declarations import TEXT, columns

EXPORTED_CONSENTS = StructType(
    [*entities.GENERAL_CONSENT.schema, *columns(series_name=TEXT)]
)
EXPORTED_LOOKUPS = StructType([*columns(lookup_name=TEXT), *entities.UNITS.schema])

_PATIENT_IDS = [7] * 20 + [-3, 0, 2**62, *range(10, 47)]
_BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2026-03-29 02:30:00",
    "2026-05-01 00:00:00",
    "2026-06-01 00:00:00",
    "2026-07-01 00:00:00",
    "2026-07-16 00:00:00",
    "2026-09-01 00:00:00",
    "2026-10-01 05:50:00",
    "2026-10-25 02:30:00",
    "2026-12-31 00:00:00",
]
_OFFSET_SECONDS = [-86_400, -600, -1, 0, 0, 0, 1, 600, 601, 900, 86_399, 86_400, 86_401]
_NAMES = [
    "",
    " ",
    "Brunner",
    " brunner",
    "BRÜNNER",
    "Dalvbach",
    "Unbekannt",
    "d%_",
    "𠀋",
    "Ｚ",
]
_BIRTH_DATES = [
    "1900-01-01",
    "1957-02-28",
    "1956-03-01",
    "2008-02-29",
    "1962-02-28",
    "2061-01-23",
]
_DECISIONS = ["Ja", "Ja", "Nein", "Nein", "", "", "ja", "Ja "]
_SCORES = [
    "3",
    "5",
    "8",
    "8.5",
    "9",
    "12",
    "12.5",
    "15",
    "2.999",
    "15.001",
    "-0.5",
    "150",
]
_LOCATION_TIMES = [
    "2026-03-29 02:30:00 +01:00",
    "2026-10-25 02:30:00.999999999 +02:00",
    "2026-10-25 02:30:00.5 -03:30",
    "1969-12-31 23:59:59.9 -00:30",
    "2026-02-30 10:15:00 +01:00",
    "2026-06-01 24:00:00 +01:00",
    "2026-06-01 10:00:60 +01:00",
    "2026-06-01 10:00:00",
    "2026-06-01T10:00:00 +01:00",
    "2026-06-01 10:00:00. +01:00",
    "2026-06-01 10:00:00.1234567890 +01:00",
    "2026-06-01 10:00:00 +01:00\n",
    " 2026-06-01 10:00:00 +01:00",
    "",
]


class _RandomDataGenerator(random.Random):
    def value(self, choices: Sequence, convert: Callable = lambda value: value):
        return None if self.random() < 0.12 else convert(self.choice(choices))

    def second(self) -> datetime | None:
        offset = timedelta(seconds=self.choice(_OFFSET_SECONDS))
        return self.value(
            _BOUNDARY_TIMESTAMPS, lambda text: parse_timestamp(text) + offset
        )

    def moment(self) -> datetime | None:
        timestamp = self.second()
        return timestamp and timestamp.replace(
            microsecond=self.choice([0, 0, 1, 500_000, 999_999])
        )

    def numbers(self, count: int) -> list[int]:
        return self.sample(range(-(10**5), 10**7), count)

    def person(self) -> dict:
        return dict(
            birth_date=self.value(_BIRTH_DATES, date.fromisoformat),
            last_name=self.value(_NAMES),
            first_name=self.value(_NAMES),
        )

    def stay(self) -> dict:
        return dict(
            patient_id=self.choice(_PATIENT_IDS[:-3]),
            social_security=self.value(["", f"{self.randrange(600):05d}"]),
            logical_unit_id=self.value([1, 46, 46, 69, 90, 99]),
            bed_id=self.value([10, 11]),
            or_status=self.value([1, 2, 2, 3, 7]),
        )

    def signal(self) -> dict:
        event_time = self.moment()
        load_lag = timedelta(
            seconds=self.choice([-1, 0, 0.5, 600, 600.000001, 900, 40 * 86_400])
        )
        return dict(
            patient_id=self.choice(_PATIENT_IDS),
            parameter_id=self.value(
                [13736] * 5 + [10480, 10480, 25583, 25671, 25671, 5210, 7302]
            ),
            time_stamp=event_time,
            text_id=self.value([1, 1, 2, 4, 6, 9]),
            signal_value=self.value(_SCORES, Decimal),
            loaded_at=(
                self.value([event_time + load_lag]) if event_time else self.moment()
            ),
        )

    def edit(self) -> dict:
        return dict(
            patient_id=self.value(_PATIENT_IDS),
            col_id=self.value(["Registered"] * 6 + ["registered", "BedID"]),
            registered=self.value(_DECISIONS),
            edited_at=self.moment(),
        )

    def series_keys(self, count: int) -> list[dict]:
        keys = dict.fromkeys(
            (self.choice(_PATIENT_IDS), self.second()) for _ in range(count)
        )
        return [
            dict(patient_id=patient_id, time_stamp=timestamp)
            for patient_id, timestamp in keys
        ]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write source tables, an edit log and a mart export, with three files per streamed table."""
    rng = _RandomDataGenerator(seed)

    def write_table(
        table: str, schema: StructType, rows: list[dict], n_files: int = 1
    ) -> list[dict]:
        """Fill the first column with ascending IDs where absent and split the rows across files."""
        row_ids = sorted(rng.numbers(len(rows)))
        rows = [{schema.names[0]: row_id, **row} for row_id, row in zip(row_ids, rows)]
        for part in range(n_files):
            batch = rows[
                part * len(rows) // n_files : (part + 1) * len(rows) // n_files
            ]
            append_table_file(output_dir, table, schema, rng.sample(batch, len(batch)))
        return rows

    patient_versions = [
        rng.person()
        | rng.stay()
        | dict(addmission_date=rng.moment(), loaded_at=rng.moment())
        | dict(location_from_time=rng.value(_LOCATION_TIMES))
        for _ in range(240)
    ]
    write_table("dim_patient", source.DIM_PATIENT.schema, patient_versions, n_files=3)
    write_table(
        "fact_signal",
        source.FACT_SIGNAL.schema,
        [rng.signal() for _ in range(3000)],
        n_files=3,
    )

    # The edit log contains out-of-order and duplicate events.
    edits = [dict(rng.edit(), seq=seq) for seq in rng.numbers(180)]
    for batch in (edits[:70], edits[60:130], edits[120:] + edits[:10]):
        append_table_file(output_dir, "edit_events", source.EDIT_EVENTS.schema, batch)

    labels = ["Intensiv Süd", "INTENSIV West", "intensiv süd ", ""]
    units = [
        dict(
            logical_unit_id=rng.value([1, 46, 69, 99]),
            logical_unit_name=rng.value(labels),
        )
        for _ in range(12)
    ]
    write_table("dim_logical_unit", source.DIM_LOGICAL_UNIT.schema, units)
    codes = [
        dict(
            parameter_id=rng.value([10480, 25583, 25671]),
            text_id=rng.value([1, 2, 4, 6]),
            code_text=rng.value(labels),
        )
        for _ in range(30)
    ]
    write_table("dim_parameters_text", source.DIM_PARAMETERS_TEXT.schema, codes)

    other_patient_ids = sorted(set(_PATIENT_IDS) - {7})
    patients = [
        dict(rng.person(), patient_id=patient_id)
        for patient_id in [7, *rng.sample(other_patient_ids, 30)]
    ]
    write_table("mart_patients", entities.PATIENTS.schema, patients)
    admissions = [
        dict(rng.stay(), admission_date=rng.second(), location_from_time=rng.second())
        for _ in range(120)
    ]
    write_table("mart_admissions", entities.ADMISSIONS.schema, admissions)
    scores = [
        dict(key, gcs_value=rng.value(_SCORES, float)) for key in rng.series_keys(400)
    ]
    write_table("mart_gcs_score", entities.GCS_SCORE.schema, scores + scores[::7])
    consents = [
        dict(key, series_name=series, text_id=rng.value([1, 2, 3, 4, 9]))
        for series, count in (
            ("general_consent", 120),
            ("unit_consent", 90),
            ("paper_form", 5),
        )
        for key in rng.series_keys(count)
    ]
    write_table("mart_consent", EXPORTED_CONSENTS, consents + consents[::7])
    register_rows = [
        dict(patient_id=patient_id, register_confirmed=rng.value(_DECISIONS))
        for patient_id in rng.sample(other_patient_ids, 30)
    ]
    write_table("mart_register", entities.REGISTER.schema, register_rows)

    codes_by_lookup = dict(
        icu=[1, 46, 90], orstatus=[1, 2, 7], general_consent=[1, 2], unit_consent=[2, 4]
    )
    lookups = [
        dict(lookup_name=name, lookup_code=code, code_text=rng.value(labels))
        for name, lookup_codes in codes_by_lookup.items()
        for code in lookup_codes
    ]
    write_table("mart_lookup", EXPORTED_LOOKUPS, lookups)
    watermarks = [
        parse_timestamp("2026-10-01 06:00:00.7"),
        parse_timestamp("2026-03-29 02:40:00"),
        None,
    ]
    sync_state = [
        dict(query_name=series.name, last_synced_at=watermarks[(seed + index) % 3])
        for index, series in enumerate(entities.SERIES_ENTITIES)
    ]
    write_table("sync_state", entities.SYNC_STATE.schema, sync_state)
