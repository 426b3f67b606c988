"""Hospital codes and registry business rules."""

from datetime import date, timedelta

# Stays that began on or after this date are screened.
FIRST_SCREENING_DAY = date(2026, 5, 1)

# Unit ids of the intensive care wards.
INTENSIVE_CARE_UNITS = (1, 46, 48, 49, 50, 51, 68, 69)

# Labels for stay status codes, which have no lookup table in the source.
STATUS_TEXTS = {
    1: "Geplante Aufnahme",
    2: "Aufnahme",
    4: "Anaesthesie",
    6: "Verfügbar",
    7: "Geschlossen",
}

# Parameter ids in the signal table.
GCS_PARAMETER = 13736
GENERAL_CONSENT_PARAMETER = 10480
UNIT_CONSENT_PARAMETER = 25583
DIAGNOSIS_PARAMETER = 25671
CRANIAL_PRESSURE_PARAMETER = 5210

# Coma score, pulse, blood pressure, oxygen saturation, temperature and intracranial pressure.
NUMERIC_PARAMETERS = (GCS_PARAMETER, 4101, 4120, 4135, 4150, CRANIAL_PRESSURE_PARAMETER)

# Parameters stored in the mart, keyed by time series name.
SERIES_PARAMETERS = {
    "general_consent": GENERAL_CONSENT_PARAMETER,
    "unit_consent": UNIT_CONSENT_PARAMETER,
    "gcs_score": GCS_PARAMETER,
}

# The diagnosis code to screen for, and the codes indicating that consent was given.
SCREENED_DIAGNOSIS = 1
GENERAL_CONSENT_GIVEN = (1,)
UNIT_CONSENT_GIVEN = (2, 4)

# Glasgow Coma Scale (GCS) range and the upper bounds of the severe and moderate categories.
GCS_WORST = 3
GCS_BEST = 15
GCS_SEVERE = 8
GCS_MODERATE = 12

# The worklist's decision column, and the value that routes a row to each list.
DECISION_COLUMN = "Registered"
DECISIONS = {"pending": "", "included": "Ja", "excluded": "Nein"}

# Sentinel value entered when a patient's birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Ages above this come from mistyped or placeholder birth dates.
OLDEST_AGE = 120

# Sync interval, and the lookback window behind the cursor for late-arriving rows.
SYNC_PERIOD = timedelta(minutes=15)
SYNC_OVERLAP = timedelta(minutes=10)
