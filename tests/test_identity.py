"""Tests for detecting and merging duplicate patients. All names are synthetic."""

import random
import unicodedata
from datetime import date, timedelta
from itertools import combinations

import pytest

from tests.hospital import edit
from tests.support import (
    LARGE_TABLE_SETTINGS,
    append_table_file,
    rows_of,
    settings,
    get_shuffle_row_counts,
    written_frames,
)
from wardsift.model.declarations import BIGINT, DATE, TEXT, columns
from wardsift.model.entities import GCS_SCORE, REGISTER
from wardsift.model.source import DIM_PATIENT, EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.identity import suggestions
from wardsift.plans.identity.queries import duplicate_patient_suggestions
from wardsift.plans.identity.suggestions import likely_duplicates
from wardsift.runtime.local import create_local_dataframe
from wardsift.sources.table import Table

RECORD_SCHEMA = columns(
    patient_id=BIGINT,
    last_name=TEXT,
    first_name=TEXT,
    birth_date=DATE,
    social_security=TEXT,
)
BIRTH_DATE = date(1961, 3, 7)


def records(spark, *patients):
    """Build a patient DataFrame with sequential ids from 1; case numbers default to null."""
    rows = [
        (patient_id, *fields, None)[:5]
        for patient_id, fields in enumerate(patients, start=1)
    ]
    return create_local_dataframe(spark, rows, RECORD_SCHEMA)


def pairs_to_groups(pairs):
    groups = {}
    for left, right in pairs:
        merged = frozenset(
            {left, right}.union(groups.get(left, ()), groups.get(right, ()))
        )
        groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def make_patients_with_shared_fields(count):
    """Generate patients with frequently repeated field values but few near-duplicates."""
    rng = random.Random(3)
    names = ["".join(rng.choices("abdefghiklmnoprstuvz", k=12)) for _ in range(80)]
    birth_dates = [
        BIRTH_DATE + timedelta(days=rng.randrange(15_000)) for _ in range(40)
    ]
    return [
        tuple(map(rng.choice, (names[:40], names[40:], birth_dates)))
        for _ in range(count)
    ]


def count_shuffled_and_written_rows(build_df):
    """Count the rows shuffled or written while computing the result of `build_df`."""
    with written_frames() as dfs:
        dfs.append(build_df())
    return sum(sum(get_shuffle_row_counts(df)) + df.count() for df in dfs)


def test_suggests_duplicates_for_each_data_entry_error_type(spark):
    long_name = "".join(random.Random(1).choices("abcdef", k=1500))
    matches_df = likely_duplicates(
        records(
            spark,
            ("Brunner", "Martha", BIRTH_DATE),
            ("Brunenr", "Martha", BIRTH_DATE),
            ("Brunner", "Marta", BIRTH_DATE),
            ("Brunner", "Martha", date(1916, 3, 7)),
            ("Brunner", "Martha", date(1961, 7, 3)),
            ("Martha", "Brunner", BIRTH_DATE),
            ("BRUNNER ", "martha", BIRTH_DATE),
            ("Brunner", "Heinz", BIRTH_DATE),
            ("Keller", "Mia", BIRTH_DATE),
            ("Keller", "Pia", BIRTH_DATE),
            (long_name + "x", "Urs", BIRTH_DATE),
            (long_name + "y", "Urs", BIRTH_DATE),
            (long_name + "other ending", "Urs", BIRTH_DATE),
        )
    )
    assert rows_of(matches_df, "patient_id", "match_patient_id", "differs_in") == [
        (2, 1, "last_name"),
        (3, 1, "first_name"),
        (4, 1, "birth_date"),
        (5, 1, "day_and_month"),
        (6, 1, "name_order"),
        (7, 1, "nothing"),
        (10, 9, "first_name"),
        (12, 11, "last_name"),
    ]
    assert all(0.9 < row.similarity <= 1 for row in matches_df.collect())


def test_ignores_accents_and_treats_first_name_as_wildcard_only_if_id_has_none(spark):
    patients = [
        (1, "Zähner-Roy", "Léa", BIRTH_DATE, None),
        (2, unicodedata.normalize("NFD", "ZÄHNER ROY"), "Ｌｅａ", BIRTH_DATE, None),
        (3, "Frei", None, BIRTH_DATE, None),
        (4, "Frei", "Nora", BIRTH_DATE, None),
        (5, "Frei", " ", BIRTH_DATE, None),
        (6, "Graf", None, BIRTH_DATE, None),
        (6, "Graf", "Jonas", BIRTH_DATE, None),
        (7, "Graf", "Livia", BIRTH_DATE, None),
        (8, "Graf", "Livia", date(1900, 1, 1), None),
    ]
    matches_df = likely_duplicates(
        create_local_dataframe(spark, patients, RECORD_SCHEMA)
    )
    assert rows_of(matches_df, "patient_id", "match_patient_id", "differs_in") == [
        (2, 1, "nothing"),
        (4, 3, "missing_first_name"),
        (5, 3, "missing_first_name"),
        (8, 7, "missing_birth_date"),
    ]


def test_suggestions_yield_same_components_as_all_pairs_comparison(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("abcé", k=rng.randint(5, 7))) for _ in range(150)]
    names += ["abcabc"] * 75

    def deletion_variants(name):
        return {name[:index] + name[index + 1 :] for index in range(len(name) + 1)}

    pairs = combinations(enumerate(names, start=1), 2)
    matches = [
        (i, j)
        for (i, a), (j, b) in pairs
        if deletion_variants(a) & deletion_variants(b)
    ]
    with settings(spark, LARGE_TABLE_SETTINGS):
        result_df = likely_duplicates(
            records(spark, *((name, "Urs", BIRTH_DATE) for name in names))
        )
        suggested = rows_of(result_df, "match_patient_id", "patient_id")
    assert set(suggested) <= set(matches) and len(suggested) < len(matches) / 5
    assert pairs_to_groups(suggested) == pairs_to_groups(matches)


def test_short_names_two_typos_and_missing_fields_match_with_lower_similarity(spark):
    matches_df = likely_duplicates(
        records(
            spark,
            ("Kim", "Eva", BIRTH_DATE),
            ("Kym", "Eva", BIRTH_DATE),
            ("Meier", "Martha", BIRTH_DATE),
            ("Meyer", "Marta", BIRTH_DATE),
            ("Roth", "Ursula", None),
            ("Roth", "Ursula", BIRTH_DATE),
            ("Vogt", "Konrad", date(1950, 1, 2)),
            (None, "Konrat", date(1950, 1, 2)),
        )
    )
    assert rows_of(
        matches_df, "patient_id", "match_patient_id", "differs_in", "similarity"
    ) == [
        (2, 1, "last_name", 1 - 1 / 14),
        (4, 3, "last_name+first_name", 1 - 2 / 19),
        (6, 5, "missing_birth_date", 1 - 4 / 14),
        (8, 7, "missing_last_name+first_name", 1 - 5 / 18),
    ]


def test_finds_all_injected_duplicates_with_up_to_two_errors(spark):
    rng = random.Random(2)

    def make_name():
        return "".join(rng.choices("abdefghiklmnoprstuvz", k=rng.randint(3, 9)))

    def add_typo(value):
        if isinstance(value, date):
            return value.replace(day=value.day % 9 + 1 + value.day // 10 % 2 * 10)
        index = rng.randrange(len(value) - 1)
        prefix, left, right, suffix = (
            value[:index],
            *value[index : index + 2],
            value[index + 2 :],
        )
        return (
            prefix
            + rng.choice([right, left + left + right, "x" + right, right + left])
            + suffix
        )

    patients = []
    for _ in range(200):
        birth_date = (date(1930, 1, 1) + timedelta(days=rng.randrange(30_000))).replace(
            day=12
        )
        patient = [make_name(), make_name(), birth_date]
        duplicate, (field_a, field_b) = list(patient), rng.sample(range(3), 2)
        duplicate[field_a] = add_typo(duplicate[field_a])
        duplicate[field_b] = rng.choice(
            [duplicate[field_b], add_typo(duplicate[field_b]), None]
        )
        patients += [patient, duplicate]
    actual = rows_of(
        likely_duplicates(records(spark, *patients)), "match_patient_id", "patient_id"
    )
    expected = {
        (patient_id, patient_id + 1) for patient_id in range(1, len(patients), 2)
    }
    assert expected <= set(actual) and len(actual) <= 1.05 * len(expected)


def test_shared_field_values_do_not_shuffle_deletion_variants(spark):
    patients_df = records(spark, *make_patients_with_shared_fields(400))
    assert (
        count_shuffled_and_written_rows(lambda: likely_duplicates(patients_df))
        < 35 * 400
    )


def test_suggestions_query_shuffles_and_writes_few_rows_per_patient(spark, tmp_path):
    patients = enumerate(make_patients_with_shared_fields(800))
    rows = [
        dict(zip(RECORD_SCHEMA.names, (index, *fields)), src_seq=index)
        for index, fields in patients
    ]
    append_table_file(tmp_path, DIM_PATIENT.name, DIM_PATIENT.schema, rows)
    assert (
        count_shuffled_and_written_rows(
            lambda: duplicate_patient_suggestions(spark, str(tmp_path))
        )
        < 35 * 800
    )


def test_records_are_shuffled_once_per_field_not_per_difference_type(spark):
    patients_df = records(spark, *make_patients_with_shared_fields(800))
    assert (
        count_shuffled_and_written_rows(lambda: likely_duplicates(patients_df))
        < 11 * 800
    )


def test_name_skew_and_null_ids_do_not_change_suggestions(spark, monkeypatch):
    rng = random.Random(5)

    def make_patient():
        last_name, first_name = (
            "".join(rng.choices("abc", k=rng.randint(0, 4))) for _ in range(2)
        )
        dates = [
            None,
            date(1961, 7, 3),
            *(BIRTH_DATE + timedelta(days=9 * n) for n in range(9)),
        ]
        return last_name, rng.choice([first_name, "abca"]), rng.choice(dates), None

    patients = [(rng.randrange(250), *make_patient()) for _ in range(300)]
    expected = rows_of(
        likely_duplicates(create_local_dataframe(spark, patients, RECORD_SCHEMA))
    )
    patients += [(None, *make_patient()) for _ in range(20)]
    monkeypatch.setattr(suggestions, "_MOST_CHARACTERS", 1000)
    with settings(spark, LARGE_TABLE_SETTINGS):
        actual = rows_of(
            likely_duplicates(create_local_dataframe(spark, patients, RECORD_SCHEMA))
        )
    assert len(expected) > 300 and actual == expected


def test_splitting_oversized_groups_does_not_change_suggestions(spark, monkeypatch):
    rng = random.Random(4)

    def make_patient():
        names = ["".join(rng.choices("ab𠀀", k=rng.randint(0, 4))) for _ in range(2)]
        return (
            *names,
            rng.choice([None, *(BIRTH_DATE + timedelta(days=9 * n) for n in range(9))]),
            None,
        )

    patients_df = create_local_dataframe(
        spark,
        [(rng.randrange(250), *make_patient()) for _ in range(300)],
        RECORD_SCHEMA,
    )
    expected = rows_of(likely_duplicates(patients_df))
    monkeypatch.setattr(suggestions, "_MOST_CHARACTERS", 40)
    assert len(expected) > 300 and rows_of(likely_duplicates(patients_df)) == expected
