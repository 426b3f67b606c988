"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp, rows_of
from wardsift.functions.display import format_measurement, patient_label
from wardsift.functions.predicates import is_after_day, number_filter, text_filter
from wardsift.functions.times import age_years, offset_minutes, wall_clock, whole_second
from wardsift.model.declarations import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from wardsift.runtime.local import create_local_dataframe


def evaluate(spark, data_type, values, expression):
    df = create_local_dataframe(spark, zip(values), columns(x=data_type))
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_whole_second_floors_across_dst_changes_and_extreme_dates(spark):
    strings = [
        "2026-03-29 02:30:00.9",
        "2026-10-25 02:30:00.9",
        "1969-12-31 23:59:59.9",
    ]
    timestamps = [*map(parse_timestamp, strings), datetime.min, datetime.max]
    expected = [timestamp.replace(microsecond=0) for timestamp in timestamps]
    assert evaluate(spark, TIMESTAMP_NTZ, [*timestamps, None], whole_second) == [
        *expected,
        None,
    ]


def test_wall_clock_drops_utc_offset_without_applying_it(spark):
    strings = [
        "2026-10-25 02:30:00.1234569 +02:00",
        "2026-10-25 02:30:00.1234569 -00:30",
    ]
    assert (
        evaluate(spark, TEXT, strings, wall_clock)
        == [parse_timestamp("2026-10-25 02:30:00.123456")] * 2
    )
    assert evaluate(spark, TEXT, strings, offset_minutes) == [120, -30]


def test_malformed_timestamps_become_null(spark):
    # Synthetic, deliberately malformed timestamp strings.
    strings = [
        None,
        "",
        "k. A.",
        "2026-02-30 10:15:00 +01:00",
        "0000-01-01 00:00:00 +00:00",
    ]
    assert evaluate(spark, TEXT, strings, wall_clock) == [None] * len(strings)
    assert evaluate(spark, TEXT, strings, offset_minutes) == [None] * len(strings)


@pytest.mark.parametrize(
    "day, ages",
    [(date(2027, 2, 28), [27, 26, -1, None]), (date(2027, 3, 1), [27, 27, 0, None])],
)
def test_age_counts_completed_years(spark, day, ages):
    birth_dates = [date(2000, 2, 28), date(2000, 2, 29), date(2027, 3, 1), None]
    assert evaluate(spark, DATE, birth_dates, lambda col: age_years(col, day)) == ages


def test_format_measurement_truncates_toward_zero(spark):
    def format_value(value):
        return format_measurement(value, F.expr("TIMESTAMP_NTZ '2026-03-29 02:30:59'"))

    formatted = evaluate(spark, DOUBLE, [9.9, -0.5, -2.7, 1e20, None], format_value)
    integer_parts = ["9", "0", "-2", str(10**20)]
    assert formatted == [
        *(f"{integer} (29.03.2026 02:30)" for integer in integer_parts),
        "",
    ]


def test_patient_label_replaces_only_null_fields(spark):
    labels = evaluate(
        spark, TEXT, [None, "", "%s"], lambda col: patient_label(col, col, col)
    )
    assert labels == ["?, ? (Fallnr. ?)", ",  (Fallnr. )", "%s, %s (Fallnr. %s)"]


@pytest.mark.parametrize(
    "test, text, passing",
    [
        ("contains", "%", ["5%"]),
        ("not_contains", "Ü", [None, "", " ", "5%"]),
        ("equals", "MÜLLER", ["Müller"]),
        ("not_equal", "", [None, " ", "5%", "Müller"]),
        ("starts_with", "", ["", " ", "5%", "Müller"]),
        ("ends_with", "_", []),
        ("blank", "", [None, "", " "]),
        ("not_blank", "", ["5%", "Müller"]),
    ],
)
def test_text_filters(spark, test, text, passing):
    names_df = create_local_dataframe(
        spark, zip([None, "", " ", "5%", "Müller"]), columns(name=TEXT)
    )
    assert rows_of(names_df.filter(text_filter("name", test, text))) == list(
        zip(passing)
    )


def test_number_filters_exclude_range_bounds_and_nulls(spark):
    ages_df = create_local_dataframe(
        spark, zip([None, 18, 19, 65]), columns(age=BIGINT)
    )
    assert rows_of(ages_df.filter(number_filter("age", "in_range", 18, 65))) == [(19,)]
    assert rows_of(ages_df.filter(number_filter("age", "not_equal", 19))) == [
        (18,),
        (65,),
    ]


def test_is_after_day_excludes_same_day_timestamps(spark):
    times = [
        parse_timestamp("2026-07-15 23:59:59.9"),
        parse_timestamp("2026-07-16"),
        None,
    ]
    actual = evaluate(
        spark, TIMESTAMP_NTZ, times, lambda _: is_after_day("x", date(2026, 7, 15))
    )
    assert actual == [False, True, False]


def test_invalid_filters_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown filter"):
        text_filter("name", "sounds_like", "x")
    with pytest.raises(ValueError, match="2 bound"):
        number_filter("age", "in_range", 18)
