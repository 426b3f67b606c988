"""Display formatting for the worklists and pick lists shown to study staff."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_day(time: Column) -> Column:
    """Format a date as `2026-06-23`, which can be sorted and filtered as a string."""
    return time.cast("date").cast("string")


def format_iso_month(time: Column) -> Column:
    """Format the year and month as `2026-06`."""
    return F.substring(iso_day(time), 1, 7)


def display_day(time: Column) -> Column:
    """Format a date as `23.06.2026`."""
    return F.date_format(time.cast("date"), "dd.MM.yyyy")


def format_measurement(value: Column, time: Column) -> Column:
    """Format a measurement as `9 (23.06.2026 17:05)`, truncated toward zero; empty if null."""
    integer_part = (value - value % 1).try_cast("decimal(38,0)").cast("string")
    hh_mm = F.substring(time.cast("string"), 12, 5)
    text = F.concat(
        integer_part, F.lit(" ("), display_day(time), F.lit(" "), hh_mm, F.lit(")")
    )
    return F.coalesce(text, F.lit(""))


def patient_label(last_name: Column, first_name: Column, case_number: Column) -> Column:
    """Format a patient's pick-list label, with `?` for each null part."""
    parts = (
        F.coalesce(part, F.lit("?")) for part in (last_name, first_name, case_number)
    )
    return F.format_string("%s, %s (Fallnr. %s)", *parts)
