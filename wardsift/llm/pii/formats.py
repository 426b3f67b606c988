"""Regexes and validators for known PII formats, plus a generic format for other identifiers.

The patterns use possessive quantifiers and are only tried at viable start positions. They match
the same text as their unoptimised forms, but in linear time and without recursion on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardsift.llm.arrays import bind_once


class PiiFormat(NamedTuple):
    """A PII format, defined by the leftmost, non-overlapping `pattern` matches that pass `is_valid`."""

    kind: str | None
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.try_cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), compute_luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return bind_once(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_candidate_identifier(value: Column) -> Column:
    return (F.length(value) >= 6) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 3)
    )


KNOWN_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    PiiFormat("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiFormat("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

# A token with a digit or an at sign, or several groups of digits. Its kind must be inferred from context.
UNKNOWN_FORMAT = PiiFormat(
    None,
    r"(?<![\w@.:/+-])(?=\(?[A-Za-z_.:/+-]*+[0-9@])[+(@]?\w"
    r"(?:\w|[@.:/+-]++(?=\w)|(?<=[0-9])\)? ?\(?(?=[0-9]))*+",
    _is_candidate_identifier,
)

# Every format requires at least one of these characters.
PII_TRIGGER_CHARACTERS = "0123456789@"
