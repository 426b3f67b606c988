"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re

from tests.llm.corpora import make_documents_df, normalize_rows, make_edge_case_rows
from tests.support import rows_of
from wardsift.llm.pii.bootstrap import BootstrapConfig
from wardsift.llm.pii.spans import (
    PII_KINDS,
    find_personal_data,
    redact,
    spans_per_document,
)
from wardsift.model.declarations import TEXT, columns
from wardsift.runtime.local import create_local_dataframe


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def is_address(value):
    return all(float(octet) <= 255 for octet in value.split("."))


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_address),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def collect_format_spans(spark, rows):
    documents = make_documents_df(spark, rows)
    return [
        (
            doc_id,
            [(span.kind, span.start, span.end) for span in spans if span.by_format],
        )
        for doc_id, spans in rows_of(
            spans_per_document(documents, find_personal_data(documents))
        )
    ]


def collect_discovered_values(spark, texts, **options):
    spans = find_personal_data(make_documents_df(spark, enumerate(texts)), **options)
    discovered_spans = spans.filter("NOT by_format").collect()
    return {
        texts[span.doc_id][span.start : span.end]: span.kind
        for span in discovered_spans
    }


def test_known_formats_match_reference_regexes(spark, as_if_large):
    rng = random.Random(1)
    fragments = [
        *"0179..@@+- ()a_%é𠀋\n",
        "a@b.c",
        "1.2.3",
        ".255",
        ".256",
        "000",
        "+41 79 555 01",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "123456"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    rows = (
        make_edge_case_rows()
        + list(enumerate(texts))
        + [(-9, "a@b.c_d@e.f")] * 2
        + [(-9, " 1.1.1.1")]
    )
    expected = sorted(
        (doc_id, reference_spans(text)) for doc_id, text in normalize_rows(rows)
    )
    assert sorted(collect_format_spans(spark, rows)) == expected
    assert {kind for _, spans in expected for kind, *_ in spans} == set(PII_KINDS)


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    repetitive_texts = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 150_000,
        "+1" * 100_000,
        "a." * 150_000,
    ]
    texts = [*repetitive_texts, "a@" + "b." * 100_000 + "c", "é a@b.c " * 20_000]
    actual = collect_format_spans(spark, list(enumerate(texts)))
    assert [len(spans) for _, spans in actual] == [0, 0, 0, 0, 0, 1, 20_000]


def test_bootstrap_iteratively_discovers_new_formats_and_contexts(spark, as_if_large):
    local_phones = [f"079 555 01 {number}" for number in range(10, 22)]
    texts = [f"please call +41 79 555 02 {number} today" for number in range(10, 70)]
    texts += [f"please call {number} today" for number in local_phones]
    texts += [f"my pager {number}" for number in local_phones] + [
        "my pager P-55501",
        "P-55501 alone",
    ]
    texts += [f"see the user{number}@example.org" for number in range(20)]
    texts += [f"see the 192.0.2.{number}" for number in range(20)] + [
        "see the X-1234567"
    ]

    assert collect_discovered_values(spark, texts) == dict.fromkeys(
        [*local_phones, "P-55501"], "phone"
    )
    assert collect_discovered_values(
        spark, texts, rules=BootstrapConfig(steps=1)
    ) == dict.fromkeys(local_phones, "phone")


def test_custom_seeds_add_pii_kind_and_duplicates_do_not_increase_confidence(spark):
    badges = [f"B{number}-XY" for number in range(100, 110)]
    texts = [f"staff badge {badge}" for badge in [*badges, "Q77/123"]]
    texts += ["write to a@example.org"] * 50 + ["write to ROOM-101"]
    seeds = create_local_dataframe(
        spark, [(badge, "badge") for badge in badges], columns(value=TEXT, kind=TEXT)
    )
    assert collect_discovered_values(spark, texts, seeds=seeds) == dict.fromkeys(
        [*badges, "Q77/123"], "badge"
    )


def test_redaction_replaces_each_outermost_span(spark):
    texts = ["é𠀋 a@192.0.2.1 or 192.0.2.7.", "+41 79 555 01 23", "nothing", None]
    documents = make_documents_df(spark, enumerate(texts))
    assert rows_of(redact(documents, find_personal_data(documents))) == list(
        enumerate(["é𠀋 <EMAIL> or <IP>.", "<PHONE>", "nothing", ""])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_format_spans(spark, []) == []
