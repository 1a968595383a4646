"""Test PII detection against reference regexes and examples. All personal data is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stashlens.llm.personal_data import find_spans, masked, with_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import rows_of


def extract_digits(found: str) -> list[int]:
    return [int(char) for char in found if char.isdigit()]


def is_card(found: str) -> bool:
    values = [
        d * (1 + index % 2) for index, d in enumerate(reversed(extract_digits(found)))
    ]
    return 13 <= len(values) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@.-_+ ()é😀0٣",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "+1 555 0100",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_common_pii_types_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_PII_RULES
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay 4111-1111-1111-1111.", "pay <CARD>."),
        ("pay 4111-1111-1111-1112.", "pay 4111-1111-1111-1112."),
        ("to GB82 WEST 1234 5698 7654 32 now", "to <IBAN> now"),
        ("to GB83WEST12345698765433 now", "to GB83WEST12345698765433 now"),
        ("SSN 123-45-6789", "SSN <SSN>"),
        ("part 123-45-6789", "part 123-45-6789"),
        ("call (202) 555-0142", "call <LOCAL_PHONE>"),
        ("row 2025550142", "row 2025550142"),
        ("from 2a00:1:2::3 at 12:30:45", "from <IPV6> at 12:30:45"),
        ("😀 ann@10.0.0.1 x", "😀 <EMAIL> x"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert masked(text) == expected


def test_context_words_adjust_score_without_dropping_strong_matches():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "see", "client")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "(", "+", "+1 ", "@", "a@", "2:", "- "]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_spans("1 +1 : x@example.com x" + unit * 100_000)
    assert time.process_time() - start_time < 3


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "😀 mail a@example.com")] * 2]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    span = {"kind": "email", "start": 7, "end": 20, "score": 1.0}
    assert rows_of(with_personal_data(docs).select("spans", "masked_text")) == [
        *(([], text or "") for text in EDGE_CASE_TEXTS),
        *[([span], "😀 mail <EMAIL>")] * 2,
    ]
    assert with_personal_data(docs.limit(0)).isEmpty()
