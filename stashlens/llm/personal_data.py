"""Detect and mask personally identifiable information (PII).

For each PII type, a regular expression finds candidate spans, a validator (a checksum where the
type has one) confirms them, and context words raise or lower the score. Types with a distinctive
format have a base score high enough to be reported in any context. Formats that also match ordinary
numbers require a context word. Every pattern runs in linear time, even on long runs of digits or
letters.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stashlens.llm.columns import apply_arrow_udf, text_bytes

MIN_SCORE = 0.5

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2
# Context words suggesting that a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release serial sku tracking version".split()
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
_IP_CONTEXT_WORDS = "address client host ip login"
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the ISO 7064 checksum of an IBAN without spaces."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(found: str) -> str:
    return "".join(filter(str.isdigit, found))


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return 13 <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _is_iban(found: str) -> bool:
    return 15 <= len(iban := found.replace(" ", "")) <= 34 and passes_mod97(iban)


def _is_ipv6(found: str) -> bool:
    try:
        return ipaddress.IPv6Address(found).is_global
    except ValueError:
        return False


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _find_match_spans(pattern: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text))


def _find_email_spans(domain: re.Pattern, text: str) -> Iterator[tuple[int, int]]:
    """Extend each ``@domain`` leftwards; searching from the left is quadratic on long words."""
    search_start = prev_end = 0
    for at_index, end in _find_match_spans(domain, text):
        lower_bound = max(search_start, prev_end)
        start = lower_bound + len(
            text[lower_bound:at_index].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = at_index + 1
        if start < at_index:
            prev_end = end
            yield start, end


@dataclass(frozen=True)
class Recognizer:
    """Detects one PII type. Texts with none of the characters in ``needs`` are skipped."""

    kind: str
    pattern: re.Pattern
    confirms: Callable[[str], bool]
    score: float
    support_words: str
    needs: str = string.digits
    propose: Callable[[re.Pattern, str], Iterator[tuple[int, int]]] = _find_match_spans

    def spans(self, text: str) -> Iterator[Span]:
        """Yield leftmost non-overlapping matches. A match that fails validation is not retried."""
        if any(map(text.__contains__, self.needs)):
            for start, end in self.propose(self.pattern, text):
                if self.confirms(text[start:end]):
                    yield Span(self.kind, start, end, self._score_at(text, start, end))

    def _score_at(self, text: str, start: int, end: int) -> float:
        left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
        words = set(
            _LETTERS_PATTERN.findall(
                f"{left_context} {text[end : end + _CONTEXT_CHARS]}".lower()
            )
        )
        boost = _CONTEXT_BOOST * bool(words.intersection(self.support_words.split()))
        return round(
            min(
                self.score
                + boost
                - _CONTEXT_PENALTY * bool(words & _NEGATIVE_CONTEXT_WORDS),
                1.0,
            ),
            2,
        )


RECOGNIZERS = (
    Recognizer(
        "email",
        re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        confirms=bool,
        score=0.9,
        support_words="contact correo courriel email mail mailto write",
        needs="@",
        propose=_find_email_spans,
    ),
    Recognizer(
        "ip",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        confirms=_is_ip,
        score=0.7,
        support_words=_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        confirms=_is_card,
        score=0.8,
        support_words="amex card carte credit cvv debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        confirms=_is_phone,
        score=0.75,
        support_words=_PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        re.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
        ),
        confirms=_is_iban,
        score=0.85,
        support_words="account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        re.compile(r"[23](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        confirms=_is_ipv6,
        score=0.7,
        support_words=_IP_CONTEXT_WORDS,
        needs=":",
    ),
    Recognizer(
        "ssn",
        re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        confirms=_is_ssn,
        score=0.3,
        support_words="security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        re.compile(r"[+(0-9][ ().0-9-]*[0-9]|[(][ ().-]*"),
        confirms=lambda found: not found.startswith("+")
        and 10 <= len(_extract_digits(found)) <= 11,
        score=0.25,
        support_words=_PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a text, in ``RECOGNIZERS`` order and then by start offset."""
    return [
        span
        for recognizer in RECOGNIZERS
        for span in recognizer.spans(text)
        if span.score >= min_score
    ]


def masked(text: str, min_score: float = MIN_SCORE) -> str:
    """Replace each PII span with ``<KIND>``. Overlapping spans merge and use the first's kind."""
    parts, cursor = [], 0
    for span in sorted(
        find_spans(text, min_score), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end``, ``score``) and ``masked_text``.

    Spans of different kinds may overlap. Null or empty text yields no spans and an empty masked
    text. No shuffle is required, and a column that the caller drops is not computed.
    """

    def make_text_fn(func: Callable) -> Callable:
        return lambda data: func(data.decode(errors="replace"), min_score)

    return docs.withColumns(
        {
            "spans": apply_arrow_udf(
                partial(make_text_fn, find_spans), _SPANS_TYPE, text_bytes()
            ),
            "masked_text": apply_arrow_udf(
                partial(make_text_fn, masked), "string", text_bytes()
            ),
        }
    )
