"""PII detection with regex patterns and validation checks. All searches run in linear time."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


class Span(NamedTuple):
    """A text span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of :data:`KINDS`."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return _NON_DIGIT_PATTERN.sub("", text)


def passes_luhn(number: str) -> bool:
    """Return whether the number has a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(number)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, sorted by position.

    IP octets must not exceed 255, card numbers need 14 to 19 digits and a valid Luhn checksum, and
    international phone numbers need 10 to 15 digits. Substrings of invalid matches are not retried.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, lambda found: 10 <= len(extract_digits(found)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans)


def _find_emails(text: str) -> Iterator[Span]:
    """Match the domain, then scan backward, since a forward search is slow on long letter runs."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    number = extract_digits(found)
    return 14 <= len(number) <= 19 and passes_luhn(number)
