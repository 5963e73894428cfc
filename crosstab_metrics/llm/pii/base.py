"""The PII span type and strict rule-based patterns that need no model scoring."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")


class Span(NamedTuple):
    """A PII span covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return "".join(char for char in text if "0" <= char <= "9")


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def has_byte_parts(text: str) -> bool:
    """Return whether every dot-separated octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


# On a failed match, (*SKIP) resumes after the leading run, since any later start within it would
# also fail. This keeps the search linear on very long runs.
_RULES = (
    (
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    ("ip", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), has_byte_parts),
    ("card", regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), is_card_number),
    (
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 9 <= len(extract_digits(s)) <= 15,
    ),
)


def find_base_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation."""
    for kind, pattern, is_valid in _RULES:
        for match in pattern.finditer(line):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
