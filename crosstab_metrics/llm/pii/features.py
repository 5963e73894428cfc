"""Extract numeric format and context features from PII candidates for the boosted tree model."""

from __future__ import annotations

import ipaddress
import re
from itertools import pairwise

from crosstab_metrics.llm.pii.base import (
    KINDS,
    Span,
    extract_digits,
    has_byte_parts,
    is_card_number,
)

# Cue words for each PII kind, followed by cue words for non-PII numbers and codes.
_CUES = {
    "email": "email mail contact write reach correo courriel",
    "ip": "ip ipv host client server address login connection",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax dial reach telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "password passwd passphrase pass pwd secret token key bearer api auth",
}
_OTHER_CUES = (
    "order invoice ticket ref reference serial sku part item isbn tracking version release build "
    "commit sha md checksum hash uuid id total price population date time page section patent"
)
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_OTHER_CUE_WORDS = frozenset(_OTHER_CUES.split())

_CONTEXT_WINDOW_CHARS = 48
_NO_CUE_DISTANCE = 99

_LETTERS = re.compile(r"[^\W\d_]+")
_GROUPS = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/.])[01]\d\1[0-3]\d|[0-3]?\d([-/.])[0-3]?\d\2(?:19|20)\d\d"
)
_YEARS = re.compile(r"(?:(?:1[5-9]|20)\d\d\D*)+")
_TLD_SUFFIX = re.compile(r"(?i)\W(?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk)$")
_MARKED_AT = re.compile(r"(?i)@|[\[({]at[\])}]")
_KEY_PREFIX = re.compile(r"AKIA|AIza|gh[pousr]_|[sp]k[-_]|xox[abp]-")
_PHONE_FORMAT = re.compile(
    r"\(?(?:0|\+[2-9]).*|(?:\+?1[ .-])?\(?[2-9]\d\d\)?[ .-]?\d{3}[ .-]\d{4}"
)
_NUMBER_CONTINUATION = re.compile(r"[ .,:/()-]{0,3}[0-9]")


def extract_features(line: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span in ``line``, in a fixed order."""
    left_context = line[max(0, span.start - _CONTEXT_WINDOW_CHARS) : span.start]
    right_context = line[span.end : span.end + _CONTEXT_WINDOW_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span.kind, line[span.start : span.end]),
        *_context_features(span.kind, left_context, right_context),
    ]


def is_iban(text: str) -> bool:
    """Return whether ``text`` passes the IBAN mod-97 checksum."""
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _format_features(kind: str, value: str) -> list[float]:
    group_lengths = [len(group) for group in _GROUPS.findall(value)] or [0]
    char_classes = [_char_class(char) for char in value]
    return [
        _FORMAT_VALIDATORS[kind](value),
        len(value),
        len(extract_digits(value)),
        *(char_classes.count(_char_class(char)) / len(value) for char in "0aA"),
        sum(char in "0123456789abcdefABCDEF" for char in value) / len(value),
        len(set(value)) / len(value),
        sum(a != b for a, b in pairwise(char_classes)) / len(value),
        *(value.count(char) for char in " -./:([_"),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(value.startswith(char) for char in "+(0"),
        "dot" in value.lower(),
        bool(_MARKED_AT.search(value)),
        bool(_DATE.search(value)),
        bool(_YEARS.fullmatch(value)),
    ]


def _context_features(kind: str, left_context: str, right_context: str) -> list[float]:
    left_words = _LETTERS.findall(left_context.lower())[::-1]
    right_words = _LETTERS.findall(right_context.lower())

    def cue_distance(words: list[str], cues: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(words) if word in cues), _NO_CUE_DISTANCE
        )

    kind_dist = cue_distance(left_words, _CUE_WORDS[kind])
    other_dist = cue_distance(left_words, _OTHER_CUE_WORDS)
    return [
        kind_dist,
        other_dist,
        kind_dist < other_dist,
        cue_distance(right_words, _CUE_WORDS[kind]),
        _char_class(left_context[-1:]),
        _char_class(right_context[:1]),
        left_context[-1:].isalnum() or right_context[:1].isalnum(),
        bool(_NUMBER_CONTINUATION.match(left_context[::-1])),
        bool(_NUMBER_CONTINUATION.match(right_context)),
        left_context.rstrip(" \"'").endswith(("=", ":")),
    ]


def _char_class(char: str) -> int:
    """Classify a character: 0 empty or whitespace, 1 symbol, 2 digit, 3 letter, 4 uppercase."""
    if char.isalnum():
        return 2 if char.isdigit() else 3 + char.isupper()
    return int(bool(char.strip()))


def _is_ip_address(value: str) -> bool:
    if ":" not in value:
        return has_byte_parts(re.sub(r"[\[\]()]", "", value))
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_ssn(value: str) -> bool:
    return bool(
        re.fullmatch(r"(?!000|666|9)\d{3}([ -]?)(?!00)\d\d\1(?!0000)\d{4}", value)
    )


_FORMAT_VALIDATORS = {
    "email": lambda value: bool(_TLD_SUFFIX.search(value)),
    "ip": _is_ip_address,
    "card": is_card_number,
    "phone": lambda value: bool(_PHONE_FORMAT.fullmatch(value)),
    "ssn": _is_ssn,
    "iban": is_iban,
    "secret": lambda value: bool(_KEY_PREFIX.match(value)),
}
