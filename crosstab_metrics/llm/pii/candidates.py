"""High-recall generation of candidate PII spans. Candidates may overlap."""

from __future__ import annotations

import re
from collections.abc import Iterator

from crosstab_metrics.llm.pii.base import Span

_PREFILTER_PATTERN = re.compile(r"[0-9@=:\[({]|dot|DOT|AKIA")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_SECRET_NAME = r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|key)"

# The candidate is the capture group if present, otherwise the full match. All quantifiers are bounded.
_PATTERNS = (
    ("email", r"(?<![\w.%+-])[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}"),
    (
        "email",
        rf"(?i)(?<![\w%+-])[\w%+-]{{1,64}}(?:{_DOT}[\w%+-]{{1,64}}){{0,3}}"
        rf"{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}",
    ),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"),
    (
        "ip",
        r"(?i)(?<![\w:])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}(?![\w:])",
    ),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    (
        "secret",
        r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]{0,255}[0-9]|AKIA)[\w+/-]{16,256}(?![\w+/-])",
    ),
    (
        "secret",
        rf"(?i){_SECRET_NAME}[\"']? ?[:=] ?[\"']?([^\s\"',;]{{5,255}}[^\s\"',;.])",
    ),
)
_COMPILED_PATTERNS = [(kind, re.compile(pattern)) for kind, pattern in _PATTERNS]

# A sequence of digit groups is a candidate for every kind that allows its total digit count.
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_DIGIT_GROUP = re.compile(r"\(\+?([0-9]+)\)|\+?([0-9]+)")
_GROUP_SEPARATORS = ("", " ", ".", "-", "/", " - ", " / ")
_MAX_DIGIT_GROUPS = 7


def iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and text of each line that may contain PII. Spans never cross a newline."""
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def find_candidates(line: str) -> list[Span]:
    """Return the deduplicated candidate spans in a line."""
    pattern_spans = (
        Span(kind, *match.span(pattern.groups))
        for kind, pattern in _COMPILED_PATTERNS
        for match in pattern.finditer(line)
    )
    return list(dict.fromkeys([*pattern_spans, *_find_numeric_candidates(line)]))


def _find_numeric_candidates(line: str) -> Iterator[Span]:
    window: list[re.Match] = []
    for group in _DIGIT_GROUP.finditer(line):
        is_adjacent = (
            window and line[window[-1].end() : group.start()] in _GROUP_SEPARATORS
        )
        window = [*window[1 - _MAX_DIGIT_GROUPS :], group] if is_adjacent else [group]
        num_digits = 0
        for start_group in reversed(window):
            num_digits += len(start_group[start_group.lastindex])
            for kind, allowed_counts in _DIGIT_COUNTS.items():
                if num_digits in allowed_counts:
                    yield Span(kind, start_group.start(), group.end())
