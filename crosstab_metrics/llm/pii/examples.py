"""Annotated training sentences for the PII detector. All names, numbers and keys are synthetic.

PII values and hard negatives are embedded in the same random filler text, with and without cue
words, so the model has to learn from both format and context.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crosstab_metrics.llm.pii.base import is_card_number
from crosstab_metrics.llm.pii.features import is_iban
from crosstab_metrics.sources.scratch import checkpoint

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _ValueTemplate(NamedTuple):
    """A template for values of one PII ``kind``, or for negatives if ``kind`` is None.

    ``shapes`` lists the value formats and ``leads`` their possible prefixes, both pipe-separated.
    In a format, ``<d3>`` expands to three characters from alphabet ``d``, ``<w>`` to a word,
    ``<t>`` to a top-level domain and ``<b>`` to a byte value.
    """

    kind: str | None
    shapes: str
    leads: str


_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "u": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
}
_PHONE_PREFIXES = (
    "call |Tel. |Phone: |mobile |reach me on |Telefon |fax: |call us at |teléfono "
)
_CODE_PREFIXES = (
    "order |Invoice no. |ticket #|ref: |serial |SKU |part |tracking number |id=|patent "
)
_SECRET_PREFIXES = (
    'password=|Password: |pwd = |token = "|secret: \'|api_key=|"key": "|token='
)

_TEMPLATES = (
    _ValueTemplate(
        "email", "<w>.<w>@<w>.<t>|<w>é<d2>@<w>ü.<t>|<w> @ <w>.<t>", "|email |contact: "
    ),
    _ValueTemplate(
        "email",
        "<w> [at] <w> [dot] <t>|<w>(at)<w>.<t>|<w>.<w>[at]<w>[dot]<t>|<w> at <w> dot <t>"
        "|<w> dot <w> at <w> dot <t>|<w> AT <w> DOT <t>|<w> (at) <w> (dot) <t>",
        "|write to |mail: ",
    ),
    _ValueTemplate(
        None,
        "<w>@<w>|<w>@<d1>.<d2>.<d1>|<w> at <w>.<t>|<w> at <d1>.<d2>|<d2> @ <d1>.<d2>",
        "",
    ),
    _ValueTemplate(
        "ip", "<b>.<b>.<b>.<b>|<b>[.]<b>[.]<b>[.]<b>|<b>.<b>.<b>[.]<b>", "|host |IP: "
    ),
    _ValueTemplate(
        "ip",
        "2<x3>:<x4>:<x4>:<x3>:<x4>:<x2>:<x4>:<x4>|2<x3>:<x3>::<x4>:<x2>|fe80::<x4>:<x4>"
        "|2<x3>:<x3>:<x4>::<x4>:<x3>:<x4>",
        "|client |login from ",
    ),
    _ValueTemplate(
        None,
        "<d2>:<d2>:<d2>|<d1>:<d1>:<d1>|<b>.<b>.9<d2>.<b>|<n1><d2>.<d3>.7<d2>.<d3>",
        "",
    ),
    _ValueTemplate(
        "card",
        "4<d3>.<d4>.<d4>.<d4>|5<d3>/<d4>/<d4>/<d4>|4<d15>|37<d2> <d6> <d5>",
        "|card ",
    ),
    _ValueTemplate(
        "card",
        "4<d3> <d4> <d4> <d4>|5<d3>-<d4>-<d4>-<d4>",
        "|Visa |card <d1> |credit card: ",
    ),
    _ValueTemplate(
        None,
        "<d13>|<d16>|978-<d1>-<d3>-<d5>-<d1>|0-<d3>-<d5>-<d1>",
        "|ISBN |" + _CODE_PREFIXES,
    ),
    _ValueTemplate(
        "phone",
        "(<n1><d2>) <d3>-<d4>|<n1><d2>-<d3>-<d4>|<n1><d2>.<d3>.<d4>|+1 (<n1><d2>) <d3>-<d4>"
        "|0<n1> <d2> <d2> <d2> <d2>|0<d2> <d4> <d4>|+<n1><d1> <d3>/<d7>|(0<d2>) <d7>"
        "|1-<n1><d2>-<d3>-<d4>",
        "|||" + _PHONE_PREFIXES,
    ),
    _ValueTemplate(
        "phone",
        "<n1><d9>|<d3>-<d4>|0<d3> <d7>|<d3> <d3> <d3>|0<d2>/<d8>|0<d10>",
        _PHONE_PREFIXES,
    ),
    _ValueTemplate(
        None,
        "<n1><d9>|<d3>-<d4>|<d9>|<d3>-<d3>-<d4>|<d7>|<d4>-<d6>|0<d10>",
        _CODE_PREFIXES,
    ),
    _ValueTemplate(
        None,
        "<n1><d9>|<d7>|<d9>|<n1> <d3> <d3>|<n2>.<d3>.<d3>|<d3>.<d6>|0.<d8>",
        "|total ",
    ),
    _ValueTemplate(
        None,
        "20<d2>-0<n1>-1<d1>|2<d1>.0<n1>.19<d2>|0<n1>/1<d1>/20<d2>|19<d2>-20<d2>|19<d2> - 19<d2>"
        "|20<d2>-0<n1>-2<d1> 1<d1>:3<d1>:0<d1>|0<n1>.0<n1>.20<d2>|<d3>-<d4>",
        "|on |date: ",
    ),
    _ValueTemplate(
        None,
        "<d2> <d3> <d1> <d2> <d4> <d2>|<d1>.<d2> <d1>.<d2> <d2>.<d1>|<d1>.<d2>.<d5>",
        "",
    ),
    _ValueTemplate(
        "ssn", "1<d2>-<n2>-<d3><n1>|4<d2>-<n2>-<d3><n1>|0<n2>-0<n1>-<d3><n1>", "|SSN: "
    ),
    _ValueTemplate(
        "ssn",
        "2<d2><n2><d4>|5<d2> <n2> <d4>",
        "SSN |social security number |taxpayer no. ",
    ),
    _ValueTemplate(
        "iban",
        "DE00 <d4> <d4> <d4> <d4> <d2>|GB00<u4><d14>|ES00<d20>|FR00<d23>",
        "|IBAN ",
    ),
    _ValueTemplate(None, "AB<d2><u12>|PO<d2> <d4> <d4>|1Z<u16>", "|" + _CODE_PREFIXES),
    _ValueTemplate(
        "secret",
        "AKIA<u16>|ghp_<a36>|sk-<a32>|xoxb-<d10>-<a24>|AIza<a35>",
        "||key |token=",
    ),
    _ValueTemplate(
        "secret",
        "<x18>|<x32>|<x40>|<a12>|<a24>|<w><d3>!|<a8>#<d1>|<w><w><d1>",
        _SECRET_PREFIXES,
    ),
    _ValueTemplate(
        None,
        "<x32>|<x40>|<x64>|<x8>-<x4>-<x4>-<x4>-<x12>",
        "|commit |sha256: |checksum=|uuid ",
    ),
    _ValueTemplate(
        None,
        "<w>-<w>-<w>-20<d2>|<w>/<w>/<w>_<d2>|<w>_<w>_<w>_v<d1>|<w>.<t>/<w>/<a11>",
        "",
    ),
    _ValueTemplate(
        None, "required|changed|********|${<w>}|<w>.<w>()|<w><w>", _SECRET_PREFIXES
    ),
)

# Some sentences are space-separated lists of values, which makes digit boundaries ambiguous.
_LIST_FRACTION = 0.08
_LIST_TEMPLATES = (
    _ValueTemplate("card", "4<d15>|5<d3> <d4> <d4> <d4>|4<d3>-<d4>-<d4>-<d4>", ""),
    _ValueTemplate(
        "phone", "+1 (<n1><d2>) <d3>-<d4>|(<n1><d2>) <d3>-<d4>|<n1><d2>-<d3>-<d4>", ""
    ),
    _ValueTemplate("ip", "<b>.<b>.<b>.<b>", ""),
    _ValueTemplate(None, "0<n1>/2<d1>|12/<d2>|<d3>", ""),
)


def generate_synthetic_examples(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` sentences as ``text``, annotated with their PII ``spans``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(_generate_example(Random(seed)) for seed in batch["id"].to_pylist())
            )
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            )

    # Without a checkpoint, this would run alongside the downstream Python step and double the
    # number of Python workers.
    return checkpoint(spark.range(count).mapInArrow(generate_batches, ANNOTATED_SCHEMA))


def _generate_example(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    is_list = rng.random() < _LIST_FRACTION
    for template in rng.choices(
        _LIST_TEMPLATES if is_list else _TEMPLATES, k=rng.randint(1, 2) + is_list
    ):
        if not (is_list and text):
            filler = "<w> " * rng.randint(bool(text), 6)
            text += _fill_template(
                filler + _choose_alternative(template.leads, rng), rng
            )
        value = _with_checksum(
            template.kind,
            _fill_template(_choose_alternative(template.shapes, rng), rng),
        )
        if template.kind:
            spans.append((template.kind, len(text), len(text) + len(value)))
        quote = text[-1] if text.endswith(('"', "'")) else ""
        text += (
            value + quote + _choose_alternative(" " if is_list else " | |. |, |; ", rng)
        )
    return (text + _fill_template("<w> " * rng.randint(0, 5), rng)).rstrip(), spans


def _choose_alternative(alternatives: str, rng: Random) -> str:
    return rng.choice(alternatives.split("|"))


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] == "w":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        if placeholder[1] == "t":
            return _choose_alternative("com|org|net|edu|de|fr|es|io", rng)
        if placeholder[1] == "b":
            return str(rng.randrange(256))
        return "".join(rng.choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2])))

    return re.sub(r"<([a-z])(\d*)>", expand_placeholder, template)


def _with_checksum(kind: str | None, value: str) -> str:
    if kind == "card":
        return next(
            filter(is_card_number, (value[:-1] + digit for digit in string.digits))
        )
    if kind == "iban":
        return next(
            filter(is_iban, (f"{value[:2]}{n:02d}{value[4:]}" for n in range(2, 99)))
        )
    return value
