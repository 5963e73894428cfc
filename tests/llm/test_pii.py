"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosstab_metrics.llm.pii.base import BASE_KINDS
from crosstab_metrics.llm.pii.boosting import (
    BoostedTrees,
    Calibration,
    threshold_for_precision,
)
from crosstab_metrics.llm.pii.detector import (
    find_personal_data,
    redact_personal_data,
    train_detector,
)
from crosstab_metrics.llm.pii.examples import (
    ANNOTATED_SCHEMA,
    generate_synthetic_examples,
)
from crosstab_metrics.llm.queries import personal_data
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents_df,
    make_edge_case_documents_df,
    read_sample_table,
)


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def plain_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def luhn_checksum(value: str) -> int:
        weighted = (
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(map(int, "".join(weighted))) % 10

    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda v: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda v: max(map(int, v.split(".")))
        <= 255,
        r"[0-9]([ -]?[0-9])+": lambda v: 13 <= len(extract_digits(v)) <= 19
        and luhn_checksum(v) == 0,
        r"\+[0-9][ ().0-9-]+[0-9]": lambda v: 9 <= len(extract_digits(v)) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_findings_match_reference_patterns(detector):
    fragments = [
        *"a@.. -+()\n😀٣",
        "a@b.c",
        "1.",
        "0255.",
        "256",
        "4111",
        "1111 ",
        "+49",
        "7",
        "00",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(rng.sample(fragments, 6), k=30)) for _ in range(1500)]
    actual = [
        [finding[:3] for finding in findings if finding.base]
        for findings in detector.find(texts)
    ]
    assert actual == list(map(plain_matches, texts))
    assert {span[0] for spans in actual for span in spans} == set(BASE_KINDS)


def test_model_redacts_pii_missed_by_base_patterns(spark, detector):
    cases = {
        "Write to jane [at] example [dot] org today.": "Write to [EMAIL] today.",
        "You can call (212) 555-0147 after six.": "You can call [PHONE] after six.",
        "Phone: 2125550147, order 2125550147": "Phone: [PHONE], order 2125550147",
        "Paid by card 2 4111 1111 1111 1111 twice": "Paid by card 2 [CARD] twice",
        "so +1 (212) 555-0147 4111111111111111 then": "so [PHONE] [CARD] then",
        "4111 1111 1111 1111 12/25": "[CARD] 12/25",
        "Her SSN is 219-09-9999.": "Her SSN is [SSN].",
        "Pay into DE89 3704 0044 0532 0130 00 now": "Pay into [IBAN] now",
        "from 2001:db8::8a2e:7334 and 192[.]0[.]2[.]44": "from [IP] and [IP]",
        'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
        "😀 a@example.com\n4111111111111111@example.com": "😀 [EMAIL]\n[EMAIL]",
        f"{LONG_TEXT} +1 (212) 555-0147": f"{LONG_TEXT} [PHONE]",
    }
    redacted_df = redact_personal_data(make_documents_df(spark, cases), detector)
    assert [text for _, text, *_ in sorted(collect_rows(redacted_df))] == list(
        cases.values()
    )


def test_no_false_positives_on_text_resembling_pii(detector):
    texts = [
        "It opened on 2016-03-04 12:30:00 and closed on 31.12.2019.",
        "From 1914-1918 the population fell to 12 345 678.",
        "See commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b of left-pad@latest.",
        "ISBN 978-3-16-148410-0, pages 117-1203, pi is 3.14159265.",
        "Licensed under the Apache License, Version 2.0. Read more at example.com.",
        "A password: required. We met at noon. Then we left.",
    ]
    assert detector.find(texts) == [[]] * len(texts)


def test_precision_and_recall_on_held_out_examples(spark, detector):
    texts, spans = zip(*collect_rows(generate_synthetic_examples(spark, 7_500))[6_000:])
    expected = {
        (i, *span.values()) for i, doc_spans in enumerate(spans) for span in doc_spans
    }
    predicted = {
        (i, *f[:3]) for i, findings in enumerate(detector.find(texts)) for f in findings
    }
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.93 * len(predicted)


def test_calibrated_trees_recover_feature_interaction_probabilities():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 50, (12_000, 3)).astype(float)
    true_probs = np.where((features[:, 0] > 15) != (features[:, 1] > 31), 0.9, 0.1)
    labels = rng.random(len(features)) < true_probs
    margins = BoostedTrees.fit(
        features[:8000], labels[:8000], trees=3, depth=2
    ).margins(features[8000:])
    predicted_probs = Calibration.fit(margins, labels[8000:]).chances(margins)
    assert np.abs(predicted_probs - true_probs[8000:]).mean() < 0.05
    assert threshold_for_precision(predicted_probs, labels[8000:], 0.8) == 0.5
    assert threshold_for_precision(predicted_probs, labels[8000:], 0.99) == np.inf


@pytest.mark.parametrize("unit", ["a", "1", "0.", "a@", "+1", "a dot ", ":"])
def test_detector_does_not_hang_on_long_repetitive_input(detector, unit):
    (findings,) = detector.find([unit * (40_000 // len(unit)) + " = x@example.com"])
    assert [finding.kind for finding in findings if finding.kind == "email"] == [
        "email"
    ]


def test_sample_corpus_matches_reference(spark, data_root):
    def format_spans(spans) -> str:
        sorted_spans = sorted(
            spans, key=lambda span: (BASE_KINDS.index(span[0]), span[1])
        )
        return ",".join(":".join(map(str, span)) for span in sorted_spans)

    documents = read_sample_table(data_root, "documents")
    expected = []
    for doc_id, text in zip(documents.doc_id, documents.text):
        base_spans = plain_matches(text)
        # The base pattern misses adjacent card numbers, so the model must detect them.
        card_spans = [
            ("card", *match.span()) for match in re.finditer(r"\b4\d{15}\b", text)
        ]
        counts = (sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS)
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (doc_id, *counts, digest, format_spans({*base_spans, *card_spans}))
        )
    without_secrets = F.regexp_replace("spans", r",?secret:\d+:\d+", "")
    actual_df = personal_data(spark, f"{data_root}/sf0.01").withColumn(
        "spans", without_secrets
    )
    assert_rows_equal(actual_df, expected)


def test_preserves_columns_of_edge_case_rows(spark, detector):
    input_df = make_edge_case_documents_df(spark).withColumn("pii", F.lit("mine"))
    assert_rows_equal(redact_personal_data(input_df, detector), input_df)
    assert_rows_equal(
        find_personal_data(input_df, detector),
        [(*row[:-1], []) for row in collect_rows(input_df)],
    )


def test_handles_no_training_examples_and_empty_input(spark, detector):
    untrained_detector = train_detector(
        make_df(spark, [(None, None)], ANNOTATED_SCHEMA), trees=2
    )
    assert untrained_detector.find(["a@example.com, (212) 555-0147"]) == [
        [("email", 0, 13, 1.0, True)]
    ]
    assert find_personal_data(make_documents_df(spark, []), detector).collect() == []
