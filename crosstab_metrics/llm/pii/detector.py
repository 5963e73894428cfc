"""Train a PII detector and apply it to documents."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.llm.pii.base import KINDS, Span, find_base_spans
from crosstab_metrics.llm.pii.boosting import (
    BoostedTrees,
    Calibration,
    threshold_for_precision,
)
from crosstab_metrics.llm.pii.candidates import find_candidates, iter_candidate_lines
from crosstab_metrics.llm.pii.features import extract_features
from crosstab_metrics.llm.tasks import sanitized_text, with_text_columns

_FINDINGS_SCHEMA = "pii array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
_LABELLED_SCHEMA = (
    "kind string, features array<double>, label boolean, held_out boolean, chance long"
)
_CANDIDATE_BATCH_SIZE = 4096


class Finding(NamedTuple):
    """A detected PII span and its probability. ``base`` pattern matches have a score of 1."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Detector:
    """A boosted tree model with probability calibration and a score threshold per PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    def find(self, texts: list[str]) -> list[list[Finding]]:
        """Return the findings for each text, sorted by kind (in ``KINDS`` order), then by start."""
        lines = [
            (text_idx, *line)
            for text_idx, text in enumerate(texts)
            for line in iter_candidate_lines(text)
        ]
        findings_by_text: list[list[Finding]] = [[] for _ in texts]

        def add_finding(
            text_idx: int, offset: int, span: Span, score: float, base: bool
        ) -> None:
            start = offset + span.start
            end = offset + span.end
            findings_by_text[text_idx].append(
                Finding(span.kind, start, end, score, base)
            )

        for text_idx, offset, line in lines:
            for span in find_base_spans(line):
                add_finding(text_idx, offset, span, 1.0, base=True)
        candidates = (
            (*location, line, span)
            for *location, line in lines
            for span in find_candidates(line)
        )
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_features(line, span) for *_, line, span in batch], float
            )
            scores = self.calibration.chances(self.trees.margins(features))
            for (text_idx, offset, _, span), score in zip(batch, scores.tolist()):
                if score >= self.thresholds[span.kind]:
                    add_finding(text_idx, offset, span, score, base=False)
        return [_resolve_overlaps(findings) for findings in findings_by_text]


def train_detector(
    annotated_df: DataFrame,
    *,
    precision: float = 0.95,
    max_candidates: int = 50_000,
    trees: int = 60,
    depth: int = 5,
) -> Detector:
    """Train a detector on rows with ``text`` and annotated PII ``spans`` (kind, start, end).

    A candidate is labelled positive if it exactly matches a span. At most ``max_candidates`` are
    sampled by hash. Candidates from a quarter of the texts are held out to calibrate the scores and
    tune each kind's threshold to the target ``precision``. A kind that cannot reach the target, or
    has no examples, falls back to the base patterns. Null spans and other columns are ignored.
    """
    labelled_df = annotated_df.select(sanitized_text(), "spans").mapInArrow(
        _label_candidates, _LABELLED_SCHEMA
    )
    sample = labelled_df.orderBy("chance").limit(max_candidates).toArrow()
    num_features = len(extract_features(" ", Span(KINDS[0], 0, 1)))
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    labels, held_out = (np.array(sample[name], bool) for name in ("label", "held_out"))

    model = BoostedTrees.fit(features[~held_out], labels[~held_out], trees, depth)
    margins, labels = model.margins(features[held_out]), labels[held_out]
    calibration = Calibration.fit(margins, labels)
    scores = calibration.chances(margins)
    kinds = np.array(sample["kind"])[held_out]
    thresholds = {
        kind: threshold_for_precision(
            scores[kinds == kind], labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return Detector(model, calibration, thresholds)


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``pii`` column: an array of ``Finding`` structs for each row's full text.

    All base matches are included. Overlapping candidates are resolved by highest score, then
    longest span, then earliest start. A candidate fully covered by base matches is redundant and
    is dropped.

    Null or empty text has no findings. An existing ``pii`` column is replaced; all rows and other
    columns are preserved.
    """
    return with_text_columns(
        documents, _FINDINGS_SCHEMA, lambda texts: [detector.find(texts.to_pylist())]
    )


def redact_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each finding in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping findings share one tag. Texts without findings, including nulls, are unchanged.
    All rows and other columns are preserved.
    """

    def redact(texts: pa.Array) -> list[list[str | None]]:
        texts = texts.to_pylist()
        results = detector.find(texts)
        return [
            [
                _redact_text(text, findings) if findings else None
                for text, findings in zip(texts, results)
            ]
        ]

    wrapped_df = documents.select("text", F.struct("*").alias("row"))
    redacted_df = with_text_columns(wrapped_df, "redacted string", redact)
    row = F.col("row").withField("text", F.coalesce("redacted", "text"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_text(text: str, spans: Iterable[dict | None]) -> Iterator[dict]:
        ground_truth = {
            (span["kind"], span["start"], span["end"]) for span in spans if span
        }
        text_hash = zlib.crc32(text.encode())
        for offset, line in iter_candidate_lines(text):
            for span in find_candidates(line):
                absolute_span = (span.kind, offset + span.start, offset + span.end)
                yield {
                    "kind": span.kind,
                    "features": np.array(extract_features(line, span), float),
                    "label": absolute_span in ground_truth,
                    "held_out": text_hash % 4 == 0,
                    "chance": zlib.crc32(repr(absolute_span).encode(), text_hash) << 31
                    | text_hash >> 1,
                }

    rows = (row for batch in batches for row in batch.to_pylist())
    candidates = (
        candidate
        for row in rows
        for candidate in label_text(row["text"], row["spans"] or [])
    )
    while candidate_batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(candidate_batch)


def _resolve_overlaps(findings: list[Finding]) -> list[Finding]:
    selected = [finding for finding in findings if finding.base]
    base_positions = {
        pos for finding in selected for pos in range(finding.start, finding.end)
    }
    covered_positions: set[int] = set()
    candidates = (finding for finding in findings if not finding.base)
    for finding in sorted(
        candidates, key=lambda f: (-f.score, f.start - f.end, f.start)
    ):
        positions = range(finding.start, finding.end)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            if not base_positions.issuperset(positions):
                selected.append(finding)
    return sorted(
        selected, key=lambda finding: (KINDS.index(finding.kind), finding.start)
    )


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]
