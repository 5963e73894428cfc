from __future__ import annotations

from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from crosstab_metrics.llm.cross_entropy import cross_entropy_difference
from crosstab_metrics.llm.queries import target_likeness
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_token_ids,
    make_edge_case_documents_df,
    generate_text,
    read_sample_table,
)

VOCABULARY, PRIOR = 50_257 + 1, 50.0


def reference_cross_entropy(doc_ids, texts, target_flags, order: int) -> list[tuple]:
    def extract_ngrams(tokens: list[int]) -> list[list[tuple]]:
        padded = ["end"] * order + tokens + ["end"]
        end_offsets = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)]
            for end in end_offsets
        ]

    def count_ngrams(documents) -> Counter:
        all_ngrams = [
            ngram
            for document in documents
            for token_ngrams in document
            for ngram in token_ngrams
        ]
        return Counter(all_ngrams) + Counter(
            (*ngram[:-1], "any") for ngram in all_ngrams
        )

    def compute_loss(
        document, model_counts: Counter, held_out_counts: Counter, scale: float
    ) -> float:
        total_loss = 0.0
        for token_ngrams in document:
            prob = 1 / VOCABULARY
            for ngram in token_ngrams:
                ngram_count, context_count = (
                    scale * (model_counts[k] - held_out_counts[k])
                    for k in (ngram, (*ngram[:-1], "any"))
                )
                prob = (ngram_count + PRIOR * prob) / (context_count + PRIOR)
            total_loss -= log2(prob)
        return total_loss / len(document)

    documents = list(map(extract_ngrams, reference_token_ids(texts)))
    target_counts = count_ngrams(
        d for d, in_target in zip(documents, target_flags) if in_target
    )
    background_counts = count_ngrams(documents)
    rows = []
    for doc_id, document, in_target in zip(doc_ids, documents, target_flags):
        doc_counts = count_ngrams([document])
        target_loss = compute_loss(
            document, target_counts, doc_counts if in_target else Counter(), 1
        )
        background_loss = compute_loss(
            document,
            background_counts,
            doc_counts,
            target_counts[("any",)] / background_counts[("any",)],
        )
        rows.append(
            (
                doc_id,
                len(document),
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
    return rows


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 4096), (3, 4096), (4, 4096), (3, 3)]
)
def test_sharded_scoring_matches_reference(spark, order, fan_out, monkeypatch):
    monkeypatch.setattr("crosstab_metrics.llm.tasks.SLICE_BYTES", 400)
    monkeypatch.setattr("crosstab_metrics.llm.cross_entropy._TOKENS_PER_BLOCK", 250)
    monkeypatch.setattr("crosstab_metrics.llm.cross_entropy._TOKENS_AT_ONCE", 100)
    texts = [generate_text(seed, seed, vocabulary=12) for seed in range(40)]
    documents_df = make_documents_df(spark, texts).repartition(3)
    in_target = F.col("doc_id") % 3 == 0
    result_df = cross_entropy_difference(
        documents_df, in_target, order=order, fan_out=fan_out
    )
    assert_rows_equal(
        result_df,
        reference_cross_entropy(
            range(40), texts, [n % 3 == 0 for n in range(40)], order
        ),
    )


def test_scores_all_edge_case_rows(spark):
    doc_ids, texts, languages, *_ = zip(*EDGE_CASE_ROWS)
    result_df = cross_entropy_difference(
        make_edge_case_documents_df(spark), F.col("lang") != "fr", order=2
    )
    target_flags = [language in ("en", "de") for language in languages]
    assert_rows_equal(
        result_df, reference_cross_entropy(doc_ids, texts, target_flags, 2)
    )


def test_high_quality_documents_score_below_low_quality_documents(spark, data_root):
    scores = target_likeness(spark, f"{data_root}/sf0.01").toPandas()
    labelled = scores.merge(read_sample_table(data_root, "labels"))
    high_quality, low_quality = (
        labelled.score[labelled.quality == label].to_numpy() for label in (1, 0)
    )
    assert len(scores) == 1000 and (high_quality[:, None] < low_quality).mean() > 0.9


def test_handles_empty_target_and_empty_input(spark):
    result_df = cross_entropy_difference(
        make_documents_df(spark, ["a b", "c"]), F.lit(None).cast("boolean")
    )
    assert_rows_equal(result_df.select("score"), [(0,), (0,)])
    assert (
        cross_entropy_difference(make_documents_df(spark, []), F.lit(True)).collect()
        == []
    )
