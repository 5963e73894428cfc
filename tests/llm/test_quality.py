from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb
from random import Random
from unicodedata import category

import numpy as np
import pandas as pd

from crosstab_metrics.llm.quality import evaluate_quality, text_counts
from crosstab_metrics.llm.queries import quality_verdicts
from crosstab_metrics.llm.risk_control import (
    GRID_STEPS,
    RiskGuarantee,
    choose_cutoffs,
    with_critical_counts,
)
from tests.helpers import assert_rows_equal, evaluate, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    read_sample_table,
    split_on_whitespace,
)

LABELS_SCHEMA = "doc_id long, quality int"


def counted_one_by_one(text: str) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_capitals": sum(category(char) == "Lu" for char in text),
        "n_lines": len(lines),
    }


def test_text_counts_match_reference(spark):
    rng, fragments = Random(1), [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r",
        "É#",
        "😀",
        "\xa0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(400)]
    texts += [
        "a a a",
        "a a a a",
        "same " * 50_000,
        *(row[1] or "" for row in EDGE_CASE_ROWS),
    ]
    assert evaluate(spark, text_counts, texts) == list(map(counted_one_by_one, texts))


def test_critical_counts_match_exact_binomial_distribution(spark):
    def exact_critical_count(n: int) -> int:
        pmf = (Fraction(comb(n, k) * 9 ** (n - k), 10**n) for k in range(n // 10 + 1))
        return sum(cdf <= Fraction(1, 300) for cdf in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 54, 55, 100, 777, 6000]
    actual_df = with_critical_counts(
        make_df(spark, zip(sample_sizes), "n long"), "n", 0.1, 1 / 300
    )
    assert_rows_equal(actual_df, [(n, exact_critical_count(n)) for n in sample_sizes])
    assert (exact_critical_count(54), exact_critical_count(55)) == (-1, 0)


def test_true_risk_is_within_guarantee_in_every_stratum(spark):
    # Good rows are uniformly distributed, so each cutoff's true risk is known. Bad rows favour lower cutoffs.
    rng = np.random.default_rng(2)
    is_good = np.arange(80_000) < 40_000
    ratios = {rule: rng.uniform(np.where(is_good, 0, 0.5), 1) for rule in ("a", "b")}
    labelled = pd.DataFrame(
        {"stratum": np.arange(80_000) % 40, "good": is_good, **ratios}
    )
    schema = "stratum long, good boolean, a double, b double"
    labelled_df = make_df(spark, labelled.itertuples(index=False), schema)
    cutoffs = choose_cutoffs(
        labelled_df, ["a", "b"], RiskGuarantee(0.1, 0.95)
    ).toPandas()
    risks = 1 - (cutoffs.cutoff / GRID_STEPS).groupby(cutoffs.stratum).prod()
    assert len(risks) == 40 and risks.max() <= 0.1 and risks.mean() > 0.04


def test_joint_bound_across_rules_requires_few_labels(spark):
    def tail_bound(n: int) -> float:
        return 0.9**n + n * 0.1 * 0.9 ** (n - 1)

    min_labels = next(n for n in range(1, 1000) if tail_bound(n) <= 0.05 / 2)
    good_rows = [
        (n, True, 0.1, 0.1) for n in (min_labels - 1, min_labels) for _ in range(n)
    ]
    bad_rows = [(n, False, 0.9, 0.9) for n in (min_labels - 1, min_labels)]
    labelled_df = make_df(
        spark, good_rows + bad_rows, "stratum long, good boolean, a double, b double"
    )
    cutoffs_df = choose_cutoffs(labelled_df, ["a", "b"], RiskGuarantee(0.1, 0.95))
    assert_rows_equal(
        cutoffs_df, [(min_labels, rule, 500, min_labels, 0, 1) for rule in "ab"]
    )


def test_stratum_cutoffs_require_sufficient_labels(spark):
    # Simulate low-quality text by uppercasing it or inserting symbols.
    transforms = [str.upper, lambda text: text.replace(" ", "### "), *[str] * 8]
    texts = [transforms[n % 10](generate_text(n, 60)) for n in range(900)]
    rows = [
        (n, text, None if n < 800 else "rare", "web", 0) for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 10 > 1)) for n in range(100, 900)] + [
        (5, None),
        (None, 0),
        (105, 0),
    ]
    report = evaluate_quality(
        make_df(spark, rows, DOCUMENTS_SCHEMA), make_df(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(
        report.verdicts.where("NOT kept").select("doc_id", "failed_rules"),
        [(n, [("capitals", "symbols")[n % 10]]) for n in range(800) if n % 10 < 2],
    )
    expected_counts = [(None, rule, 560, 0, 70) for rule in ("capitals", "symbols")]
    assert_rows_equal(report.cutoffs.drop("cutoff"), expected_counts)


def test_sample_corpus_matches_reference(spark, data_root):
    verdicts = (
        quality_verdicts(spark, f"{data_root}/sf0.01").toPandas().set_index("doc_id")
    )
    documents = (
        read_sample_table(data_root, "documents")
        .set_index("doc_id")
        .loc[verdicts.index]
    )
    counts = pd.DataFrame(map(counted_one_by_one, documents.text), verdicts.index)
    pd.testing.assert_frame_equal(verdicts.iloc[:, :5], counts.iloc[:, :5])
    expected_failed = (counts.n_words < 50) | (
        2 * counts.n_repeat_words > counts.n_words
    )
    assert (
        verdicts.base_failed.equals(expected_failed)
        and not (verdicts.kept & expected_failed).any()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    labels_df = make_df(spark, [], LABELS_SCHEMA)
    verdicts_df = evaluate_quality(
        make_edge_case_documents_df(spark), labels_df
    ).verdicts
    assert_rows_equal(
        verdicts_df.select("doc_id", "kept"),
        [(row[0], row[0] == -2) for row in EDGE_CASE_ROWS],
    )
    assert (
        evaluate_quality(make_documents_df(spark, []), labels_df).verdicts.collect()
        == []
    )
