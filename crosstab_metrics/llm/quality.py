"""Quality filtering with risk-controlled thresholds, using only built-in Spark expressions.

Two base rules are fixed: a text needs at least 50 words, and at most half of them may belong to
repeated trigrams. The other rules are calibrated per stratum on labelled documents, with a bound
on the false rejection rate; see ``risk_control``. The rules need no training, so all labels are
used as the holdout set. Texts are read once and never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.functions.binding import expand_struct, let
from crosstab_metrics.llm.risk_control import (
    RiskGuarantee,
    choose_cutoffs,
    to_grid_step,
)
from crosstab_metrics.llm.tasks import select_id_and_text
from crosstab_metrics.llm.words import WORD_PATTERN, extract_words
from crosstab_metrics.operators.joins import Lookup
from crosstab_metrics.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each calibrated rule caps the ratio of two counts: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


class QualityReport(NamedTuple):
    verdicts: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> QualityReport:
    """Evaluate each row against cutoffs calibrated on ``labels`` (``doc_id``; ``quality`` 1 = good).

    ``verdicts`` has one row per input row, with ``doc_id``, ``stratum``, the ``text_counts``
    fields, ``base_failed``, ``failed_rules`` (calibrated rules only) and ``kept``. ``cutoffs`` is
    the output of ``choose_cutoffs``. The ``guarantee`` covers good documents that pass the base
    rules. A stratum with too few labels to meet it falls back to the base rules.

    Null or empty text has no words and fails. Null is treated as a separate stratum. A ratio equal
    to its cutoff passes. Null labels are ignored, and a document with conflicting labels counts as
    good. Every row gets a verdict, but rows with a null id match no label and duplicate rows count
    once during calibration. Other columns are ignored. Empty input produces no verdicts.
    """
    texts_df = select_id_and_text(documents, F.col(stratum).alias("stratum"))
    raw_counts_df = texts_df.select(
        "doc_id", "stratum", expand_struct(text_counts(F.col("text")))
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    counts_df = materialize(raw_counts_df, "quality").withColumn(
        "base_failed", base_failed
    )

    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    ratios = [_rule_ratio(rule).alias(rule) for rule in RULES]
    passing_df = (
        counts_df.where("NOT base_failed")
        .select("doc_id", "stratum", *ratios)
        .distinct()
    )
    holdout_df = passing_df.join(
        labels_by_doc.agg(F.bool_or(F.col("quality") == 1).alias("good")), "doc_id"
    )
    cutoffs_df = choose_cutoffs(holdout_df, list(RULES), guarantee)

    cutoff_aggs = (
        F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(r) for r in RULES
    )
    cutoff_lookup = Lookup(cutoffs_df.groupBy("stratum").agg(*cutoff_aggs), ["stratum"])
    failures = (
        F.when(to_grid_step(_rule_ratio(rule)) > F.col(rule), rule) for rule in RULES
    )
    verdicts_df = (
        cutoff_lookup.join(counts_df, "left")
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )
    return QualityReport(verdicts_df.drop(*RULES), cutoffs_df)


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    - ``n_words``: words
    - ``word_chars``: code points in those words
    - ``n_symbols``: characters from ``#*$%&|<>``
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    - ``n_repeat_words``: words in trigrams that occur more than once
    - ``n_capitals``: uppercase letters
    - ``n_lines``: lines that contain a word
    """

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda w: let(lines_with_words, lambda lines: build_counts(w, lines)),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams.

    Sorting makes duplicate trigrams adjacent, which keeps this O(n log n) for any text length.
    """
    positions = F.sequence(F.lit(0), F.size(words) - 3)

    def build_trigram(pos: Column) -> Column:
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("words"), pos.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def get_pair_positions(idx: Column) -> Column:
            starts = (trigrams[idx - 1]["at"], trigrams[idx]["at"])
            return F.array(*(start + offset for start in starts for offset in range(3)))

        indexes = F.sequence(F.lit(1), F.size(trigrams) - 1)
        duplicate_indexes = F.filter(
            indexes, lambda i: trigrams[i]["words"] == trigrams[i - 1]["words"]
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indexes, get_pair_positions))
            )
        )

    sorted_trigrams = F.sort_array(F.transform(positions, build_trigram))
    return F.when(
        F.size(words) > 3, let(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))
