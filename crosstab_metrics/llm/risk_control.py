"""Select cutoffs with a bounded false rejection rate, using only built-in Spark expressions.

Suppose each of R rules rejects at most k of a stratum's n good labelled rows. Those rows divide the
stratum into n + 1 statistically equivalent blocks (Tukey, 1947), and for any such cutoffs the
rejection region lies within R(k + 1) of them. The probability that the combined false rejection
rate exceeds p is therefore at most P(Binomial(n, p) < R(k + 1)), however the rules are correlated.

Each stratum uses the largest k for which this exact binomial bound holds at its significance
level, after a Bonferroni correction across strata.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstab_metrics.operators.joins import null_safe_join
from crosstab_metrics.sources.scratch import checkpoint

# Cutoffs are expressed in units of 1 / GRID_STEPS.
GRID_STEPS = 1000


@dataclass(frozen=True)
class RiskGuarantee:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    This assumes the labelled rows are a random sample of their stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("The risk and the confidence must lie between 0 and 1")


def to_grid_step(ratio: Column) -> Column:
    """Convert a ratio in [0, 1] to a step on the cutoff grid, rounding up."""
    return F.ceil(ratio * GRID_STEPS)


def choose_cutoffs(
    labelled_df: DataFrame, rules: Sequence[str], guarantee: RiskGuarantee
) -> DataFrame:
    """Choose a ``cutoff`` per ``stratum`` and ``rule``; rows with a higher grid step are rejected.

    ``labelled_df`` has ``stratum``, a boolean ``good``, and a ratio in [0, 1] for each of ``rules``
    (higher is worse). Among the cutoffs that satisfy the bound, the one with the fewest errors is
    chosen, with ties going to the most lenient. A rule is omitted if no allowed cutoff rejects more
    bad rows than good. ``n_good``, ``good_rejected`` and ``bad_rejected`` are the supporting counts.
    """
    steps = [
        F.struct(F.lit(r).alias("rule"), to_grid_step(F.col(r)).alias("step"))
        for r in rules
    ]
    counts_df = checkpoint(
        labelled_df.select("stratum", "good", F.inline(F.array(*steps)))
        .groupBy("stratum", "rule", "step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    counts_by_stratum = counts_df.where(F.col("rule") == rules[0]).groupBy("stratum")
    sample_sizes_df = counts_by_stratum.agg(F.sum("good").alias("n_good"))
    alpha = (1 - guarantee.confidence) / max(1, sample_sizes_df.count())
    critical_df = with_critical_counts(
        sample_sizes_df, "n_good", guarantee.false_rejection, alpha
    )
    num_blocks = len(rules) * (F.col("good_rejected") + 1)

    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    # All cutoffs between two observed steps reject the same labelled rows, so use the midpoint.
    midpoint = F.floor((F.col("step") + F.lead("step", 1, -1).over(desc_window)) / 2)
    candidates_df = counts_df.select(
        "stratum",
        "rule",
        midpoint.alias("cutoff"),
        F.sum("good").over(desc_window).alias("good_rejected"),
        F.sum("bad").over(desc_window).alias("bad_rejected"),
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    candidate = F.struct("cutoff", "n_good", "good_rejected", "bad_rejected")
    return (
        null_safe_join(candidates_df, critical_df, ["stratum"])
        .where((num_blocks - 1 <= F.col("critical")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by(candidate, F.struct(gain, "cutoff")).alias("best"))
        .select("stratum", "rule", "best.*")
    )


def with_critical_counts(
    df: DataFrame, trials_col: str, rate: float, alpha: float
) -> DataFrame:
    """Add ``critical``: the largest k with P(Binomial(n, rate) <= k) <= ``alpha``, or -1 if none.

    n is read from ``trials_col``. The PMF is computed from the ratios of consecutive terms. Counts
    more than 12 standard deviations plus 50 from the mean are skipped: their total mass is below
    1e-30, which is negligible in double precision. ``df`` must not contain duplicate rows.
    """
    n, k = F.col(trials_col), F.col("_k")
    half_width = 12 * F.sqrt(n * rate * (1 - rate)) + 50
    min_k = F.greatest(F.floor(n * rate - half_width), F.lit(0))
    max_k = F.least(F.ceil(n * rate + half_width), n)
    counts_df = df.withColumn("_k", F.explode(F.sequence(min_k, max_k)))

    row_window = Window.partitionBy(*df.columns)
    log_ratio = F.when(k > 0, F.log((n - k + 1) / k * rate / (1 - rate))).otherwise(0.0)
    mass_df = counts_df.withColumn(
        "_log", F.sum(log_ratio).over(row_window.orderBy(k))
    ).withColumn("_mass", F.exp(F.col("_log") - F.max("_log").over(row_window)))
    cdf = F.sum("_mass").over(row_window.orderBy(k)) / F.sum("_mass").over(row_window)
    critical_region_df = mass_df.withColumn("_k", F.when(cdf <= alpha, k).otherwise(-1))
    return critical_region_df.groupBy(*df.columns).agg(F.max(k).alias("critical"))
