"""K-means clustering of series by seasonal billing profile.

Lloyd's algorithm is initialized by grouping on peak quarter instead of using random centroids, so
the result is deterministic and never worse than that baseline grouping. Each iteration is a single
aggregation over the profiles that collects only the four centroids to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstab_metrics.columns import SERIES_KEYS
from crosstab_metrics.functions.binding import expand_struct, let
from crosstab_metrics.operators.groups import apply_by_group_size, collect_groups
from crosstab_metrics.operators.quantiles import quantile_of_sorted, quantiles
from crosstab_metrics.sources.scratch import checkpoint

NUM_CLUSTERS = 4

Centroids = dict[int, list[float]]


def seasonal_clusters(facts: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each profiled series' ``cluster`` and its ``distance`` from the cluster centroid.

    Iteration stops when the fraction of series closer to another centroid is at most ``tolerance``.
    """
    profiles = checkpoint(build_seasonal_profiles(facts))
    cluster = F.expr(
        "CAST((array_position(profile, array_max(profile)) - 1) div 3 AS int)"
    )
    centroids, _ = _update_centroids(profiles, cluster, cluster)
    while centroids:
        nearest_cluster = _nearest_centroid(
            _reseed_empty_clusters(profiles, centroids)
        )["cluster"]
        new_centroids, reassigned_fraction = _update_centroids(
            profiles, nearest_cluster, cluster
        )
        if reassigned_fraction <= tolerance:
            break
        cluster = nearest_cluster
        centroids = new_centroids
    squared_distance = F.get(_squared_distances(centroids), F.col("cluster"))
    clustered = profiles.withColumn("cluster", cluster)
    return clustered.select(
        *SERIES_KEYS, "cluster", F.sqrt(squared_distance).alias("distance")
    )


def build_seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Build each series' ``profile``: its January to December medians divided by their mean.

    Series without twelve positive medians are dropped.
    """
    dated_facts = facts.where("date IS NOT NULL").select(
        *SERIES_KEYS, F.month("date").alias("month"), "value"
    )
    monthly = apply_by_group_size(
        dated_facts,
        SERIES_KEYS,
        _compute_medians_small_series,
        _compute_medians_large_series,
    )

    def normalize(medians: Column) -> Column:
        mean = F.aggregate(medians, F.lit(0.0), lambda acc, median: acc + median / 12)
        profile = let(
            mean, lambda scale: F.transform(medians, lambda median: median / scale)
        )
        all_positive = F.forall(medians, lambda median: median > 0)
        return F.struct(F.when(all_positive, profile).alias("profile"))

    profiles = monthly.select(
        *SERIES_KEYS, expand_struct(let(F.col("medians"), normalize))
    )
    return profiles.where("profile IS NOT NULL")


def _compute_medians_small_series(facts: DataFrame) -> DataFrame:
    """Compute each series' twelve monthly ``medians`` in one shuffle. Empty months are null."""

    def median_for_month(month: Column) -> Column:
        values = F.filter("facts", lambda fact: fact["month"] == month)["value"]
        return let(
            F.sort_array(values),
            lambda sorted_values: quantile_of_sorted(sorted_values, 0.5),
        )

    collected_facts = F.collect_list(F.struct("month", "value")).alias("facts")
    medians = F.transform(F.expr("sequence(1, 12)"), median_for_month)
    return collect_groups(facts, SERIES_KEYS, collected_facts).select(
        *SERIES_KEYS, medians.alias("medians")
    )


def _compute_medians_large_series(facts: DataFrame) -> DataFrame:
    """Compute the twelve monthly ``medians`` for series of any size. Empty months are null."""
    medians_sql = ", ".join(
        f"max(median) FILTER (WHERE month = {month})" for month in range(1, 13)
    )
    monthly_medians = quantiles(facts, [*SERIES_KEYS, "month"], {"median": 0.5})
    return monthly_medians.groupBy(*SERIES_KEYS).agg(
        F.expr(f"array({medians_sql}) AS medians")
    )


def _update_centroids(
    profiles: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[Centroids, float]:
    """Return the mean profile of each ``cluster`` and the fraction of series reassigned."""
    means_sql = ", ".join(f"avg(profile[{month}])" for month in range(12))
    cluster_stats = (
        profiles.withColumns({"cluster": cluster, "before": previous_cluster})
        .groupBy("cluster")
        .agg(
            F.expr(f"array({means_sql})"),
            F.expr("count_if(cluster != before)"),
            F.count("*"),
        )
        .collect()
    )
    num_reassigned, num_series = (
        sum(row[column] for row in cluster_stats) for column in (2, 3)
    )
    return {row[0]: row[1] for row in cluster_stats}, num_reassigned / max(
        num_series, 1
    )


def _reseed_empty_clusters(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid.

    A cluster stays empty if every profile already coincides with a centroid.
    """
    centroids = dict(centroids)
    for cluster_id in sorted(set(range(NUM_CLUSTERS)) - set(centroids)):
        candidate = F.struct(_nearest_centroid(centroids)["squared"], "profile")
        squared_distance, profile = profiles.agg(F.max(candidate)).first()[0]
        if squared_distance > 1e-12:
            centroids[cluster_id] = profile
    return centroids


def _squared_distance_sql(centroid: list[float]) -> str:
    """Build the SQL for the squared distance between ``profile`` and ``centroid``.

    The centroid is a single literal so that every iteration reuses the same generated code.
    """
    coordinates_sql = ", ".join(f"{value!r}D" for value in centroid)
    squares_sql = (
        f"zip_with(profile, array({coordinates_sql}), (x, c) -> (x - c) * (x - c))"
    )
    return f"aggregate({squares_sql}, 0D, (total, square) -> total + square)"


def _squared_distances(centroids: Centroids) -> Column:
    """Return an array of squared distances indexed by cluster, with null for empty clusters."""
    terms = (
        _squared_distance_sql(centroids[i]) if i in centroids else "NULL"
        for i in range(NUM_CLUSTERS)
    )
    return F.expr(f"CAST(array({', '.join(terms)}) AS array<double>)")


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``cluster`` of the nearest centroid and the ``squared`` distance to it.

    Distances are rounded to twelve decimals so that floating-point noise cannot make a series
    oscillate between clusters.
    """
    candidates = (
        f"struct(rint({_squared_distance_sql(centroid)} * 1e12) / 1e12 AS squared, {cluster_id} AS cluster)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
