"""Cluster sites with similar failures, so that each cluster can share a remediation template."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwarden.operators.audit.advice import ADVICE_BY_RULE
from fleetwarden.operators.audit.trends import failures_per_audit
from fleetwarden.operators.keyed import latest_per_key
from fleetwarden.sources.scratch import materialize


def _failure_features() -> list[Column]:
    """Multi-hot encode `profile`, with 1 for each failed rule."""
    return [
        F.array_contains(F.split("profile", " "), rule).cast("double")
        for rule in ADVICE_BY_RULE
    ]


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    sample = sorted(row.profile for row in profiles.take(n_clusters + 1))
    if len(sample) <= n_clusters:
        # k-means needs more points than clusters, so assign each profile its own cluster.
        position = F.array_position(
            F.lit(sample).cast("array<string>"), F.col("profile")
        )
        return profiles.withColumn("cluster", position.cast("int") - 1)
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*_failure_features()))
    )
    k_means = KMeans(
        k=n_clusters, seed=seed, weightCol="weight", predictionCol="cluster"
    )
    return k_means.fit(features_df).transform(features_df)


def _distance_to_centroid() -> Column:
    """Return the squared distance to the weighted cluster mean, which k-means only approximates."""
    window = Window.partitionBy("cluster")
    weight = F.col("weight")
    size = F.sum(weight).over(window)
    return sum(
        (x - F.sum(x * weight).over(window) / size) ** 2 for x in _failure_features()
    )


def audit_profile_clusters(
    findings: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster targets by the rules that failed in their latest reachable audit.

    k-means runs on the distinct profiles, weighted by target count. This is equivalent to
    clustering the targets, but has at most 2 ** len(ADVICE_BY_RULE) points regardless of fleet
    size, which also bounds the size of the broadcast table.
    """
    profile = F.array_join(F.sort_array(F.map_keys("failures")), " ")
    targets = latest_per_key(failures_per_audit(findings), ["target"], "scan_id")
    targets = materialize(
        targets.select("target", "scan_id", profile.alias("profile")), "targets"
    )
    profiles = materialize(
        targets.groupBy("profile").agg(F.count("*").alias("weight")), "profiles"
    )
    assignments = _assign_clusters(profiles, n_clusters, seed).select(
        "profile", "cluster", _distance_to_centroid().alias("distance")
    )
    joined = targets.join(F.broadcast(assignments), "profile")
    return joined.select(*targets.columns, "cluster", "distance")
