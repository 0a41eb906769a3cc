"""Group rides by the shape of their hourly congestion profile.

Each label's hourly profile (mean wait per local hour, all days together) is
turned into a 24-value vector; hours without readings take the label's overall
mean, and the vector is divided by that mean, so rides cluster by *when* they
are busy rather than by how long their queues are.  Spark ML's k-means then
groups the vectors iteratively.  The input is one row per label, so the
clustering is tiny whatever the size of the log; the profile itself is a
partial aggregation over the log.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.functions import bands
from waitlens.operators.aggregates import hourly_profile

HOURS = list(range(24))
DEFAULT_CLUSTERS = 4
DEFAULT_SEED = 42


def profile_vectors(readings: DataFrame) -> DataFrame:
    """One row per label: its overall mean, reading count, peak hour and 24 relative hourly means."""
    prof = hourly_profile(readings)
    overall = readings.groupBy("label").agg(F.avg("wait_minutes").alias("mean_wait"),
                                            F.count(F.lit(1)).alias("readings"))
    wide = prof.groupBy("label").pivot("hour", HOURS).agg(F.first("mean_wait"))
    peak = prof.groupBy("label").agg(
        F.max_by("hour", F.struct("mean_wait", (-F.col("hour")).alias("h"))).alias("peak_hour"))
    scale = F.when(F.col("mean_wait") > 0, F.col("mean_wait")).otherwise(F.lit(1.0))
    rel = [(F.coalesce(F.col(f"`{h}`"), F.col("mean_wait")) / scale).alias(f"h{h:02d}") for h in HOURS]
    return wide.join(overall, "label").join(peak, "label").select("label", "mean_wait", "readings", "peak_hour", *rel)


def profile_clusters(readings: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cluster id (0..k-1) per label from k-means over relative hourly profiles."""
    vectors = profile_vectors(readings)
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in HOURS], outputCol="features").transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(features)
    return model.transform(features).select(
        "label", F.col("cluster").cast("int").alias("cluster"), "readings",
        bands.round_half_even("mean_wait", 1).alias("mean_wait"), F.col("peak_hour").cast("int").alias("peak_hour"))
