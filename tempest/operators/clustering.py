"""Clustering sensors by the shape of their day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.session import work_root

HOURS = 24


def daily_profiles(df: DataFrame, key: str = "sensor_id", ts: str = "ts",
                   temp: str = "temp") -> DataFrame:
    """Per key, the mean temp in each UTC hour of the day, centred on the key's
    own mean so that sensors cluster by shape rather than level. Hours without
    rows take the key's mean (0 after centring)."""
    hour = F.floor(F.pmod(F.col(ts), F.lit(86400)) / 3600).cast("int")
    per_hour = df.groupBy(key, hour.alias("hour")).agg(F.avg(temp).alias("m"), F.count(F.lit(1)).alias("n"))
    per_key = per_hour.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "m"))).alias("_h"),
        (F.sum(F.col("m") * F.col("n")) / F.sum("n")).alias("mean_temp"),
        F.sum("n").alias("rows"))
    prof = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)),
                       lambda h: F.coalesce(F.col("_h")[h], F.col("mean_temp")) - F.col("mean_temp"))
    return per_key.select(key, "rows", "mean_temp", prof.alias("profile"))


def profile_clusters(df: DataFrame, k: int = 4, key: str = "sensor_id", seed: int = 7,
                     max_iter: int = 30) -> DataFrame:
    """k-means (Spark ML, distributed Lloyd iterations) over standardised daily profiles.

    Returns ``key``, ``cluster``, ``distance`` (to the centre, in scaled
    units), ``rows`` and ``mean_temp``.
    """
    work_root(df.sparkSession)
    # one row per key: computed once and checkpointed, since the scaler, the
    # count and every k-means pass read it
    p = daily_profiles(df, key).withColumn("features_raw", array_to_vector("profile")).checkpoint()
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(p).transform(p)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, maxIter=max_iter).fit(scaled)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    out = model.transform(scaled)
    diff = F.zip_with(vector_to_array("features"), centres[F.col("prediction")],
                      lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return out.select(key, F.col("prediction").alias("cluster"), distance.alias("distance"),
                      "rows", "mean_temp")
